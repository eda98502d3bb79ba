"""Entry points that expose each job as a function of ``(spark, data_dir)`` over a directory of Parquet tables.

Jobs that write output use new destinations in the session's shared directory and never modify
``data_dir``. To publish to production destinations, call the plans and streaming jobs directly
or use the CLI. Each module has a ``*_sql`` counterpart with reference queries in plain DuckDB SQL.
"""

"""Sources and sinks: catalog, database and Parquet tables, CSV member files and the totals report."""

"""Structured Streaming jobs that incrementally update tables as activity arrives.

No job sets a watermark: rows can arrive weeks late or without an event time, and none may be dropped.
Each job stores its checkpoint and tables in one directory. Restarting a job on that directory resumes
processing without losing or duplicating rows.
"""

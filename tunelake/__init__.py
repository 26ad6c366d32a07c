"""Listening analytics on Spark.

Ingests nested play polls, saved-library snapshots and an artist catalog, loads them
idempotently into bronze tables, cleans them into silver, models two gold star schemas
and computes per-listener recap reports, in batch or as Structured Streaming jobs.
"""

DEFAULT_TZ = "Asia/Kuala_Lumpur"

"""Structured Streaming jobs over landed files.

Each job reads a landing folder as a file stream and applies a keyed load per micro-batch
in ``foreachBatch``. All writes of a micro-batch count together with its id, so one that Spark
replays after a failure writes nothing twice; progress lives in a checkpoint folder under the
shared root. Unless asked for, no watermark is used: a late play is loaded like any other.
"""

"""Continuous forms of the jobs on Structured Streaming.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into folders keyed by
micro-batch id (a replayed batch overwrites its own output) or through Spark's
exactly-once file sink.  Stopping a job and starting it again with the same
checkpoint neither loses nor double-counts rows.
"""

"""Structured Streaming jobs over the rating feed.

Every query keeps its progress (and any aggregation state) in a checkpoint in
the shared folder, so a stopped job resumes where it stopped, and every sink is
either Spark's exactly-once file sink or a `foreachBatch` writer made
idempotent by the batch id.
"""

"""Structured Streaming versions of the incremental jobs.

All streams share one sink pattern (``upserts``): every micro-batch writes the
rows it changed under its ``batch_id`` with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it.  Readers take, per key, the row of the latest batch.  Progress (source
offsets and aggregation state) lives in the query's checkpoint folder, so a
stopped query resumes where it left off without loss or double counting.
"""

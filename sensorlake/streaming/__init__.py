"""Structured Streaming versions of the ingest and store runs.

Both streams run their work in ``foreachBatch`` with a checkpoint location, so
a stopped or failed query resumes where it left off; each batch's writes are
keyed so that replaying it leaves the same result.
"""

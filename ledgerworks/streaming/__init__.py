"""Structured Streaming jobs: landing ingestion and continuously maintained marts.

Every stream writes through ``foreachBatch`` into folders keyed by the batch
id (``.../_batch=N``) that a replayed batch overwrites, so a batch that runs
again after a failure replaces its own output instead of adding to it.
"""

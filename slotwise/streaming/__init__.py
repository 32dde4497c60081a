"""Structured Streaming jobs over readings as they land.

Each job reads a landing folder of reading files as a stream, keeps its own
checkpoint, and can be stopped and restarted at any point: Spark replays an
uncommitted micro-batch with the same batch id, and every write here is
idempotent per batch.
"""

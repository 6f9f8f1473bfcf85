"""Structured Streaming versions of the landing jobs.

Each job reads a landing location as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes without losing or repeating input)
and adds every micro-batch to a keyed Parquet table in a folder of its own:
replaying a batch after a failure gives the same table. Readers merge the batches.
"""

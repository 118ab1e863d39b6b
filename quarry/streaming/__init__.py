"""Structured Streaming jobs.

Every job takes a streaming DataFrame, output folders and its own checkpoint
folder, and returns the started ``StreamingQuery``.  Side effects are keyed
by micro-batch id (a replayed batch overwrites exactly its own output), and
running state lives either in Spark's state store or in tables derived from
earlier batch ids, never in Python variables, so a restart from the
checkpoint continues where the job stopped.
"""

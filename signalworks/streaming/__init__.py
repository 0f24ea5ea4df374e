"""Structured Streaming jobs over captured posts and line feeds.

Streams are read with a declared schema, transformed row by row (event time, windows,
tokens, scores), and written by ``foreachBatch`` into staging tables keyed by batch id.
A retried batch overwrites its own folder, so the staged data is exactly-once, and the
source offsets live in the checkpoint, so a stopped job resumes where it left off.
No watermark drops rows: a post that arrives late is still counted in its windows.
Reports are aggregations over the staged rows.
"""

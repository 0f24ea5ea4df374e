"""Scans and sinks: Parquet tables, delimited and plain text, paragraphs, JSON lines, table loads."""

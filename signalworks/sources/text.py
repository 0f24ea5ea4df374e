"""Plain text: one row per line, or one row per blank-line-separated record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRLF_PARAGRAPH = "\n\r\n"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file or folder; the text source splits large files."""
    return spark.read.text(path)


def scan_paragraphs(spark: SparkSession, path: str, sep: str = CRLF_PARAGRAPH) -> DataFrame:
    """One row per record separated by ``sep`` (a blank line in a CRLF file by default).

    The text source seeks to the next separator at every split boundary, so records that
    cross splits are neither lost nor repeated.  LF-only files use ``sep="\\n\\n"``.
    """
    return spark.read.option("lineSep", sep).text(path)

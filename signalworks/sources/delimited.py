"""Delimited text with a declared schema, and delimited or tuple-text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|", header: bool = False) -> DataFrame:
    """Typed rows from delimited text.

    Quoting is off (the files declare none).  A short row is padded with NULLs on the
    right and kept; a field that does not read as its declared type becomes NULL.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def scan_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated sentiment dictionary: word, integer score."""
    return scan_delimited(spark, path, "word STRING, score INT", sep="\t")


def sink_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False, quoted: bool = False) -> str:
    """Write rows as delimited text, replacing earlier output at ``path``; returns the path.

    Plain output writes fields as they are.  ``quoted=True`` quotes fields that hold the
    separator, quotes or line breaks, so the text reads back to exactly the same values.
    """
    w = (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if not quoted:
        w = w.option("quote", "").option("escape", "").option("nullValue", "")
    w.csv(path)
    return path


def sink_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write rows as standard quoted CSV (fields with commas stay whole), replacing earlier output."""
    df.write.mode("overwrite").option("header", str(header).lower()).csv(path)
    return path


def tuple_text(*cols: str) -> "F.Column":
    """Render columns as ``(a,b)`` text lines; line breaks inside a value become ``\\n`` and ``\\r``."""
    line = F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
    return F.replace(F.replace(line, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def sink_tuple_text(df: DataFrame, path: str, cols: list[str] | None = None) -> str:
    """Write rows as ``(a,b)`` text lines, replacing earlier output at ``path``."""
    cols = cols or df.columns
    df.select(tuple_text(*cols).alias("value")).write.mode("overwrite").text(path)
    return path

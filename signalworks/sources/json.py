"""JSON lines: scans with an inferred schema, nested projections and JSON-lines text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines to a nested table whose schema Spark infers from the data.

    ``sampling_ratio`` below 1 infers from a sample, which saves a full pass over very
    large inputs; streams should always be given a declared schema instead.
    """
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def nested_select(df: DataFrame, paths: Sequence[str], n: int | None = 10, order_by: str = "id", names: Sequence[str] | None = None) -> DataFrame:
    """Project nested fields (``user.name``) of the ``n`` rows with the smallest ``order_by``."""
    cols: list[Column] = [F.col(p).alias(names[i] if names else p.replace(".", "_")) for i, p in enumerate(paths)]
    out = df.select(F.col(order_by), *cols).orderBy(order_by)
    return out if n is None else out.limit(n)


def json_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One JSON object per row (``value``) holding the given columns; NULL fields are omitted."""
    cols = list(columns or df.columns)
    return df.select(F.to_json(F.struct(*cols)).alias("value"))

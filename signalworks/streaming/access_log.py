"""Live access-log report: requests and content sizes of each sliding window, from lines that arrive as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalworks.plans.access_log import ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN
from signalworks.plans.weblog import log_timestamp
from signalworks.streaming.staging import read_stage, run_to_end, stage_batches

LENGTH, SLIDE = "30 seconds", "10 seconds"


def _timed(lines: DataFrame) -> DataFrame:
    """Lines with their wall-clock time and content size, both NULL unless the whole line parses."""

    def group(name: str):
        return F.regexp_extract("value", ACCESS_LOG_PATTERN, ACCESS_LOG_FIELDS.index(name) + 1)

    day_first = group("date_time").rlike(r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\s")
    at = F.when(day_first, log_timestamp(F.concat(F.lit("["), group("date_time"), F.lit("]"))))
    parsed = lines.select("value", at.alias("at"), group("content_size").try_cast("long").alias("size"))
    whole = F.col("at").isNotNull() & F.col("size").isNotNull()
    return parsed.select("value", *[F.when(whole, F.col(c)).alias(c) for c in ("at", "size")])


def window_sizes(lines: DataFrame, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """Parts of the report that add up: requests, smallest, largest and total size per window."""
    w = _timed(lines).filter("at is not null").withColumn("w", F.window("at", length, slide))
    return w.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("size").alias("min_size"), F.max("size").alias("max_size"), F.sum(F.col("size").cast("decimal(38,0)")).alias("total")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return _timed(lines).filter("at is null").select("value")


def window_report(parts: DataFrame) -> DataFrame:
    """window_start, requests, min_size, max_size, avg_size (rounded down)."""
    whole = parts.groupBy("window_start").agg(
        F.sum("requests").alias("requests"), F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size"), F.sum("total").alias("total")
    )
    return whole.select("window_start", "requests", "min_size", "max_size", F.expr("total div requests").alias("avg_size"))


def access_log_report(lines: DataFrame, work_dir: str) -> DataFrame:
    """Take in a stream of lines (``value``) to its end and report every window so far.

    Every line counts however late it comes, since windows are never closed: each batch adds its parts.
    Lines that don't parse are kept in ``work_dir/rejects``.  A further run with the same folder goes
    on where the last one stopped.
    """
    base = work_dir.rstrip("/")
    run_to_end(stage_batches(lines, {f"{base}/windows": window_sizes, f"{base}/rejects": rejected_lines}, f"{base}/checkpoint"))
    parts = read_stage(lines.sparkSession, f"{base}/windows")
    return window_report(window_sizes(lines.sparkSession.createDataFrame([], "value string")) if parts is None else parts)

"""A line feed spooled as Parquet files, landed exactly once.

Spark's file stream remembers in its checkpoint which files it has read, and its file sink which
files belong to finished batches, so a job that stops anywhere resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.session import scratch_path
from signalworks.streaming.staging import run_to_end


def _lines(reader, path: str, column: str, glob: str) -> DataFrame:
    files = reader.schema(f"{column} string").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).parquet(path)
    return files.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("offset"), F.col(column).alias("value"))


def stream_line_feed(spark: SparkSession, path: str, column: str = "value", glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Lines of a feed as a stream: the file and the place in it that each comes from, and its value."""
    reader = spark.readStream
    return _lines(reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader, path, column, glob)


def read_line_feed(spark: SparkSession, path: str, column: str = "value", glob: str = "*.parquet") -> DataFrame:
    """All lines of a feed as a batch, e.g. for a backfill."""
    return _lines(spark.read, path, column, glob)


def land_feed(stream: DataFrame, work_dir: str) -> DataFrame:
    """Land what is new in the feed in ``work_dir/lines`` and return every line landed so far."""
    base = work_dir.rstrip("/")
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    run_to_end(writer.start(f"{base}/lines"))
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{base}/lines")


def run_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web-log lines served as a feed, landed twice; the second run resumes and adds nothing."""
    work = scratch_path(spark, "line-feed")
    for _ in range(2):
        landed = land_feed(stream_line_feed(spark, tables_dir, column="line", glob="log_lines.parquet"), work)
    return landed

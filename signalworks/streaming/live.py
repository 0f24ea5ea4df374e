"""Live word counts with bounded state: each second is emitted once it closes, late words apart.

A second closes when the latest event time seen is ``lateness`` past its end, or when the input
ends.  Its counts then go to the ``closed`` folder, once.  Words that arrive for a second closed
before their batch go to the ``late`` folder, so both folders together always hold every word.

Only the counts of open seconds are carried from batch to batch.  They are kept beside the outputs
in two folders that take turns: a batch reads one and writes the other, so a batch that is tried
again after a failure starts from the same counts and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalworks.functions.text import explode_values, whitespace_tokens
from signalworks.session import scratch_path
from signalworks.sources.files import path_exists
from signalworks.streaming.sources import event_time, stream_posts
from signalworks.streaming.staging import batch_folder, run_to_end

COUNTS = "window_start BIGINT, word STRING, occurrences BIGINT"


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "word").agg(F.sum("occurrences").alias("occurrences"))


def _closed(latest: int | None, lateness: int) -> Column:
    """Whether a second is closed once ``latest`` (epoch milliseconds) has been seen."""
    return F.lit(False) if latest is None else (F.col("window_start") + 1 + lateness) * 1000 <= latest


def _end_mark(spark: SparkSession, base: str) -> Row | None:
    """The batch after which the input last ended, and the time that closes every second until then."""
    return spark.read.parquet(f"{base}/ended").first() if path_exists(spark, f"{base}/ended") else None


def live_word_counts(posts: DataFrame, work_dir: str, lateness: int = 600, available_now: bool = True) -> StreamingQuery:
    """Start counting the words of a stream of posts per second of event time, under ``work_dir``.

    ``lateness`` is in seconds.  Starting again with the same folder goes on from the saved progress.
    """
    base = work_dir.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = f"{base}/open/{(batch_id - 1) % 2}", f"{base}/open/{batch_id % 2}"
        open_counts, latest = spark.createDataFrame([], COUNTS), None
        ended = _end_mark(spark, base)
        if ended is not None and ended["batch"] == batch_id - 1:
            latest = ended["latest"]
        elif batch_id > 0:
            open_counts = spark.read.schema(COUNTS).parquet(f"{before}/counts")
            latest = spark.read.parquet(f"{before}/latest").first()["latest"]
        words = explode_values(batch, whitespace_tokens("text"), "word", F.unix_seconds(event_time()).alias("window_start"))
        words = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("occurrences"))
        closed_before = _closed(latest, lateness)
        words.filter(closed_before).write.mode("overwrite").parquet(batch_folder(f"{base}/late", batch_id))

        newest = batch.agg(F.max(F.col("timestamp_ms").try_cast("long"))).first()[0]
        latest = max((t for t in (latest, newest) if t is not None), default=None)
        counts = _added(open_counts.unionByName(words.filter(~closed_before)))
        closed = _closed(latest, lateness)
        counts.filter(closed).write.mode("overwrite").parquet(batch_folder(f"{base}/closed", batch_id))
        counts.filter(~closed).write.mode("overwrite").parquet(f"{after}/counts")
        spark.range(1).select(F.lit(latest).cast("long").alias("latest")).write.mode("overwrite").parquet(f"{after}/latest")
        spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{base}/newest")

    writer = posts.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close_open_seconds(spark: SparkSession, work_dir: str, lateness: int = 600) -> None:
    """Emit the seconds still open at the end of the input; words that come for them later are late."""
    base = work_dir.rstrip("/")
    if not path_exists(spark, f"{base}/newest"):
        return
    batch = spark.read.parquet(f"{base}/newest").first()["batch"]
    ended = _end_mark(spark, base)
    if ended is not None and ended["batch"] == batch:
        return
    rest = spark.read.schema(COUNTS).parquet(f"{base}/open/{batch % 2}/counts")
    rest.write.mode("overwrite").parquet(batch_folder(f"{base}/closed_at_end", batch))
    latest = F.greatest(F.max((F.col("window_start") + 1 + lateness) * 1000), F.max("latest")).alias("latest")
    seen = spark.read.parquet(f"{base}/open/{batch % 2}/latest")
    marks = rest.select("window_start", F.lit(None).cast("long").alias("latest")).unionByName(seen, allowMissingColumns=True)
    marks.agg(F.lit(batch).alias("batch"), latest).write.mode("overwrite").parquet(f"{base}/ended")


def all_word_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Closed and late outputs added up: window_start (epoch seconds), word, occurrences."""
    base = work_dir.rstrip("/")
    counts = spark.createDataFrame([], COUNTS)
    for path in (f"{base}/closed", f"{base}/late", f"{base}/closed_at_end"):
        if path_exists(spark, path):
            counts = counts.unionByName(spark.read.schema(COUNTS).option("recursiveFileLookup", "true").parquet(path))
    return _added(counts)


def count_to_end(posts: DataFrame, work_dir: str, lateness: int = 600) -> DataFrame:
    """Count the whole input of a stream and return both outputs added up."""
    run_to_end(live_word_counts(posts, work_dir, lateness))
    close_open_seconds(posts.sparkSession, work_dir, lateness)
    return all_word_counts(posts.sparkSession, work_dir)


def run_live_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_to_end(stream_posts(spark, tables_dir, glob="posts.parquet"), scratch_path(spark, "live-words"))

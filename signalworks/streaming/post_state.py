"""One current table of posts, kept while their copies go on arriving.

Spark's keyed state holds the newest copy of every post and how many copies came.  After each batch
the posts that changed are stored, and readers take the last state of each.  There is no bound on
lateness, so the state is as large as the table: on a cluster, keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.streaming.staging import read_stage, run_to_end, stage_batches

STATE_DDL = "id bigint, timestamp_ms bigint, text string, reposts bigint, copies bigint"


def newest_state(posts: DataFrame) -> DataFrame:
    """``(id, newest, copies)``: the newest copy of each post and its number of copies.

    The newest has the latest time, on a tie the greatest text, then the most reposts; NULL is lowest.
    """
    copy = F.struct(
        F.col("timestamp_ms").try_cast("long").alias("timestamp_ms"), "text", F.col("retweeted_status.retweet_count").alias("reposts")
    )
    return posts.groupBy("id").agg(F.max(copy).alias("newest"), F.count(F.lit(1)).alias("copies"))


def current_posts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The table as it is now; also while the stream runs."""
    changes = read_stage(spark, f"{work_dir.rstrip('/')}/changes")
    if changes is None:
        return spark.createDataFrame([], STATE_DDL)
    # Copies only ever get more, so the row with the most is the last.
    last = changes.groupBy("id").agg(F.max_by(F.struct("timestamp_ms", "text", "reposts", "copies"), "copies").alias("last"))
    return last.select("id", "last.*")


def keep_post_state(posts: DataFrame, work_dir: str, available_now: bool = True, processing_time: str = "30 seconds"):
    """Bring the table up to date with a stream of posts.

    With ``available_now`` the posts present now are taken in and the table is returned, otherwise the
    running query.  A further run with the same folder goes on where the last one stopped.
    """
    base = work_dir.rstrip("/")
    query = stage_batches(
        newest_state(posts), {f"{base}/changes": lambda rows: rows.select("id", "newest.*", "copies")}, f"{base}/checkpoint",
        available_now=available_now, processing_time=processing_time, output_mode="update",
    )
    if not available_now:
        return query
    run_to_end(query)
    return current_posts(posts.sparkSession, base)

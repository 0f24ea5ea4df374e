"""Captured social posts: sentiment, hashtags, reposts, tracked keywords and JSON archives.

A post may be captured more than once; copies share their ``id`` and are the same post,
so reports that speak of posts keep one row per id first.  That de-duplication is the
one shuffle of whole posts; the joins and counts that follow run on the same hash
partitioning of ``id`` or on small partial aggregates.

The sentiment lexicon is a small dictionary, which Spark broadcasts while its files are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from signalworks.functions.text import (
    explode_values,
    hashtags,
    mentions_any,
    printed_row_tokens,
    space_tokens,
    whitespace_tokens,
)
from signalworks.operators.ranking import rank_within, top_by
from signalworks.session import write_scratch
from signalworks.sources.delimited import scan_lexicon
from signalworks.sources.files import path_exists
from signalworks.sources.json import nested_select, scan_json_inferred
from signalworks.sources.tables import read_table

# The declared part of a captured post.
POST_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("created_at", StringType()),
        StructField("timestamp_ms", StringType()),
        StructField("lang", StringType()),
        StructField("retweet_count", LongType()),
        StructField(
            "user",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("name", StringType()),
                    StructField("screen_name", StringType()),
                    StructField("followers_count", LongType()),
                ]
            ),
        ),
        StructField(
            "entities",
            StructType(
                [
                    StructField(
                        "hashtags",
                        ArrayType(
                            StructType([StructField("text", StringType()), StructField("indices", ArrayType(LongType()))])
                        ),
                    )
                ]
            ),
        ),
        StructField(
            "retweeted_status",
            StructType(
                [StructField("id", LongType()), StructField("text", StringType()), StructField("retweet_count", LongType())]
            ),
        ),
    ]
)
POST_FIELDS = [f.name for f in POST_SCHEMA.fields]

# Keywords the live collector tracks.
TRACKED_KEYWORDS = ["topic3", "spark_tips", "dataeng"]


def newest_copies(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy with the latest time, on a tie the one with the greatest text.

    Copies that still tie are told apart by their repost, so the same copy stays however the
    rows are partitioned.  Ids are never NULL; saying so up front keeps the plans that join posts
    back to their own scores identical on both sides, so Spark shuffles the posts only once.
    """
    order = [F.col("timestamp_ms").try_cast("long").desc_nulls_last(), F.col("text").desc_nulls_last()]
    if "retweeted_status" in posts.columns:
        order += [F.col("retweeted_status.retweet_count").desc_nulls_last(), F.col("retweeted_status.id").desc_nulls_last()]
    return rank_within(posts.filter(F.col("id").isNotNull()), ["id"], order, 1, "_copy").drop("_copy")


def unique_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with a text (copies are the same post)."""
    return newest_copies(posts.filter(F.col("text").isNotNull()))


def score_tokens(tokens: DataFrame, lexicon: DataFrame, token_col: str = "token") -> DataFrame:
    """Attach each token's lexicon score (NULL when absent); Spark broadcasts the lexicon while it is small."""
    lex = lexicon.select(F.col("word"), F.col("score"))
    return tokens.join(lex, F.col(token_col) == F.col("word"), "left").drop("word")


def sentiment(posts: DataFrame, lexicon: DataFrame, compat: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Lexicon sentiment per post: id, sentiment, text.

    Tokens are the lower-cased text split on any whitespace; each scores its exact lexicon
    entry or 0, repeats score again, punctuation stays attached, so two-word entries never
    match.  ``compat=True`` scores the printed row ``[text]`` split on single spaces, as
    earlier reports did, so the first and last words never score.  ``carry`` names extra
    columns of the post to keep in the result.
    """
    base = unique_posts(posts).select("id", "text", *carry)
    if compat:
        tokens = printed_row_tokens("text")
    else:
        tokens = whitespace_tokens("text")
    exploded = explode_values(base, tokens, "token", "id").select("id", F.lower("token").alias("token"))
    sums = score_tokens(exploded, lexicon).groupBy("id").agg(F.sum(F.coalesce("score", F.lit(0))).cast("long").alias("sentiment"))
    return base.join(sums, "id", "left").select(
        "id", F.coalesce("sentiment", F.lit(0).cast("long")).alias("sentiment"), "text", *carry
    )


def lexicon_lookup(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every distinct lower-cased whitespace word of the posts with its score, NULL when unknown."""
    words = posts.select(F.explode(whitespace_tokens(F.lower("text"))).alias("word")).distinct()
    lex = lexicon.select(F.col("word").alias("w"), "score")
    return words.join(lex, F.col("word") == F.col("w"), "left").select("word", "score")


def word_impact(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How often each lexicon entry occurs in the posts, in how many of them, and its total effect on sentiment.

    Unused entries stay, with zeros; all impacts add up to the sentiment of all posts.
    """
    newest = newest_copies(posts).select("id", whitespace_tokens(F.lower("text")).alias("tokens"))
    found = explode_values(newest, F.col("tokens"), "word", "id").join(lexicon.select("word"), "word")
    uses = found.groupBy("word", "id").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    none = F.lit(0).cast("long")
    out = lexicon.join(uses, "word", "left").select(
        "word", "score", F.coalesce("occurrences", none).alias("occurrences"), F.coalesce("posts", none).alias("posts")
    )
    return out.withColumn("impact", F.col("score") * F.col("occurrences"))


def word_impact_of_file(posts: DataFrame, lexicon_path: str) -> DataFrame:
    """``word_impact`` of the tab-separated lexicon file at ``lexicon_path``."""
    return word_impact(posts, scan_lexicon(posts.sparkSession, lexicon_path))


def hashtag_tokens(posts: DataFrame, compat: bool = False) -> DataFrame:
    """One row per hashtag occurrence in the distinct posts' texts (entities are not used)."""
    return explode_values(unique_posts(posts), hashtags("text", compat), "hashtag")


def hashtag_counts(posts: DataFrame, compat: bool = False) -> DataFrame:
    return hashtag_tokens(posts, compat).groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))


def hashtags_top(posts: DataFrame, n: int = 5) -> DataFrame:
    return top_by(hashtag_counts(posts), "hashtag", "occurrences", n)


def hashtags_least(posts: DataFrame, n: int = 5) -> DataFrame:
    return top_by(hashtag_counts(posts), "hashtag", "occurrences", n, ascending=True)


def top_retweets(posts: DataFrame, n: int = 10, count_col: str = "retweeted_status.retweet_count") -> DataFrame:
    """Posts with the highest repost count, ties by id; equal texts of different ids all stay.

    The default count is the reposted original's, because the top-level count of a
    captured post is almost always 0.
    """
    # Copies may differ in whether they are reposts, so the newest is chosen first.
    base = unique_posts(posts.select("id", "timestamp_ms", "text", "retweeted_status", F.col(count_col).alias("retweet_count")))
    if count_col.startswith("retweeted_status."):
        base = base.filter(F.col("retweeted_status").isNotNull())
    ranked = base.select("id", "retweet_count", "text")
    return ranked.orderBy(F.col("retweet_count").desc_nulls_last(), F.col("id").asc()).limit(n)


def track_filter(posts: DataFrame, keywords: Sequence[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Posts whose text has a word token equal to a tracked keyword, ignoring case.

    Copies of a post may differ in their text, so the newest is chosen first and then tested.
    """
    newest = unique_posts(posts.select("id", "timestamp_ms", "text", "retweeted_status"))
    return newest.filter(mentions_any("text", keywords)).select("id", "text")


def token_lengths(posts: DataFrame) -> DataFrame:
    """Every space-separated token of the distinct posts with its length in code points."""
    tokens = explode_values(unique_posts(posts), space_tokens("text"), "token")
    return tokens.select("token", F.char_length("token").alias("length"))


def user_names(posts: DataFrame, n: int = 10) -> DataFrame:
    """The nested user name of the ``n`` posts with the smallest distinct ids.

    The ids are found first (a hash aggregate of longs and a bounded top-n), and only
    those posts, at most ``n`` ids and broadcast, are fetched and de-duplicated.
    """
    ids = posts.filter(F.col("id").isNotNull()).select("id").distinct().orderBy("id").limit(n)
    picked = posts.join(F.broadcast(ids), "id", "left_semi")
    return nested_select(newest_copies(picked), ["user.name"], n, names=["user_name"])


def post_json(posts: DataFrame) -> DataFrame:
    """One JSON object per distinct post id holding the declared fields (NULL fields omitted)."""
    present = [c for c in POST_FIELDS if c in posts.columns]
    return newest_copies(posts).select("id", F.to_json(F.struct(*present)).alias("json"))


ARCHIVE_PARTS = 64


def archive_posts(posts: DataFrame, archive_dir: str, parts: int = ARCHIVE_PARTS) -> str:
    """Add posts to a JSON-lines archive that holds each id once; a re-captured id replaces its line.

    Ids are dealt to ``parts`` partitions of the archive, and a run replaces only those that its
    posts fall in.  The number of parts is a property of the archive and must stay the same.
    Returns the archive folder.
    """
    spark = posts.sparkSession
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    lines = post_json(posts).select(F.col("json").alias("value"), part, "id", F.lit(0).alias("age"))
    if path_exists(spark, archive_dir):
        lines = write_scratch(lines, "archive-new")
        old = spark.read.schema("value string, part int").text(archive_dir).join(lines.select("part").distinct(), "part", "left_semi")
        lines = lines.unionByName(old.select("value", "part", _json_id(F.col("value")).alias("id"), F.lit(1).alias("age")))
        # One line per id, the new one first.  Stored before the partitions that it comes from are replaced.
        lines = write_scratch(lines.groupBy("part", "id").agg(F.min_by("value", "age").alias("value")), "archive-merged")
    # Tasks follow the size of the data: a large partition is written by several, small ones share one.
    out = lines.select("value", "part").hint("rebalance", "part").write.partitionBy("part").mode("overwrite")
    out.option("partitionOverwriteMode", "dynamic").text(archive_dir)
    return archive_dir.rstrip("/")


def _json_id(line):
    return F.get_json_object(line, "$.id").cast("long")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archive lines as (id, json)."""
    lines = spark.read.schema("value string, part int").text(archive_dir)
    return lines.select(_json_id(F.col("value")).alias("id"), F.col("value").alias("json"))


def landed_post_fields(landed: DataFrame) -> DataFrame:
    """Fields of posts read back from JSON lines with an inferred schema."""
    rt_id = F.col("retweeted_status.id") if "retweeted_status" in landed.columns else F.lit(None).cast("long")
    return landed.select(
        "id",
        "text",
        F.col("timestamp_ms"),
        F.col("user.screen_name").alias("screen_name"),
        rt_id.alias("retweeted_id"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def run_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def run_sentiment_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment(_posts(spark, tables_dir), _lexicon(spark, tables_dir), compat=True)


def run_lexicon_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_lookup(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def run_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_counts(_posts(spark, tables_dir))


def run_hashtags_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtags_top(_posts(spark, tables_dir))


def run_hashtags_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtags_least(_posts(spark, tables_dir))


def run_top_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_retweets(_posts(spark, tables_dir))


def run_track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_filter(_posts(spark, tables_dir))


def run_token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_lengths(_posts(spark, tables_dir))


def run_user_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_names(_posts(spark, tables_dir))


def run_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    root = scratch_path(spark, "post-archive")
    return read_archive(spark, archive_posts(_posts(spark, tables_dir), root))


def run_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    root = scratch_path(spark, "post-landing")
    archive_posts(_posts(spark, tables_dir), root)
    return landed_post_fields(scan_json_inferred(spark, root))

"""Plan shapes that matter at scale: no Python per row, bounded top-k, broadcasts, pushdown."""

import pytest

from signalworks.plans import access_log, calls, posts, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [calls.run_top_callers, access_log.run_top_endpoints, posts.run_hashtags_top, posts.run_top_retweets],
)
def test_top_k_is_bounded(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[0]


def test_lexicon_is_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_of(posts.run_sentiment(spark, sf_dir))


def test_company_list_is_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_of(tables.run_goods_with_company(spark, sf_dir))


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = plan_of(calls.run_consumer_summary(spark, sf_dir))
    assert "StringStartsWith(calling,55503)" in plan
    assert "dest_bandwidth" not in plan
    plan = plan_of(calls.run_provider_summary_2024(spark, sf_dir))
    assert "StringStartsWith(called_date,2024)" in plan


def test_call_copies_removed_by_hash_aggregate(spark, sf_dir):
    plan = plan_of(calls.run_provider_summary(spark, sf_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_per_window_ranks_are_limited_before_the_shuffle(spark, sf_dir):
    from pyspark.sql import functions as F

    from signalworks.operators.ranking import rank_within

    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = plan_of(rank_within(df, ["g"], [F.col("v").desc()], 3))
    assert "WindowGroupLimit" in plan


def test_sentiment_shuffles_posts_once(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(posts.run_sentiment(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2 and "ReusedExchange" in plan


def test_global_row_number_matches_single_task_numbering(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from signalworks.operators.ranking import global_row_number
    from tests.oracle import rows_of

    df = spark.range(5000).select((F.col("id") * 7919 % 101).alias("s"), F.col("id")).repartition(7)
    order = [F.col("s").desc(), F.col("id").asc()]
    got = rows_of(global_row_number(df, order))
    want = rows_of(df.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    assert got == want
    plan = plan_of(global_row_number(df, order))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_sql_reports_deduplicate_calls_once(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(calls.run_sql_reports(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2


def test_numbering_loses_no_rows_of_a_wide_table(spark):
    from pyspark.sql import functions as F

    from signalworks.operators.ranking import global_row_number

    rows = spark.range(200_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
    got = global_row_number(rows, [F.xxhash64("id"), F.col("id")]).agg(F.count("rank"), F.countDistinct("rank"), F.min("rank"), F.max("rank"))
    assert tuple(got.first()) == (200_000, 200_000, 1, 200_000)

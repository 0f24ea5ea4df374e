"""Calls in progress at the same time on one number, and calls with all their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.functions.durations import calendar_day, call_seconds, wall_clock
from signalworks.plans.calls import is_forwarded, provider_of
from signalworks.sources.tables import read_table


def overlapping_calls(raw: DataFrame) -> DataFrame:
    """For each call, how many other calls of the same number were in progress during it: call_id, calling, overlapping.

    No two calls are compared.  A call overlaps those that start before it ends, except those that
    end before it starts, so two running counts answer for it.  They are made within each day and
    raised by the counts of the days before, which spreads a number with very many calls over its days.

    Calls move once, to the days on which they start and end, where their copies meet as well.  The days
    before matter only where a call is in progress at midnight: elsewhere as many have ended as started.
    """
    calls = raw.filter(F.col("calling").isNotNull()).select(
        "call_id", "calling", wall_clock("start_time").alias("start"), wall_clock("end_time").alias("end")
    )
    days_of = F.array_distinct(F.array(F.to_date("start"), F.to_date("end")))
    # Rows double once they are dealt, so small partitions aren't merged.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = calls.filter("start < end").withColumn("day", F.explode(days_of)).repartition(parts, "calling", "day")

    # At the same second ends come first, as a call that starts then doesn't overlap them.
    edges = F.array(*[
        F.struct(F.col(at).alias("at"), F.lit(is_start).alias("is_start"), F.col(other).alias("other")) for at, is_start, other in [("end", 0, "start"), ("start", 1, "end")]
    ])
    edges = calls.select("call_id", "calling", "day", F.inline(edges)).filter(F.to_date("at") == F.col("day"))
    copies = Window.partitionBy("calling", "day", "at", "is_start", "call_id", "other").orderBy("call_id")
    edges = edges.withColumn("copy", F.row_number().over(copies)).filter("copy = 1")

    in_day = Window.partitionBy("calling", "day").orderBy("at", "is_start")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts, ends = F.sum("is_start"), F.sum(1 - F.col("is_start"))
    edges = edges.withColumns({"starts_today": starts.over(so_far), "ends_today": ends.over(so_far), "next": F.lead("at").over(in_day)})

    until = Window.partitionBy("calling").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = edges.filter("next IS NULL").select(
        "calling", "day", "starts_today", "ends_today", F.sum("starts_today").over(until).alias("starts"), F.sum("ends_today").over(until).alias("ends")
    )
    over_midnight = days.filter("starts > ends OR starts - starts_today > ends - ends_today").selectExpr(
        "calling", "day", "starts - starts_today AS starts_before", "ends - ends_today AS ends_before"
    )

    # The edges lie dealt and sorted by these keys already, so a merge needs no copy of the other side on each machine.
    counted = edges.join(over_midnight.hint("merge"), ["calling", "day"], "left")
    none = F.lit(0).cast("long")
    change = F.when(F.col("is_start") == 0, F.col("starts_today") + F.coalesce("starts_before", none))
    change = change.otherwise(-F.col("ends_today") - F.coalesce("ends_before", none))
    return counted.groupBy("call_id", "calling").agg((F.sum(change) - 1).alias("overlapping"))


def call_cube(raw: DataFrame) -> DataFrame:
    """Calls and talk time by provider, month and forwarding, with every subtotal and the grand total.

    ``by_provider``, ``by_month`` and ``by_forwarded`` tell whether a row is split by that key, so a
    subtotal isn't taken for the calls whose key is NULL.  Subtotals are made from the counts of the
    finest split, not from the calls.
    """
    calls = raw.select(
        "call_id",
        provider_of().alias("provider"),
        F.date_format(calendar_day("called_date"), "yyyy-MM").alias("month"),
        is_forwarded().alias("forwarded"),
        F.coalesce(call_seconds("start_time", "end_time"), F.lit(0).cast("long")).alias("seconds"),
    ).distinct()
    keys = ["provider", "month", "forwarded"]
    finest = calls.groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"), F.sum("seconds").alias("seconds"))
    split = [(F.grouping(k) == 0).alias(f"by_{k}") for k in keys]
    cube = finest.cube(*keys).agg(*split, F.sum("calls").alias("total_calls"), F.sum("seconds").alias("total_seconds"))
    return cube.select(*[f"by_{k}" for k in keys], *keys, "total_calls", "total_seconds")


# ---- jobs over a folder of tables -------------------------------------------------

OVERLAPPING_CALLS_SQL = """
WITH c AS (
  SELECT DISTINCT call_id, calling, try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS s, try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS e
  FROM call_records WHERE calling IS NOT NULL),
k AS (SELECT * FROM c WHERE s < e)
SELECT a.call_id, a.calling, count(b.call_id) AS overlapping
FROM k a LEFT JOIN k b ON a.calling = b.calling AND a.call_id <> b.call_id AND a.s < b.e AND b.s < a.e GROUP BY ALL
"""
CALL_CUBE_SQL = """
WITH c AS (
  SELECT DISTINCT call_id, calling[1:5] AS provider, strftime(try_strptime(called_date, '%Y-%m-%d'), '%Y-%m') AS month,
         coalesce(original_called <> final_called, false) AS forwarded,
         greatest(0, coalesce(date_diff('second', try_strptime(start_time, '%Y-%m-%d %H:%M:%S'), try_strptime(end_time, '%Y-%m-%d %H:%M:%S')), 0)) AS seconds
  FROM call_records)
SELECT grouping(provider) = 0 AS by_provider, grouping(month) = 0 AS by_month, grouping(forwarded) = 0 AS by_forwarded,
       provider, month, forwarded, count(*) AS total_calls, sum(seconds)::BIGINT AS total_seconds
FROM c GROUP BY CUBE (provider, month, forwarded)
"""


def run_overlapping_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_calls(read_table(spark, tables_dir, "call_records"))


def run_call_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_cube(read_table(spark, tables_dir, "call_records"))

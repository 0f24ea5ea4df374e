"""A keyed table as it was at past versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = 64


def values_as_of(puts: DataFrame, reads: DataFrame, columns: Sequence[str] = ("value1", "value2", "value3"), spans: int = SPANS) -> DataFrame:
    """For each read ``(key, as_of)``, the newest non-NULL value of each column up to that version, and the newest version.

    Writes and reads are put in one order and the latest value is carried along.  This is done
    within spans of versions that hold about equally many writes; what earlier spans left behind
    is then carried from span to span, one row each.  So a key with very many writes is worked on
    by many tasks.
    """
    bounds = puts.agg(F.percentile_approx("version", [i / spans for i in range(1, spans)])).first()[0] or []
    carried = [*columns, "version"]
    no_values = [F.lit(None).cast(puts.schema[c].dataType).alias(c) for c in carried]
    # Of a write and a read at the same version, the write comes first.
    events = puts.select("key", F.col("version").alias("at"), F.lit(0).alias("is_read"), *carried)
    events = events.unionByName(reads.select("key", F.col("as_of").alias("at"), F.lit(1).alias("is_read"), *no_values).distinct())
    events = events.withColumn("span", F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col("at"))))

    within = Window.partitionBy("key", "span").orderBy("at", "is_read").rowsBetween(Window.unboundedPreceding, 0)
    latest = events.select("key", "at", "is_read", "span", *[F.last(c, ignorenulls=True).over(within).alias(c) for c in carried])
    # The version is never NULL in a write, so ordering by it picks the newest value there is.
    left = events.filter("is_read = 0").groupBy("key", "span").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in carried])
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    # A span with reads only has to know what was left before it, too.
    spans_seen = events.select("key", "span").distinct().join(left, ["key", "span"], "left")
    before = spans_seen.select("key", "span", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in carried])
    found = latest.filter("is_read = 1").join(before, ["key", "span"])
    return found.select("key", F.col("at").alias("as_of"), *[F.coalesce(c, f"{c}_before").alias(c) for c in carried])

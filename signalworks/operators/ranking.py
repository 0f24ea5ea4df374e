"""Counting and ranking.

Rankings compare counts and then the key itself, ascending, so ties always resolve the
same way.  ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps
only its own best ``n`` rows, so no full sort and no single-task bottleneck.  Per-group
rankings use ``row_number`` under a filter, which Spark turns into a ``WindowGroupLimit``
that also trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalworks.session import write_scratch


def count_by(df: DataFrame, key: str, count_name: str = "hits") -> DataFrame:
    """Rows per non-NULL key value (partial aggregation runs map-side, so hot keys stay cheap)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def order_counts(count_name: str, key: str, ascending: bool = False) -> list[Column]:
    first = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    return [first, F.col(key).asc()]


def top_by(counts: DataFrame, key: str, count_name: str, n: int | None, ascending: bool = False) -> DataFrame:
    """The ``n`` rows with the highest (or lowest) count, ties by key ascending; all rows when n is None."""
    ordered = counts.orderBy(*order_counts(count_name, key, ascending))
    return ordered if n is None else ordered.limit(n)


def top_counts(df: DataFrame, key: str, n: int | None = 10, count_name: str = "hits", ascending: bool = False) -> DataFrame:
    """Count rows per key and keep the ``n`` most (or least) frequent keys."""
    return top_by(count_by(df, key, count_name), key, count_name, n, ascending)


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int | None,
    rank_name: str = "rank",
) -> DataFrame:
    """Number rows 1.. inside each group by the given order and keep ranks up to ``n``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked if n is None else ranked.filter(F.col(rank_name) <= n)


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1.. in a total order without gathering them in one task.

    The sort is range-partitioned over many tasks; each row's number is its position in
    its sorted partition plus the sizes of all earlier partitions, a prefix sum over one
    small row per partition.  The sorted rows are stored once with their partition, so the
    positions and the sizes speak of the same partitions.  ``order_by`` must be a total order
    (end with a unique key).
    """
    ordered = write_scratch(df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()), "ranked")
    inside = Window.partitionBy("_part").orderBy(*order_by)
    numbered = ordered.withColumn("_pos", F.row_number().over(inside))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_off")
    return (
        numbered.join(offsets, "_part")
        .withColumn(name, (F.col("_pos") + F.col("_off")).cast("int"))
        .drop("_part", "_pos", "_off")
    )

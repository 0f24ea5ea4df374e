"""Cell-by-cell maxima of integer vectors, per grid.

Each vector is exploded with its positions and the maximum is a grouped aggregate on
(grid, position).  Partial maxima are taken on every task before the shuffle, so a grid
holding most rows sends only one row per position from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ranking import global_row_number
from signalworks.sources.tables import read_table


def elementwise_max(df: DataFrame, col: str = "cells", keys: Sequence[str] = ("grid",), floor: int | None = None) -> DataFrame:
    """keys, position (0-based), value: the largest non-NULL cell at each position.

    A position that some row has but whose cells are all NULL gives NULL (or ``floor``).
    With ``floor`` the value is never below it.
    """
    cells = df.select(*keys, F.posexplode(col).alias("position", "value"))
    out = cells.groupBy(*keys, "position").agg(F.max("value").alias("value"))
    if floor is not None:
        out = out.withColumn("value", F.greatest(F.coalesce("value", F.lit(floor)), F.lit(floor)))
    return out.select(*keys, F.col("position").cast("int").alias("position"), F.col("value").cast("int").alias("value"))


def matrix_max(df: DataFrame, col: str = "matrix", keys: Sequence[str] = (), floor: int | None = None) -> DataFrame:
    """The same over matrices (arrays of rows): keys, i, j, value."""
    rows = df.select(*keys, F.posexplode(col).alias("i", "row"))
    cells = rows.select(*keys, "i", F.posexplode("row").alias("j", "value"))
    out = cells.groupBy(*keys, "i", "j").agg(F.max("value").alias("value"))
    if floor is not None:
        out = out.withColumn("value", F.greatest(F.coalesce("value", F.lit(floor)), F.lit(floor)))
    return out


def matrices_of_rows(df: DataFrame, height: int, keys: Sequence[str] = ("grid",), order: str = "row_id", col: str = "cells") -> DataFrame:
    """Rows of one-dimensional cells joined to matrices of ``height`` rows, by ``order`` within the keys: keys, matrix.

    The rows are numbered over all tasks, so a key that holds most of them isn't sorted by one.
    """
    numbered = global_row_number(df.select(*keys, order, col), [*[F.col(k) for k in keys], F.col(order)], "_at")
    first = numbered.groupBy(*keys).agg(F.min("_at").alias("_first"))
    place = F.col("_at") - F.col("_first")
    rows = numbered.join(first, [*keys]).withColumns({"_matrix": F.floor(place / height), "_row": place % height})
    # A NULL row keeps its place as an empty one.
    row = F.struct("_row", F.coalesce(col, F.array().cast(df.schema[col].dataType)).alias("cells"))
    return rows.groupBy(*keys, "_matrix").agg(F.sort_array(F.collect_list(row)).getField("cells").alias("matrix")).drop("_matrix")


def run_elementwise_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elementwise_max(read_table(spark, tables_dir, "matrix_rows"))


def run_elementwise_max_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elementwise_max(read_table(spark, tables_dir, "matrix_rows"), floor=1)

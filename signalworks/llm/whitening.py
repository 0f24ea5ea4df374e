"""Whitening of embeddings: their main directions, each scaled to variance one.

Vectors are rounded to whole numbers, centred, numbered and put into a distributed matrix of
blocks.  Its transpose times itself is the scatter of all dimensions, a small matrix whose
eigenvectors are found on the driver.  The matrix of all rows times these, scaled, projects every row.

Repeated vectors shape the directions once, however many rows hold them, so a vector that a
third of all rows share doesn't bend them.  Every row is projected under a number of its own, so
no group of equal vectors is gathered anywhere.

Defined cases: a vector that is NULL or holds a NULL, infinite or undefined number is left out;
shorter vectors are filled up with zeros; numbers beyond ``LARGEST`` count as this; directions in
which the vectors don't vary have no whitened value and are left out, so one distinct vector
gives no rows; repeated rows and ids are all returned; an empty table gives an empty result; a
deviation beyond 64 bits is NULL.  Of further columns none is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.nearest import is_finite
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
LARGEST = 1 << 40
BLOCK_ROWS = 1024
GROUP_BLOCKS = 64  # blocks that a task holds at once
FLAT = 1e-12  # directions with a smaller share of the variance are rounding errors


def _numbered(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``(id, x, index)``: ``size`` whole numbers for each row of ``(id, vector)``, and its place among all; also how many rows there are."""

    def whole(i: Column) -> Column:
        scaled = F.floor(SCALE * F.coalesce(F.get("vector", i).cast("double"), F.lit(0.0)))
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), scaled))

    rows = rows.select("id", F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: whole(i - 1)).alias("x"))
    # The number that Spark gives holds the partition and the place in it; what came before is added up.
    placed = write_scratch(rows.withColumn("at", F.monotonically_increasing_id()), "whitening-rows")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    first, offsets = 0, []
    for part, count in placed.groupBy("part").count().orderBy("part").collect():
        offsets.append((part, first))
        first += count
    offsets = rows.sparkSession.createDataFrame(offsets, "part long, first long")
    index = F.col("first") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "part").select("id", "x", index.alias("index")), first


def _blocks(rows: DataFrame, means: np.ndarray) -> BlockMatrix:
    """The centred rows of ``(index, x)`` as a matrix; rows that aren't given are zero.

    Each block is filled at once from its rows, which costs far less than Spark's conversion of single rows.
    """
    size = means.size

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((BLOCK_ROWS, size))
        table[group["index"].to_numpy() % BLOCK_ROWS] = np.stack([*group["x"]]) - means
        return pd.DataFrame({"block": [key[0]], "cells": [table.ravel("F")]})

    filled = rows.groupBy((F.col("index") / BLOCK_ROWS).cast("int").alias("block")).applyInPandas(fill, "block int, cells array<double>")
    matrix = BlockMatrix(filled.rdd.map(lambda r: ((r.block, 0), DenseMatrix(BLOCK_ROWS, size, r.cells))), BLOCK_ROWS, size)
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``(index, places)`` of a matrix that is one block wide."""

    def cut(block: tuple) -> Iterator[tuple[int, list[float]]]:
        (number, _), cells = block
        return ((number * BLOCK_ROWS + i, places) for i, places in enumerate(cells.toArray().tolist()))

    return matrix.blocks.flatMap(cut).toDF("index long, places array<double>")


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself, summed in groups of blocks so that no task holds it whole."""
    groups = -(-rows.numRowBlocks // GROUP_BLOCKS)
    # Spark's own multiplication takes the number of groups; the Python class doesn't pass it on.
    left, right = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper._java_model
    return BlockMatrix(left.call("multiply", right, groups), rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's place along each main direction.

    Columns: the id, ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean, times n squared), ``whitened``, ``explained`` (the direction's share of all variance) and
    ``identity_error`` (how far the whitened values' covariance is from the identity).
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(is_finite("vector"))
    names = f"{id_col} {given.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = given.agg(F.max(F.size("vector"))).first()[0]
    if not size:
        return spark.createDataFrame([], names)
    rows, n_rows = _numbered(given, size)
    distinct = write_scratch(rows.groupBy("x").agg(F.min("index").alias("index")), "whitening-distinct")
    n = distinct.count()
    sums = [0] * size
    for place, total in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    means = np.array([s / n for s in sums])

    values, directions = np.linalg.eigh(_scatter(_blocks(distinct, means)) / n)
    order = np.argsort(-values)[:components]
    order = order[values[order] > FLAT * values.sum()]
    if not order.size:
        return spark.createDataFrame([], names)
    scale = DenseMatrix(size, order.size, (directions[:, order] / np.sqrt(values[order])).ravel("F").tolist())
    # As many parts as keep a task's share of the rows small.
    scale = BlockMatrix(spark.sparkContext.parallelize([((0, 0), scale)], -(-n_rows // (BLOCK_ROWS * GROUP_BLOCKS))), size, order.size)
    placed = write_scratch(_rows(_blocks(rows, means).multiply(scale)), "whitening-places")

    pairs = [(i, j) for i in range(order.size) for j in range(i + 1)]
    products = [F.covar_pop(F.col("places")[i], F.col("places")[j]) for i, j in pairs]
    covariance = placed.join(distinct.select("index"), "index", "left_semi").agg(*products).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))

    far = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(far, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    share = F.lit((values[order] / values.sum()).tolist())
    found = rows.select("id", "index", deviation.alias("deviation")).join(placed, "index")
    return found.select("id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def run_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four main directions of all."""
    return whitened(read_table(spark, tables_dir, "embeddings"))

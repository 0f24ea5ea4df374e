"""Exact nearest neighbours by inner product, in three phases under one threshold.

Vectors are rounded to whole numbers and cut into slices; a row's local scores are its products
with the query slice by slice, and their sum is its score.

1. Every task lists the rows with the highest local scores of each slice and adds up what these
   rows score in all slices.  The k-th best of these sums over all tasks is a cutoff that k rows
   are known to reach.
2. The cutoff is broadcast.  A row that reaches it must reach its even share in at least one
   slice, so only such entries are collected.
3. The remaining slices of the collected entries are added up exactly.  What reaches the cutoff
   leaves the task: little more than k rows of each query over all tasks.

Queries are worked through in blocks of bounded size, which is all that reaches the driver, along
with one cutoff for each.  The vectors are never moved.

Defined cases: a vector that is NULL or holds a NULL, infinite or undefined number takes no part;
shorter vectors are filled up with zeros, so an empty one scores zero; numbers so large that a
score could leave 64 bits count as the largest that can't; equal scores are ranked by ascending
id, a NULL id last; rows with a query's own id are never its neighbours, and rows that repeat it
are one query, asked with the smallest of their vectors; rows that repeat another id are
neighbours one by one; an empty table gives an empty result.  Of further columns none is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, product
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.best import NO_ID, Best
from signalworks.operators.ranking import rank_within
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

TOP = 5
SCALE = 256
SLICES = 2
QUERY_BLOCK = 1 << 14  # queries that are broadcast at once
TILE = 1024  # rows and queries whose scores are made at once
FOUND = "query_id long, id long, score long"


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds numbers only."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whole_numbers(vectors: list[np.ndarray], size: int, small: bool) -> np.ndarray:
    """One row for each vector, scaled and rounded down.

    Small numbers stay doubles, which multiply faster.  Others are bounded so that no sum leaves 64 bits.
    """
    table = np.zeros((len(vectors), size))
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    table = np.floor(SCALE * table)
    if small:
        return table
    bound = isqrt(NO_ID // max(size, 1))
    return np.where(np.abs(table) < bound, table, np.copysign(bound, table)).astype(np.int64)


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each column."""
    marks = np.zeros(scores.shape, bool)
    first = max(0, len(scores) - k)
    np.put_along_axis(marks, np.argpartition(scores, min(first, len(scores) - 1), axis=0)[first:], True, axis=0)
    return marks


def _collected(asked: np.ndarray, asked_ids: np.ndarray, small: bool, k: int, cutoffs: np.ndarray | None = None):
    """``(query, id, score)``: the best rows of one task, among those in the local lists or, given cutoffs, those that may reach them."""
    cuts = [asked.shape[1] * s // SLICES for s in range(SLICES + 1)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(asked), k)
        for batch in batches:
            for at, first in product(range(0, len(batch), TILE), range(0, len(asked), TILE)):
                part, queries = batch.iloc[at : at + TILE], asked[first : first + TILE]
                ids, table = part["id"].to_numpy(), whole_numbers([*part["vector"]], asked.shape[1], small)
                local = [table[:, a:b] @ queries[:, a:b].T for a, b in zip(cuts, cuts[1:])]
                if cutoffs is None:
                    lists = [_highest(scores, k + 1) for scores in local]  # one more, as the query's own row may be there
                else:
                    lists = [scores >= cutoffs[first : first + TILE] // SLICES for scores in local]
                row, query = np.nonzero(reduce(np.logical_or, lists))
                scores = sum(x[row, query] for x in local).astype(np.int64)
                query += first
                enough = (ids[row] != asked_ids[query]) & (scores >= best.least[query])
                if cutoffs is not None:
                    enough &= scores >= cutoffs[query]
                best.add(query[enough], ids[row[enough]], scores[enough])
        yield pd.DataFrame({"query_id": asked_ids[best.query], "id": best.ids, "score": best.scores})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest products with each query: ``query_id``, ``rank``, the row's id and ``score``."""
    columns = [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows, asked = (df.select(*columns).filter(is_finite("vector")) for df in (vectors, queries))
    asked = write_scratch(asked.groupBy("id").agg(F.min("vector").alias("vector")), "nearest-queries")
    extent = rows.unionByName(asked).agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    size = extent[0] or 0
    small = size * (SCALE * (extent[1] or 0) + 1) ** 2 < 1 << 53  # doubles hold all sums exactly
    results = [vectors.sparkSession.createDataFrame([], FOUND)]
    for block in batched(asked.toLocalIterator(), QUERY_BLOCK):
        ids = np.array([row.id for row in block])
        table = whole_numbers([row.vector for row in block], size, small)
        listed = rank_within(rows.mapInPandas(_collected(table, ids, small, k), FOUND), ["query_id"], [F.col("score").desc()], k)
        reached = dict(listed.filter(F.col("rank") == k).select("query_id", "score").collect())
        cutoffs = np.array([reached.get(i, -NO_ID - 1) for i in ids.tolist()])  # with fewer than k rows, all are wanted
        results.append(write_scratch(rows.mapInPandas(_collected(table, ids, small, k, cutoffs), FOUND), "nearest-found"))
    ranked = rank_within(reduce(DataFrame.unionByName, results), ["query_id"], [F.col("score").desc(), F.col("id")], k)
    return ranked.select(F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")


# ---- jobs over a folder of tables -------------------------------------------------

# What the search returns, over embeddings.
NEAREST_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS x FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.x, v.x) DESC, v.vec_id)::INTEGER AS rank,
       v.vec_id, list_inner_product(q.x, v.x)::BIGINT AS score
FROM v AS q, v WHERE q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id QUALIFY rank <= 5
"""


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))

"""Ranked lexical search: for each of a set of questions, the documents whose terms fit it best.

A term weighs more the fewer documents hold it; within a document it counts for more the more
often it occurs and the shorter the document is.  Weights and impacts are whole numbers, so a
score is exact and doesn't depend on the order of its sum.

Every document is read once and leaves only the terms that questions use.  Then a tile of
documents is laid out as a dense matrix of impacts, with one column for each term of a tile of
questions, and multiplied by the matrix of these questions' weights.  A product of two tiles
sums at most ``TERM_TILE`` terms, which keeps it below 2^53, where doubles are exact; sums over
several tiles are made in integers.  Each task keeps the best documents of every question, ties
included in a fixed order, so only these are moved.

Questions are worked through in blocks of bounded size, which is all that is broadcast.

Defined cases: a NULL or empty text has no terms; such a document is never found and such a
question finds nothing; rows that repeat a question's id are one question with the terms of all;
repeated documents are found as often as they are there; a NULL id is an id like any other, last
among equal scores; an empty table on either side gives an empty result.  Of further columns none
is read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from signalworks.llm.best import NO_ID, Best
from signalworks.operators.ranking import rank_within
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

# Digits, letters and whatever is not ASCII, in UTF-8 with A-Z already lowered.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOP = 10
BLOCK_TERMS = 1 << 17  # terms of all questions in a block; one longer question is a block of its own
QUESTION_TILE = 128
TERM_TILE = 4096  # 4096 products of a weight below 50,000 and an impact of at most 1,000,000 stay below 2^53
DOCUMENT_TILE = 512


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return TERM.findall((text or "").encode().lower())  # bytes: lowers ASCII letters only


def _question_blocks(questions: DataFrame) -> Iterator[list[Row]]:
    """Questions with their distinct terms, in blocks of at most ``BLOCK_TERMS`` terms."""

    @F.pandas_udf("array<binary>")
    def own_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list({*terms(t)}) for t in texts], dtype="object")

    rows = questions.select("item", F.explode(own_terms("text")).alias("term")).groupBy("item").agg(F.collect_set("term").alias("terms"))
    block, size = [], 0
    for row in write_scratch(rows, "lexical-questions").toLocalIterator():
        if block and size + len(row.terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield block


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: a document's number of terms, and how often it holds those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        number, rows = shared.value, []
        for text in texts:
            found = Counter(terms(text))
            known = number.keys() & found.keys()
            rows.append((found.total(), [number[t] for t in known], [found[t] for t in known]))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return write_scratch(docs.select("id", count("text").alias("found")).select("id", "found.*").filter("n > 0"), "lexical-documents")


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _weight_tiles(block: list[np.ndarray], weights: np.ndarray) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each tile of questions: its bounds, and its terms with their weights by question, in tiles of terms."""
    for first in range(0, len(block), QUESTION_TILE):
        tile = block[first : first + QUESTION_TILE]
        vocabulary = np.unique(np.concatenate(tile))
        table = np.zeros((vocabulary.size, len(tile)))
        for i, own in enumerate(tile):
            table[np.searchsorted(vocabulary, own), i] = weights[own]
        cuts = range(0, vocabulary.size, TERM_TILE)
        yield first, first + len(tile), [(vocabulary[c : c + TERM_TILE], table[c : c + TERM_TILE]) for c in cuts]


def _search(block: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int):
    """``(question, id, score)``: the best documents of every question of a block, among those of one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles, best = list(_weight_tiles(block, weights)), Best(len(block), k)
        column = np.empty(weights.size, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_TILE):
                docs = batch.iloc[at : at + DOCUMENT_TILE]
                ids, sizes = docs["id"].to_numpy(), docs["terms"].str.len().to_numpy()
                row, term = np.repeat(np.arange(len(docs)), sizes), np.concatenate([*docs["terms"]])
                count = np.concatenate([*docs["counts"]]).astype(np.int64)
                # Python's integers, as the product may exceed 64 bits in a very large collection.
                extent = np.array([10 + 90 * n * documents // length for n in docs["n"].tolist()], np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * extent[row])
                for first, last, parts in tiles:
                    scores = np.zeros((len(docs), last - first), np.int64)
                    for vocabulary, table in parts:
                        column.fill(-1)
                        column[vocabulary] = np.arange(vocabulary.size)
                        place = column[term]
                        dense = np.zeros((len(docs), vocabulary.size))
                        dense[row[place >= 0], place[place >= 0]] = impact[place >= 0]
                        scores += (dense @ table).astype(np.int64)
                    doc, question = np.nonzero(scores >= np.maximum(best.least[first:last], 1))
                    best.add(question + first, ids[doc], scores[doc, question])
        yield pd.DataFrame({"question": best.query, "id": best.ids, "score": best.scores})

    return run


def search(
    docs: DataFrame, questions: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every question: its id, ``rank`` from 1, the document's id and ``score``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    asked = questions.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_type = asked.schema["item"].dataType
    results = [spark.createDataFrame([], StructType([StructField("item", item_type), *(StructField(c, LongType()) for c in ("id", "score"))]))]
    for block in _question_blocks(asked):
        vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for row in block for t in row.terms}))}
        counted = _counted(texts, vocabulary)
        documents, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        weights = np.full(len(vocabulary), term_weight(documents, 0))
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = term_weight(documents, holding)
        numbers = [np.array([vocabulary[bytes(t)] for t in row.terms]) for row in block]
        found = counted.mapInPandas(_search(numbers, weights, documents, length, k), "question long, id long, score long")
        names = StructType([StructField("question", LongType()), StructField("item", item_type)])
        items = spark.createDataFrame([(i, row.item) for i, row in enumerate(block)], names)
        ranked = rank_within(found, ["question"], [F.col("score").desc(), F.col("id")], k).drop("rank")
        results.append(write_scratch(ranked.join(items, "question").select("item", "id", "score"), "lexical-found"))
    ranked = rank_within(reduce(DataFrame.unionByName, results), ["item"], [F.col("score").desc(), F.col("id")], k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")


# ---- jobs over a folder of tables -------------------------------------------------

# What the search returns, over documents and benchmark.
SEARCH_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM benchmark),
size AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM size),
held AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
weight AS (SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM held, corpus GROUP BY term, docs),
score AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // length))))::BIGINT AS score
  FROM q JOIN held USING (term) JOIN weight USING (term) JOIN size USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM score WHERE score > 0 QUALIFY rank <= 10
"""


def run_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

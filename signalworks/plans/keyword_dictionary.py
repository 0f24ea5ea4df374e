"""Counts of very many keywords in the fields of a table, found in one reading."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalworks.session import write_scratch

BLOCK_KEYWORDS = 1 << 17  # keywords that are searched in one reading


def _count(keywords: list[str]):
    """``(keyword, occurrences, rows)``: fields of one task's rows that contain a keyword, and rows with such a field."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for number, keyword in enumerate(keywords):
            automaton.add_word(keyword, number)
        automaton.make_automaton()
        fields, rows = [0] * len(keywords), [0] * len(keywords)
        for batch in batches:
            for row in batch.itertuples(index=False):
                in_row = set()
                for field in row:
                    if isinstance(field, str):
                        in_field = {number for _, number in automaton.iter(field)}
                        in_row |= in_field
                        for number in in_field:
                            fields[number] += 1
                for number in in_row:
                    rows[number] += 1
        found = [(keywords[i], fields[i], n) for i, n in enumerate(rows) if n]
        yield pd.DataFrame(found, columns=["keyword", "occurrences", "rows"], dtype="object")

    return run


def dictionary_counts(table: DataFrame, keywords: DataFrame, keyword_col: str = "keyword", rows_name: str = "rows") -> DataFrame:
    """For each keyword found: the fields of ``table`` that contain it anywhere, and the rows with such a field.

    All keywords are looked for at once by one automaton, so a field is read once however many there
    are.  A list longer than ``BLOCK_KEYWORDS`` is worked through in blocks, each a reading of its own.
    Case counts; NULL fields and empty keywords match nothing.
    """
    texts = table.select(*[F.col(c).cast("string") for c in table.columns])
    wanted = write_scratch(keywords.select(F.col(keyword_col).alias("keyword")).filter("keyword <> ''").distinct(), "keywords")
    found = table.sparkSession.createDataFrame([], "keyword string, occurrences long, rows long")
    for block in batched(wanted.toLocalIterator(), BLOCK_KEYWORDS):
        counts = texts.mapInPandas(_count([row.keyword for row in block]), found.schema)
        counts = counts.groupBy("keyword").agg(F.sum("occurrences").alias("occurrences"), F.sum("rows").alias("rows"))
        found = found.unionByName(counts)
    return found.withColumnRenamed("rows", rows_name)

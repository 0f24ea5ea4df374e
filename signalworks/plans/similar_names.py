"""Member ages and scores joined on names that are spelt slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalworks.plans.tables import whole_int


def _spellings(name: Column) -> Column:
    """Hashes of a name as it is and with each single character left out."""
    without = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, F.length(name)))),
    )
    return F.array_distinct(F.array_append(F.when(name == "", F.array().cast("array<bigint>")).otherwise(without), F.xxhash64(name)))


def similar_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(left, right)``: names of ``left(name)`` and ``right(name)`` that are equal or one inserted, deleted or replaced character apart.

    Two such names agree once at most one character is left out of each, so they meet under a
    shared hash of these spellings.  Names that don't are never compared.
    """
    sides = [df.filter("name is not null").select("name").distinct().select(F.col("name").alias(side), F.explode(_spellings(F.col("name"))).alias("spelling"))
             for df, side in ((left, "left"), (right, "right"))]
    pairs = sides[0].join(sides[1], "spelling").select("left", "right").distinct()
    return pairs.filter(F.levenshtein("left", "right") <= 1)


def similar_member_scores(ages: DataFrame, scores: DataFrame) -> DataFrame:
    """Ages and scores of members whose names are at most one character apart: name, score_name, age, score."""
    pairs = similar_pairs(ages, scores)
    named = ages.select(F.col("name").alias("left"), whole_int("age").alias("age")).join(pairs, "left")
    scored = scores.select(F.col("name").alias("right"), whole_int("score").alias("score"))
    return named.join(scored, "right").select(F.col("left").alias("name"), F.col("right").alias("score_name"), "age", "score")

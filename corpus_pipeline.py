"""From raw documents to token ids: quality rules, near duplicates, benchmark leaks, personal data, encoding.

Every stage is a function of the session, the documents that the stage before it kept, and the
folder of tables; its result is written and read back, so a later stage never repeats an earlier
one.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.leaks import without_leaks
from signalworks.llm.pieces import with_ids
from signalworks.llm.quality import keep_good
from signalworks.llm.simhash import without_near_duplicates
from signalworks.llm.surrogates import TRIAL_KEY, with_surrogates
from signalworks.llm.tokens import tokenizer_path
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and credentials; ``n_chars`` follows the new text."""
    replaced = with_surrogates(docs, TRIAL_KEY).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the bytes of the text that each stands for."""
    return with_ids(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs

"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules does not change the
result, only the work: a document leaves at the first rule that rejects it.  The rules are
timed on a sample, which also shows what share of documents each rejects, and those that
reject most for their cost run first.

Defined cases: a NULL text has no words and is rejected like an empty one; repeated rows are
judged alike and all returned; an empty table gives an empty result; existing columns with the
names of the new ones are replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
SAMPLE_ROWS = 2000


class Measures:
    """Counts of one text, each made when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words: all but the white space."""
        return len(self.text) - len(self.raw) + len(self.raw.translate(None, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(1 for line in self.raw.split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        seen: set[bytes] = set()
        again = 0
        for line in self.raw.split(b"\n"):
            if line in seen:
                again += 1
            elif line.strip():
                seen.add(line)
        return again

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of eight words that occur twice or more in the text."""
        n = self.n_words - WINDOW_WORDS + 1
        if n < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ranks = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        # Number the runs of 2, 4 and 8 words: a run is known by the numbers of its two halves.
        for half in (1, 2, 4):
            pairs = ranks[:-half] * (int(ranks.max()) + 1) + ranks[half:]
            _, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[ranks] > 1)
        change = np.bincount(starts, minlength=self.n_words + 1) - np.bincount(starts + WINDOW_WORDS, minlength=self.n_words + 1)
        return int(np.count_nonzero(np.cumsum(change)))


Rule = Callable[[Measures], bool]


def too_few_words(m: Measures) -> bool:
    return m.n_words < 20


def repeats_itself(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 30 * m.n_words


def odd_word_length(m: Measures) -> bool:
    """Words shorter than 2 or longer than 15 characters on average."""
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


def many_symbols(m: Measures) -> bool:
    """More than one symbol for every ten words."""
    return 10 * m.n_symbols > m.n_words


def many_repeated_lines(m: Measures) -> bool:
    return 100 * m.n_dup_lines > 30 * m.n_lines


BASE_RULES: tuple[Rule, ...] = (too_few_words, repeats_itself)
RULES: tuple[Rule, ...] = (*BASE_RULES, odd_word_length, many_symbols, many_repeated_lines)


def rule_profile(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(rule, seconds, rejected, seen)`` over a random sample of about ``sample_rows`` documents.

    The sample is measured by the tasks that read it; only these sums leave them.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, rule in enumerate(rules):
                began, rejected = time.perf_counter(), sum(rule(Measures(t)) for t in batch["text"])
                rows.append((k, time.perf_counter() - began, rejected, len(batch)))
            yield pd.DataFrame(rows, columns=["rule", "seconds", "rejected", "seen"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text_col).alias("text")).sample(share, seed=7)
    parts = sample.mapInPandas(measure, "rule int, seconds double, rejected long, seen long")
    return parts.groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("seconds", "rejected", "seen")])


def rules_by_worth(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, those that reject most documents per second of work first."""
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in rule_profile(docs, rules, text_col, sample_rows).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0.0), k))]


def _verdicts(text_col: str, ordered: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """The measures named in ``report`` and ``kept``: rules run in order until one rejects the document."""

    @F.pandas_udf(", ".join([*(f"{c} long" for c in report), "kept boolean"]))
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for m in map(Measures, texts):
            kept = not any(rule(m) for rule in ordered)
            rows.append((*(getattr(m, c) for c in report), kept))
        return pd.DataFrame(rows, columns=[*report, "kept"])

    return verdicts(F.col(text_col))


def judge(docs: DataFrame, ordered: Sequence[Rule], text_col: str = "text", report: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``kept`` (no rule rejects the document) and the measures named in ``report``."""
    judged = docs.withColumn("_verdict", _verdicts(text_col, ordered, report)).drop("kept", *report)
    return judged.select("*", "_verdict.*").drop("_verdict")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns as they were."""
    return docs.filter(_verdicts(text_col, rules_by_worth(docs, rules, text_col))["kept"])


# ---- jobs over a folder of tables -------------------------------------------------


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures, whether a base rule rejects it, and the cascade's verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge(docs, rules_by_worth(docs), report=counts)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *counts, base_failed.alias("base_failed"), "kept")

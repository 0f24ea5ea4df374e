"""Benchmark text inside documents, found by winnowing.

Both sides are cut into words.  Of every six neighbouring runs of five words, the one with the
smallest hash is a fingerprint, so any ten words that a document shares with a benchmark item
contain a fingerprint that both sides have chosen.  Fingerprints are joined by hash, and each
hit is extended to both sides over the neighbouring words, which travel with the fingerprint;
ten words in a row that agree are a leak.  An item of fewer than ten words is one fingerprint,
looked for at every place.

Document fingerprints are held against a bit map of the benchmark's, of fixed size, before
they are moved, so only candidate places are shuffled.

Defined cases: a NULL or empty text has no words and no leak; an item without words matches
nothing; repeated documents are judged alike and all returned; repeated items count once; an
empty table on either side gives no hits; existing columns with the names of the new ones are
replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

# Digits, lower-case letters and whatever is not ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10  # words that must agree
GRAM = 5  # words in a fingerprint
BITS = 24  # the benchmark's bit map has 2^24 bits, two megabytes
FOUND = "array<struct<print: long, size: int, at: int, before: int, around: array<long>>>"


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit number for each word."""
    seen: dict[bytes, int] = {}
    words = WORD.findall((text or "").encode().lower())  # bytes: lowers ASCII letters only
    for w in words:
        if w not in seen:
            seen[w] = xxhash.xxh64_intdigest(w)
    return np.fromiter((seen[w] for w in words), np.uint64, len(words))


def _gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    runs = np.full(words.size - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ words[k : k + runs.size]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


def fingerprints(words: np.ndarray, short_sizes: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, places, hashes)`` of a text's fingerprints: winnowed runs, and every run of a short item's size."""
    if words.size >= WINDOW:
        runs = _gram_hashes(words, GRAM)
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - GRAM + 1)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))  # argmin: the first of equals
        yield GRAM, places, runs[places]
    for size in short_sizes:
        if words.size >= size:
            runs = _gram_hashes(words, size)
            # The size is mixed in, so that a short item's print is not taken for a winnowed one.
            yield -size, np.arange(runs.size), runs ^ np.uint64(size << 56 | 1)


def _scan(text: Column, short_sizes: tuple[int, ...], bits: bytes | None) -> Column:
    """``n_words`` and the fingerprints of a text, those in the bit map if there is one."""
    member = None if bits is None else np.frombuffer(bits, np.uint8)

    def row(text: str | None) -> tuple[int, list[tuple]]:
        words, found = word_hashes(text), []
        for size, places, hashes in fingerprints(words, short_sizes if bits is not None else tuple({words.size} & set(short_sizes))):
            if member is not None:
                slot = (hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)
                hit = member[slot >> 3] >> (slot & 7) & 1 == 1
                places, hashes = places[hit], hashes[hit]
            for at, print_ in zip(places.tolist(), hashes.view(np.int64).tolist()):
                first = max(0, at + GRAM - WINDOW) if size > 0 else at
                last = at + WINDOW if size > 0 else at - size
                found.append((print_, size, at, at - first, words[first:last].view(np.int64)))
        return words.size, found

    @F.pandas_udf(f"n_words long, found {FOUND}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [row(t) for t in texts]
        names = ("print", "size", "at", "before", "around")
        return pd.DataFrame({"n_words": [n for n, _ in rows], "found": [[dict(zip(names, f)) for f in found] for _, found in rows]})

    return scan(text)


def _bit_map(prints: DataFrame) -> bytes:
    """The lowest bits of all fingerprints as one bit map: at most 512 rows of 4 KB reach the driver."""
    slot = F.col("print").bitwiseAND(F.lit((1 << BITS) - 1))
    rows = prints.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part"))
    bits = bytearray(1 << BITS - 3)
    for part, piece in rows.agg(F.bitmap_construct_agg(F.col("slot") % (1 << 15))).collect():
        bits[part << 12 : part + 1 << 12] = piece
    return bytes(bits)


def _agreeing(a: np.ndarray, i: int, b: np.ndarray, j: int) -> tuple[int, int]:
    """How many words agree before and from the places ``i`` of ``a`` and ``j`` of ``b``."""
    left = next((k for k in range(min(i, j)) if a[i - k - 1] != b[j - k - 1]), min(i, j))
    ahead = min(len(a) - i, len(b) - j)
    return left, next((k for k in range(ahead) if a[i + k] != b[j + k]), ahead)


def _extended() -> Column:
    """The words that agree around a shared fingerprint, from ``first`` to before ``last``; NULL if too few."""

    @F.pandas_udf("first long, last long")
    def extend(size: pd.Series, at: pd.Series, i: pd.Series, a: pd.Series, j: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows = []
        for n, place, *around in zip(size, at, a, i, b, j):
            left, right = _agreeing(*around)
            enough = left + right >= (WINDOW if n > 0 else -n)
            rows.append((place - left, place + right) if enough else (None, None))
        return pd.DataFrame(rows, columns=["first", "last"], dtype="Int64")

    return extend("size", "at", "before", "around", "item_before", "item_around")


def _union_length(spans: Column) -> Column:
    """Number of words in sorted spans, those in several counted once."""
    nothing = F.lit(0).cast("long")

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(nothing, span["last"] - F.greatest(done["end"], span["first"]))
        return F.struct(F.greatest(done["end"], span["last"]).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(nothing.alias("end"), nothing.alias("n")), add, lambda done: done["n"])


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words in leaked windows) and ``items`` (ids found, as sorted strings)."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _scan(F.col(item_text_col), tuple(range(1, WINDOW)), None).alias("scan"))
    items = write_scratch(items, "leak-items")
    short = tuple(sorted(r[0] for r in items.filter(F.col("scan.n_words").between(1, WINDOW - 1)).select("scan.n_words").distinct().collect()))
    prints = items.select("item", F.inline("scan.found"))
    scanned = docs.withColumn("_scan", _scan(F.col(text_col), short, _bit_map(prints))).withColumn("_text", F.xxhash64(text_col))
    scanned = write_scratch(scanned if keep_text else scanned.drop(text_col), "leak-documents")

    places = scanned.filter(F.size("_scan.found") > 0).select("_text", F.col("_scan.n_words").alias("words"), F.inline("_scan.found")).distinct()
    known = prints.select("print", "size", "item", F.col("before").alias("item_before"), F.col("around").alias("item_around")).distinct()
    hits = places.join(known, ["print", "size"]).withColumn("span", _extended())
    hits = hits.filter("span.first is not null").groupBy("_text", "words")
    hits = hits.agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("_items"))
    hits = hits.select(F.col("_text").alias("_hit"), F.col("words").alias("_hit_words"), _union_length(F.col("spans")).alias("_n"), "_items")

    joined = scanned.join(hits, (F.col("_text") == F.col("_hit")) & (F.col("_scan.n_words") == F.col("_hit_words")), "left")
    names = [c for c in scanned.columns if c not in ("_scan", "_text", "n_words", "n_hit", "items")]
    return joined.select(
        *names,
        F.col("_scan.n_words").alias("n_words"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, with their columns as they were."""
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("_words"))
    return with_leaks(wrapped, benchmark, "_words", keep_text=False).filter("n_hit = 0").select("doc.*")


# ---- jobs over a folder of tables -------------------------------------------------


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that occur in benchmark items, and a digest of those items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

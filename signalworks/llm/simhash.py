"""Near-duplicate documents by SimHash, found through anchor points.

A document's 64-bit fingerprint takes the majority of its shingles' hashes, bit by bit, so
documents that share most shingles differ in few bits.  To find every pair of fingerprints
within three bits without comparing all pairs, two separate groups of 31 bits are looked at:
one of them differs in at most one bit.  For 31 bits, the codewords of the Hamming code are
anchor points that cover everything within distance one.  A fingerprint is sent to each anchor
within distance two (covering radius one plus one differing bit), so two fingerprints that
differ in one bit of the group meet at the anchor that covers either.

Fingerprints are compared once each, however many documents share them.  At an anchor, a
fingerprint that is found near another leaves the list, so a cluster of near copies yields a
chain of links, never all its pairs, and takes little more than one look per member.

Where an anchor has very many fingerprints, they are dealt on by the 33 bits outside the anchor's
group.  These are cut into four blocks; a near pair differs in three bits at most, so it agrees in at
least one block and meets there.  That shares a crowded anchor among many tasks and loses no link.

Defined cases: a NULL text counts as empty; a document without words has the fingerprint zero;
a NULL id takes part, and a component's id is its smallest id that is not NULL (NULL if none);
repeated rows are returned as often as they are given; an empty table gives an empty result;
existing columns with the names of the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from signalworks.llm.batches import key_ranges, whole_keys
from signalworks.operators.graph import star_components
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
GROUP_BITS = 31
GROUP_STARTS = (0, 33)
CROWD = 20_000  # fingerprints that one task compares at an anchor before they are dealt on
BLOCKS = ((0, 8), (8, 8), (16, 8), (24, 9))  # first bit and width, of the 33 bits outside a group


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones, step = np.zeros(64, np.int64), 1 << 16  # shingles at a time, which bounds memory
    for at in range(0, last, step):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(at, min(at + step, last))
        ]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long)."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.col(text_col)))


def _anchor_steps() -> list[list[int]]:
    """By syndrome: the bits to change in a word to reach each codeword within distance two, the nearest first.

    Bits are numbered from one; a word's syndrome is the exclusive or of its set bits' numbers,
    and codewords have the syndrome zero.
    """
    bit = [1 << i for i in range(GROUP_BITS)]
    steps = [[0]]
    for s in range(1, GROUP_BITS + 1):
        steps.append([bit[s - 1]] + [bit[i - 1] | bit[(i ^ s) - 1] for i in range(1, GROUP_BITS + 1) if i < i ^ s and i != s])
    return steps


def _anchors(word: Column) -> Column:
    """Every codeword within distance two of a 31-bit word."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, GROUP_BITS + 1) if i >> k & 1)
        syndrome = syndrome + (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _anchor_steps()])
    return F.transform(F.element_at(table, syndrome + 1), lambda step: word.bitwiseXOR(step))


def _chain(found: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one anchor that are connected by near pairs."""
    while found.size > 1:
        queue, found = [found[0]], found[1:]
        while queue and found.size:
            one = queue.pop()
            near = np.bitwise_count(found ^ one) <= max_bits
            if near.any():
                yield np.full(int(near.sum()), one), found[near]
                queue.extend(found[near])
                found = found[~near]


def _compare(max_bits: int):
    """Links between the fingerprints of each meeting place; rows come sorted by place."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_keys(batches, "place"):
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            pairs = [p for a, b in key_ranges(rows["place"].to_numpy()) for p in _chain(prints[a:b], max_bits)]
            if pairs:
                yield pd.DataFrame({c: np.concatenate(x).view(np.int64) for c, x in zip(("src", "dst"), zip(*pairs))})

    return run


def _blocks(other_bits: Column) -> Column:
    """A number for each block of the bits outside a group, which tells the block and its bits."""
    return F.array(*[F.shiftright(other_bits, at).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(i << 9) for i, (at, width) in enumerate(BLOCKS)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """``(src, dst)``: links between distinct fingerprints that connect all that near pairs connect.

    Anchors with more than ``crowd`` fingerprints are shared among tasks.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover up to three differing bits")
    sent = None
    for k, start in enumerate(GROUP_STARTS):
        word = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << GROUP_BITS) - 1))
        rows = prints.select("fingerprint", F.explode(_anchors(word)).alias("place"))
        rows = rows.withColumn("place", F.col("place") + F.lit(k << GROUP_BITS))
        sent = rows if sent is None else sent.unionByName(rows)
    met = sent.withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("place")))
    links = "src long, dst long"
    # The count has brought each place's rows together, in order.
    quiet = met.filter(F.col("met") <= crowd).select("fingerprint", "place").sortWithinPartitions("place")

    # The first group leaves the upper 33 bits, the second the lower ones.
    second = F.col("place") >= 1 << GROUP_BITS
    others = F.when(second, F.col("fingerprint").bitwiseAND(F.lit((1 << 33) - 1))).otherwise(F.shiftrightunsigned("fingerprint", GROUP_BITS))
    crowded = met.filter(F.col("met") > crowd).select("fingerprint", "place", F.explode(_blocks(others)).alias("block"))
    crowded = crowded.select("fingerprint", (F.col("place") * (1 << 11) + F.col("block")).alias("place"))
    crowded = crowded.repartition("place").sortWithinPartitions("place")
    return quiet.mapInPandas(_compare(max_bits), links).unionByName(crowded.mapInPandas(_compare(max_bits), links))


def _components(docs: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """By fingerprint: its component (the smallest fingerprint's number) and the component's smallest id."""
    prints = write_scratch(docs.groupBy("fingerprint").agg(F.min(id_col).alias("low")), "simhash-prints")
    labels = star_components(near_links(prints.select("fingerprint"), max_bits))
    known = prints.join(labels, prints["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "low", F.coalesce("label", "fingerprint").alias("component")
    )
    ids = known.groupBy("component").agg(F.min("low").alias("component_id"))
    return known.select("fingerprint", "component").join(ids, "component")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Documents with a ``fingerprint``, plus ``component_id``: the smallest id that near pairs lead to."""
    found = _components(docs, id_col, max_bits).select("fingerprint", "component_id")
    return docs.drop("component_id").join(found, "fingerprint")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """One of each group of near-duplicate documents with a ``fingerprint``: that with the smallest id.

    Rows that repeat that id are one document.
    """
    names = docs.columns
    found = _components(docs, id_col, max_bits).withColumnsRenamed({"fingerprint": "_print", "component": "_component", "component_id": "_low"})
    first = docs.join(found, (F.col("fingerprint") == F.col("_print")) & F.col(id_col).eqNullSafe(F.col("_low")))
    return first.dropDuplicates(["_component"]).select(*names)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were."""
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("words"))
    marked = write_scratch(with_fingerprint(wrapped, "words").drop("words"), "simhash-documents")
    return one_per_group(marked, "id").select("doc.*")


# ---- jobs over a folder of tables -------------------------------------------------


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (hexadecimal) and the id of its near-duplicate group."""
    docs = with_fingerprint(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    groups = near_duplicate_groups(write_scratch(docs, "simhash-documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

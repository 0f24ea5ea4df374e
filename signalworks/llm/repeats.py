"""Long passages that occur more than once, found and removed byte by byte.

A passage counts as repeated if its first ``min_bytes`` bytes also start anywhere else, in the
same document or another.  Every window of that length is assigned to an anchor inside it, the
place whose 64-byte run has the smallest hash, so equal windows have equal anchors.  An anchor's
windows are dealt to two parts by how far before the anchor they begin.  All windows of a part
cover one core, more than half a window long, so equal windows also have equal cores, and a short line that
very many documents hold does not bring all of them together.

Documents send one row for each part, with hashes of its core and of all text its windows cover.
Parts whose text occurs as a whole elsewhere, or whose core occurs nowhere else, are settled by these
counts, which are combined before they are moved.

The rest share a core with other text but differ somewhere around it.  Read from the anchor on, their
texts form one interval.  It is extended breadth first by the byte that comes next - the column that a
Burrows-Wheeler transform of the reversed texts lists - so common prefixes are found by increasing
length, up to ``min_bytes``.  Then the same is done with the bytes before the anchor: each step adds
to what an interval shares on the left, and it is split where the texts differ.  Windows are repeated
where the bytes gained to the left and the prefix shared with a neighbour to the right reach
``min_bytes``; an interval of one text is not followed further.

Defined cases: a NULL text counts as empty; repeated rows are separate documents, so their long
texts are removed whole; an empty table gives an empty result; existing columns with the names
of the new ones are replaced.  A cut may fall inside a character, so the kept text is binary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.llm.batches import key_ranges, whole_keys
from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

MIN_BYTES = 400
RUN = 64  # bytes that are hashed at each place
PARTS = 2  # of an anchor's windows; more of them make longer cores, but more rows
SLICE = 1 << 19  # windows handled at once, which bounds memory for long texts
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
POSITION_BITS = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(BASE, SLICE + 4096), _powers(INVERSE, SLICE + 4096)


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``RUN`` bytes from each place on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _DOWN[: data.size], dtype=np.uint64)])
    runs = (sums[RUN:] - sums[:-RUN]) * _UP[: data.size - RUN + 1]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    return runs ^ runs >> np.uint64(32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from minima running both ways within blocks."""
    rows = np.full((-(-values.size // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[: values.size] = values
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: values.size - width + 1], ahead[width - 1 : values.size])


def anchors(raw: bytes, min_bytes: int = MIN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(part, anchor, first window, number of windows)`` for the parts of a text's anchors that have windows."""
    parts, reach = np.arange(PARTS), part_reach(min_bytes)
    for begin in range(0, len(raw) - min_bytes + 1, SLICE):
        data = np.frombuffer(raw, np.uint8)[begin : begin + SLICE + min_bytes - 1]
        runs = _run_hashes(data)
        order = runs & ~POSITION_BITS | np.arange(runs.size, dtype=np.uint64)  # of equal hashes, the first place wins
        chosen = (_sliding_minimum(order, min_bytes - RUN + 1) & POSITION_BITS).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        places, last = chosen[first, None], np.r_[first[1:], chosen.size][:, None] - 1
        low = np.maximum(first[:, None], places - (parts + 1) * reach + 1)
        windows = np.minimum(last, places - parts * reach) - low + 1
        anchor, part = np.nonzero(windows > 0)
        yield part, places[anchor, 0] + begin, low[anchor, part] + begin, windows[anchor, part]


def part_reach(min_bytes: int) -> int:
    """The number of window starts that one part of an anchor takes."""
    return -(-(min_bytes - RUN + 1) // PARTS)


def _anchor_rows(min_bytes: int):
    """Rows ``(core, around, text, anchor, first, windows)`` for batches of ``(text, raw)``."""
    reach = part_reach(min_bytes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, raw in zip(batch["text"], batch["raw"]):
                for parts, places, first, windows in anchors(raw, min_bytes):
                    # From the last window's start to the first one's end.
                    begins = (places - parts * reach).tolist()
                    cores = [xxhash.xxh3_64_intdigest(raw[a : a + min_bytes - reach + 1], k) for a, k in zip(begins, parts.tolist())]
                    spans = zip(places.tolist(), first.tolist(), (first + windows + min_bytes - 1).tolist())
                    around = [xxhash.xxh3_64_intdigest(raw[a:b], p - a) for p, a, b in spans]
                    hashes = [np.array(x, np.uint64).view(np.int64) for x in (cores, around)]
                    rows.append((*hashes, np.full(parts.size, text), places, first, windows))
            if rows:
                yield pd.DataFrame(dict(zip(("core", "around", "text", "anchor", "first", "windows"), map(np.concatenate, zip(*rows)))))

    return run


def _common(a: bytes, b: bytes, order: str) -> int:
    """Number of bytes that two strings share at the front ("big") or at the back ("little")."""
    n = min(len(a), len(b))
    if not n:
        return 0
    a, b = (a[:n], b[:n]) if order == "big" else (a[-n:], b[-n:])
    return n - ((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) // 8


def shared_prefixes(texts: list[bytes], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of texts by their bytes, and the prefix that each shares with the one before it, up to ``limit`` bytes.

    The interval of all texts is extended byte by byte, the shortest prefixes first.  Where the
    next bytes differ it falls apart, and the length reached is what its parts share.  Intervals that
    reach ``limit`` are not extended further.
    """
    order, shared = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    intervals = [(0, 0, len(texts))]  # length reached, and the places in the order
    while intervals:
        length, begin, end = heappop(intervals)
        rows = order[begin:end].tolist()
        reach = min((_common(texts[rows[0]], texts[r], "big") for r in rows[1:]), default=limit)
        if reach >= limit:
            shared[begin + 1 : end] = limit
            continue
        following = np.array([texts[r][reach] if len(texts[r]) > reach else -1 for r in rows])
        sorted_ = np.argsort(following, kind="stable")
        order[begin:end], following = order[begin:end][sorted_], following[sorted_]
        cuts = [0, *(np.flatnonzero(np.diff(following)) + 1).tolist(), end - begin]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                shared[begin + a] = reach
            if following[a] < 0:  # texts that end here
                shared[begin + a + 1 : begin + b] = reach
            elif b - a > 1:
                heappush(intervals, (reach + 1, begin + a, begin + b))
    return order, shared


def repeated_levels(before: list[bytes], after: list[bytes], min_bytes: int) -> list[list[tuple[int, int]]]:
    """For texts around one anchor: how far before it repeated windows begin, as inclusive ranges.

    ``before`` and ``after`` are the texts up to the anchor and from it on.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in before]
    order, shared = shared_prefixes(after, min_bytes)
    intervals = deque([(0, order, shared)])  # bytes gained, suffixes, prefix shared with the suffix before
    while intervals:
        gained, rows, shared = intervals.popleft()
        nearest = np.maximum(shared, np.r_[shared[1:], 0])
        reach = min(_common(before[rows[0]], before[r], "little") for r in rows[1:])
        for row, prefix in zip(rows.tolist(), nearest.tolist()):
            if max(gained, min_bytes - prefix) <= reach:
                found[row].append((max(gained, min_bytes - prefix), reach))
        by_byte: dict[int, list[int]] = {}
        for i, row in enumerate(rows.tolist()):
            if len(before[row]) > reach:
                by_byte.setdefault(before[row][-reach - 1], []).append(i)
        for places in by_byte.values():
            if len(places) > 1:
                # The prefix shared by two suffixes is the least of those between them.
                lowest = np.minimum.reduceat(shared[: places[-1] + 1], np.array(places[:-1]) + 1)
                intervals.append((reach + 1, rows[places], np.r_[0, lowest]))
    return found


def _expand(min_bytes: int):
    """Windows that are not repeated, ``(text, first, windows)``, of anchors whose core has several texts around it."""

    def single(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        before, after = ([r[-1][: r[2] - r[3]] for r in rows], [r[-1][r[2] - r[3] :] for r in rows])
        for (text, copies, anchor, first, windows, _), ranges in zip(rows, repeated_levels(before, after, min_bytes)):
            if copies == 1:
                free = np.ones(windows, bool)
                for low, high in ranges:
                    free[max(0, anchor - high - first) : max(0, anchor - low - first + 1)] = False
                edges = np.flatnonzero(np.diff(np.r_[False, free, False])).reshape(-1, 2)
                yield from ((text, first + a, b - a) for a, b in edges.tolist())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_keys(batches, "core"):
            rows = list(zip(*(group[c].tolist() for c in ("text", "copies", "anchor", "first", "windows", "bytes"))))
            found = [x for a, b in key_ranges(group["core"].to_numpy()) for x in single(rows[a:b])]
            yield pd.DataFrame(found, columns=["text", "first", "windows"], dtype="int64")

    return run


def _cut(raw: str, spans: str) -> Column:
    """The bytes of each span."""

    @F.pandas_udf("array<binary>")
    def cut(raws: pd.Series, all_spans: pd.Series) -> pd.Series:
        return pd.Series([[r[s["first"] : s["end"]] for s in spans] for r, spans in zip(raws, all_spans)], dtype="object")

    return cut(raw, spans)


def single_windows(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(text, first, windows)``: runs of windows in ``texts(text, raw)`` that start nowhere else.

    ``text`` is a hash of the whole text.
    """
    rows = texts.filter(F.octet_length("raw") >= min_bytes).mapInPandas(
        _anchor_rows(min_bytes), "core long, around long, text long, anchor long, first long, windows long"
    )
    place = F.struct("text", "anchor", "first", "windows")
    kinds = rows.groupBy("core", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"))
    kinds = kinds.select("core", "copies", "place.*").withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("core")))
    kinds = write_scratch(kinds.filter("kinds > 1 or copies = 1"), "repeat-anchors")
    settled = kinds.filter("kinds = 1").select("text", "first", "windows")

    end = (F.col("first") + F.col("windows") + min_bytes - 1).alias("end")
    wanted = kinds.filter("kinds > 1").groupBy("text").agg(F.collect_list(F.struct("core", "copies", "anchor", "first", "windows", end)).alias("spans"))
    # One copy of each text is enough to cut from.
    sources = texts.groupBy("text").agg(F.first("raw").alias("raw")).join(wanted, "text")
    pieces = sources.select("text", F.explode(F.arrays_zip("spans", _cut("raw", "spans").alias("bytes"))).alias("x"))
    pieces = pieces.select("text", "x.spans.*", F.col("x.bytes").alias("bytes")).repartition("core").sortWithinPartitions("core")
    return settled.unionByName(pieces.mapInPandas(_expand(min_bytes), "text long, first long, windows long"))


def _kept(min_bytes: int):
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def kept(raw: pd.Series, single: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(raw, single):
            # Between runs of single windows lie repeated ones; each removes its min_bytes bytes.
            last = len(text) - min_bytes + 1
            runs = sorted((r["first"], r["first"] + r["windows"]) for r in (runs if runs is not None else ()))
            removed: list[list[int]] = []
            for begin, end in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), last]):
                if begin < end:
                    if removed and begin <= removed[-1][1]:
                        removed[-1][1] = end + min_bytes - 1
                    else:
                        removed.append([begin, end + min_bytes - 1])
            parts = [text[a:b] for a, b in zip([0, *(b for _, b in removed)], [*(a for a, _ in removed), len(text)])]
            rows.append((sum(b - a for a, b in removed), len(removed), b"".join(parts)))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return kept


def without_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (the text's bytes without repeated passages), ``n_removed`` and ``n_spans``."""
    raw: Column = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    marked = docs.withColumn("_raw", raw).withColumn("_text", F.xxhash64("_raw"))
    single = single_windows(marked.select(F.col("_text").alias("text"), F.col("_raw").alias("raw")), min_bytes)
    single = single.groupBy(F.col("text").alias("_single")).agg(F.collect_list(F.struct("first", "windows")).alias("_runs"))
    joined = marked.join(single, F.col("_text") == F.col("_single"), "left").withColumn("_found", _kept(min_bytes)("_raw", "_runs"))
    names = ("n_removed", "n_spans", "kept")
    return joined.select(*[c for c in docs.columns if c not in names], "_found.*")


# ---- jobs over a folder of tables -------------------------------------------------


def run_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated passages take of it, and what is left: a digest of its bytes, and its text.

    Where a passage began or ended inside a character, the text has a replacement character.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return without_repeats(sized).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))

"""URL filtering by a few explicit rules and a long block list, without a join.

The block list is held in a cascade of Bloom filters.  The first level holds the listed hosts;
the second those unlisted hosts of the corpus that the first lets through by mistake; the third
the listed hosts that the second would wrongly clear, and so on until a level has no mistakes.
As every host of the corpus has been tried while building, the first level that lacks a host
gives an exact answer for it.

Defined cases: a NULL url or one without ``://`` has an empty host and path and is allowed;
repeated rows are judged alike and all returned; an empty list or table is no error; existing
columns with the names of the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

BITS_PER_KEY = 10
HASHES = 5
MAX_FILTER_BYTES = 256 << 20
PART_BITS = 1 << 15  # one row of bitmap_construct_agg


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_and_parents(host: Column) -> Column:
    """A host with all domains above it: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


@dataclass(frozen=True)
class Level:
    """One Bloom filter of the cascade."""

    number: int
    bits: bytes

    def slots(self, first: Column, second: Column) -> Column:
        size = 8 * len(self.bits)
        return F.array(*[F.pmod(first + F.lit(k) * second, F.lit(size)) for k in range(HASHES)])


def _hashes(key: Column, level: int) -> tuple[Column, Column]:
    """Two hashes of a key, others at each level; below 2^40, so that their sums do not overflow."""
    return tuple(F.shiftrightunsigned(F.xxhash64(F.lit(2 * level + k), key), 24) for k in (0, 1))


def _filter(keys: DataFrame, number: int) -> Level:
    """A Bloom filter over ``keys(key)``; its size follows their number and is checked."""
    parts = -(-max(1, keys.count()) * BITS_PER_KEY // PART_BITS)
    if parts * PART_BITS // 8 > MAX_FILTER_BYTES:
        raise ValueError("the list is too long for a filter of this size")
    level = Level(number, bytes(parts * PART_BITS // 8))
    slots = keys.select(F.explode(level.slots(*_hashes(F.col("key"), number))).alias("slot"))
    rows = slots.groupBy((F.col("slot") / PART_BITS).cast("long").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % PART_BITS))
    pieces = {part: bytes(piece) for part, piece in rows.collect()}
    return Level(number, b"".join(pieces.get(i, bytes(PART_BITS // 8)) for i in range(parts)))


def _listed(keys: Column, levels: Sequence[Level]) -> Column:
    """Whether each of an array of keys is listed: the first level that lacks it tells."""
    tables = [np.frombuffer(level.bits, np.uint8) for level in levels]

    @F.pandas_udf("array<boolean>")
    def look_up(slots: pd.Series) -> pd.Series:
        sizes = np.array([len(x) for x in slots])
        rows = np.concatenate([np.stack([np.stack(key) for key in x]) for x in slots if len(x)] or [np.empty((0, len(tables), HASHES), np.int64)])
        answer, open_ = np.full(len(rows), len(tables) % 2 == 1), np.ones(len(rows), bool)
        for k, table in enumerate(tables):
            missing = open_ & ~(table[rows[:, k] >> 3] >> (rows[:, k] & 7) & 1).all(axis=1).astype(bool)
            answer[missing] = k % 2 == 1
            open_ &= ~missing
        return pd.Series(np.split(answer, np.cumsum(sizes)[:-1]) if len(sizes) else [], dtype="object")

    return look_up(F.transform(keys, lambda key: F.array(*[level.slots(*_hashes(key, level.number)) for level in levels])))


def filter_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Bloom filters that tell, for every key in ``universe(key)``, whether ``listed(key)`` holds it."""
    listed = write_scratch(listed.filter("key is not null").distinct(), "url-listed")
    levels = [_filter(listed, 0)]
    passed = universe.distinct().filter(_listed(F.array("key"), levels)[0])
    inside, wrong = listed, write_scratch(passed.join(listed, "key", "left_anti"), "url-passed")
    while not wrong.isEmpty():
        levels.append(_filter(wrong, len(levels)))
        # Keys of the other side that this level holds by mistake go to the next one.
        held = _listed(F.array("key"), levels)[0]
        mistaken = inside.filter(held if len(levels) % 2 else ~held)
        inside, wrong = wrong, write_scratch(mistaken, "url-passed")
    return levels


def with_verdict(pages: DataFrame, rules: Sequence[Rule], blocked_hosts: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Without one, a page is blocked if ``blocked_hosts(key)``
    lists its host or a domain above it.
    """
    named = pages.withColumn("_host", url_host(F.col(url_col))).withColumn("_path", url_path(F.col(url_col)))
    universe = named.select("_host").distinct().select(F.explode(host_and_parents(F.col("_host"))).alias("key"))
    levels = filter_cascade(blocked_hosts.select("key"), universe)
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):  # the longest is tried first
        fits = ((F.col("_host") == r.host) | F.col("_host").endswith("." + r.host)) & F.col("_path").startswith(r.path)
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    blocked = F.exists(_listed(host_and_parents(F.col("_host")), levels), lambda x: x)
    judged = named.withColumns({"_rule": rule, "_verdict": F.coalesce(verdict, F.when(blocked, "block").otherwise("allow"))})
    names = ("host", "path", "rule", "verdict")
    return judged.drop(*names).withColumnsRenamed({"_" + c: c for c in names})


# ---- jobs over a folder of tables -------------------------------------------------

SITE_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# What the names of sites that advertise, sell pills, bets or adult content, or only farm links
# give away: some words anywhere in a name, others only as a word of their own.
UNWANTED_NAME = r"casino|porn|viagra|(?<![a-z0-9])(?:ads|adult|bets?|betting|pills|poker|sex|spam|xxx)(?![a-z0-9])"


def unwanted_hosts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``key``: every domain of the pages whose own label, the part before its first dot, has an unwanted name."""
    hosts = pages.select(url_host(F.col(url_col)).alias("host")).distinct()
    domains = hosts.select(F.explode(host_and_parents(F.col("host"))).alias("key")).distinct()
    return domains.filter(F.substring_index("key", ".", 1).rlike(UNWANTED_NAME))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits it and whether it may be used."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return with_verdict(pages, SITE_RULES, unwanted_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")

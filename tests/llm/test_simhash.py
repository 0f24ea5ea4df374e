import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from signalworks.llm import simhash
from signalworks.operators.graph import star_components
from tests.llm.rows import documents


def fingerprint(text):
    """The definition, bit by bit."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids):
    """Smallest id reachable over pairs that differ in three bits or fewer."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (1 << 64) - 1).count("1") <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    known = {g: min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in group}
    return [known[g] for g in group]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_pairwise_comparison(spark, data_root, where):
    docs = spark.read.parquet(f"{data_root}/{where}/documents.parquet").select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in docs]
    want = {r.doc_id: (f"{p:016x}", c) for r, p, c in zip(docs, prints, components(prints, [r.doc_id for r in docs]))}
    got = simhash.run_near_duplicates(spark, f"{data_root}/{where}").collect()
    assert len(got) == len(docs) and {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want


def test_every_close_pair_meets(spark):
    rnd = np.random.default_rng(4)
    base = rnd.integers(0, 1 << 63, 120, dtype=np.uint64)
    rows = []
    for i, b in enumerate(base):
        flips = rnd.choice(64, i % 6, replace=False)
        other = int(b)
        for f in flips:
            other ^= 1 << int(f)
        rows += [(2 * i, int(b)), (2 * i + 1, other - (1 << 64) if other >> 63 else other)]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == dict(zip((r[0] for r in rows), components([r[1] for r in rows], [r[0] for r in rows])))


def test_a_cluster_of_near_copies_is_linked_without_all_pairs(spark):
    # All fingerprints with up to two set bits: 2,081 that link by millions of pairs.
    near = {0} | {1 << i for i in range(64)} | {1 << i | 1 << j for i in range(64) for j in range(i)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(near))]
    links = simhash.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint long").select("fingerprint"))
    assert links.count() < 40 * len(rows)
    groups = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r.component_id for r in groups.collect()} == {0}


@pytest.mark.parametrize("crowd", [0, 3])
def test_shared_anchors_lose_no_link(spark, crowd):
    # Most fingerprints agree in one group of bits, so they meet at the same anchors.
    rnd = np.random.default_rng(5)
    made = {0}
    for shift in (0, 33):
        for one in rnd.integers(0, 1 << 31, 60).tolist():
            made |= {one << shift, (one ^ 1 << int(rnd.integers(31)) ^ 1 << int(rnd.integers(31))) << shift ^ 1 << int(rnd.integers(64))}
    made = sorted(made)
    signed = [p - (1 << 64) if p >> 63 else p for p in made]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowd=crowd)
    labels = {r.node: r.label for r in star_components(links).collect()}
    group = components(made, signed)
    assert {p: labels.get(p, p) for p in signed} == dict(zip(signed, group))
    assert len(set(group)) < len(made)


def test_odd_rows(spark):
    docs = documents(spark, extra=True)
    marked = simhash.with_fingerprint(docs).cache()
    groups = simhash.near_duplicate_groups(marked)
    assert groups.count() == docs.count() and set(groups.columns) == {*docs.columns, "component_id"}
    got = {(r.doc_id, r.component_id) for r in groups.collect()}
    assert {(0, 0), (1, 0), (2, 0), (None, 0), (4, 4), (5, 4), (6, 4), (None, 4)} <= got
    kept = simhash.one_per_group(marked)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 4} <= set(ids) and not {1, 2, 5, 6, None} & set(ids)
    assert simhash.near_duplicate_groups(marked.filter(F.lit(False))).count() == 0

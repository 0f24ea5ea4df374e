import random
import re

import pandas as pd
import pytest

from signalworks.operators import graph
from signalworks.plans import products
from tests.oracle import rows_of


def _label(lines, label, indented=True):
    for l in lines:
        s = l.lstrip(" ") if indented else l
        if s.startswith(label):
            return s[len(label):].strip(" ")
    return None


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v.strip()) else None


def _after(lines, label, keep):
    idx = next((i for i, l in enumerate(lines) if l.lstrip(" ").startswith(label)), None)
    if idx is None:
        return ()
    return tuple(l.strip(" ") for l in lines[idx + 1:] if keep(l))


def plain_python_records(blocks):
    """A plain-Python reading of the record rules, used as the brute-force check."""
    out = []
    for block in sorted(set(blocks)):
        lines = block.split("\r\n")
        if not any(l.startswith("Id:") for l in lines):
            continue
        sim = (_label(lines, "similar:") or "").split() if _label(lines, "similar:") is not None else None
        rev = _label(lines, "reviews:")
        def grab(pat):
            m = re.search(pat, rev) if rev is not None else None
            return m.group(1) if m else None
        rating = grab(r"avg rating:\s*(\S+)")
        try:
            rating = float(rating) if rating is not None else None
        except ValueError:
            rating = None
        out.append((
            _int(_label(lines, "Id:", False)), _label(lines, "ASIN:"), _label(lines, "title:"), _label(lines, "group:"),
            _int(_label(lines, "salesrank:")),
            _int(sim[0]) if sim else None, tuple(sim[1:]) if sim else (),
            _int(_label(lines, "categories:")), _after(lines, "categories:", lambda l: l.lstrip(" ").startswith("|")),
            _int(grab(r"total:\s*(\S+)")), _int(grab(r"downloaded:\s*(\S+)")), rating,
            _after(lines, "reviews:", lambda l: "rating:" in l),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_records_match_plain_python_reading(spark, data_root, where):
    d = f"{data_root}/{where}"
    blocks = pd.read_parquet(f"{d}/product_blocks.parquet")["block"].tolist()
    assert rows_of(products.run_records(spark, d)) == plain_python_records(blocks)


def test_child_tables(spark, sf_dir):
    recs = products.run_records(spark, sf_dir).collect()
    sim = rows_of(products.run_similar(spark, sf_dir))
    assert sim == sorted(((r.id, a) for r in recs for a in r.similar), key=repr)
    cats = rows_of(products.run_categories(spark, sf_dir))
    assert cats == sorted(((r.id, c) for r in recs for c in r.categories), key=repr)
    revs = rows_of(products.run_reviews(spark, sf_dir))
    assert revs == sorted(((r.id, c) for r in recs for c in r.reviews), key=repr)
    items = rows_of(products.run_items(spark, sf_dir))
    assert items == sorted(((r.id, r.asin, r.title, r.product_group, r.salesrank) for r in recs), key=repr)


BLOCK = "\r\n".join([
    "Id:   7",
    "ASIN: X000000007",
    "  title: Lamps: A Field Guide",
    "  group: Book",
    "  salesrank: 1200",
    "  similar: 2  X000000008  X000000009",
    "  categories: 1",
    "   |Books[1]|Home, Garden (General)[2]",
    "  reviews: total: 3  downloaded: 1  avg rating: 4.5",
    "    2024-3-5  cutomer: C1  rating: 5  votes: 2  helpful: 1",
])


def test_single_record_fields(spark):
    blocks = spark.createDataFrame(
        [("# preamble\r\nTotal items: 1",), (BLOCK,), (BLOCK,), ("Id:   x\r\nASIN: X1\r\n  discontinued product",)], "block string"
    )
    recs = {r.asin: r for r in products.product_records(blocks).collect()}
    assert len(recs) == 2
    r = recs["X000000007"]
    assert (r.id, r.title, r.product_group, r.salesrank, r.similar_count) == (7, "Lamps: A Field Guide", "Book", 1200, 2)
    assert r.similar == ["X000000008", "X000000009"]
    assert r.categories == ["|Books[1]|Home, Garden (General)[2]"]
    assert (r.review_total, r.review_downloaded, r.avg_rating) == (3, 1, 4.5)
    assert r.reviews == ["2024-3-5  cutomer: C1  rating: 5  votes: 2  helpful: 1"]
    d = recs["X1"]
    assert d.id is None and d.title is None and d.similar == [] and d.categories == [] and d.reviews == []


def test_word_counts(spark, sf_dir):
    blocks = pd.read_parquet(f"{sf_dir}/product_blocks.parquet")["block"].tolist()
    want = {}
    for b in blocks:
        for w in b.split():
            want[w] = want.get(w, 0) + 1
    assert dict(rows_of(products.run_paragraph_word_count(spark, sf_dir))) == want
    want2 = {}
    for b in blocks:
        for line in b.split("\r\n"):
            for w in line.split(" "):
                if w:
                    want2[w] = want2.get(w, 0) + 1
    assert dict(rows_of(products.run_word_count(spark, sf_dir))) == want2


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in members.values() for n in ms}


def test_similar_groups_match_union_find(spark, sf_dir):
    recs = products.run_records(spark, sf_dir).collect()
    nodes = {r.asin for r in recs if r.asin is not None} | {a for r in recs for a in r.similar}
    pairs = [(r.asin, a) for r in recs if r.asin is not None for a in r.similar]
    want = _components(pairs, nodes)
    got = dict(rows_of(products.run_similar_groups(spark, sf_dir)))
    assert got == want


def test_long_chain_settles(spark, monkeypatch):
    # The chain visits its nodes in shuffled order, the hard case for passing labels along.
    n = 1000
    order = random.Random(5).sample(range(n), n)
    rows = [(f"A{a:03d}", [f"A{b:03d}"]) for a, b in zip(order, order[1:])]
    recs = spark.createDataFrame(rows, "asin string, similar array<string>")
    rounds = []
    step = graph._link_larger
    monkeypatch.setattr(graph, "_link_larger", lambda edges: rounds.append(1) or step(edges))
    got = dict(rows_of(products.similar_groups(recs)))
    assert set(got.values()) == {"A000"} and len(got) == n
    assert len(rounds) <= 12


def test_star_and_giant_component(spark):
    # One product lists a third of all products, and everything ends in one group.
    rows = [("H000", [f"S{i:04d}" for i in range(300)])] + [(f"S{i:04d}", [f"S{i + 1:04d}"]) for i in range(600)]
    recs = spark.createDataFrame(rows, "asin string, similar array<string>")
    got = dict(rows_of(products.similar_groups(recs)))
    assert len(got) == 602 and set(got.values()) == {"H000"}


def test_paragraph_word_count_compat_keeps_line_breaks(spark):
    blocks = spark.createDataFrame([("Id:   7\r\nASIN: X1",)], "block string")
    got = dict(rows_of(products.paragraph_word_count(blocks, compat=True)))
    assert got == {"Id:": 1, "7\r\nASIN:": 1, "X1\n\r\n": 1}


@pytest.mark.parametrize(
    "job,sql_name",
    [
        (products.run_items, "PRODUCT_ITEMS_SQL"),
        (products.run_similar, "PRODUCT_SIMILAR_SQL"),
        (products.run_paragraph_word_count, "PARAGRAPH_WORD_COUNT_SQL"),
        (products.run_word_count, "WORD_COUNT_SQL"),
    ],
)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, where, job, sql_name):
    from signalworks.plans import products_sql
    from tests.oracle import assert_same

    d = f"{data_root}/{where}"
    assert_same(job(spark, d), getattr(products_sql, sql_name), d, ["product_blocks"])

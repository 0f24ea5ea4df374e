"""Ranked text search, nearest neighbours and whitening, each against SQL or plain numpy."""

import numpy as np
import pytest

from signalworks.llm import lexical, nearest, whitening
from signalworks.llm.best import Best
from tests.llm.rows import documents, prose
from tests.oracle import assert_same, rows_of, sql_rows

NONE, INF, NAN = None, float("inf"), float("nan")


def test_best_rows_keep_ties_by_id():
    best, random = Best(3, 4), np.random.default_rng(1)
    seen = []
    for _ in range(20):
        query, ids, scores = random.integers(0, 3, 50), random.integers(0, 10**6, 50), random.integers(0, 4, 50)
        best.add(query, ids, scores)
        seen += zip(query.tolist(), (-scores).tolist(), ids.tolist())
    want = [x for q in range(3) for x in sorted(s for s in seen if s[0] == q)[:4]]
    assert list(zip(best.query.tolist(), (-best.scores).tolist(), best.ids.tolist())) == want
    assert best.least.tolist() == [-want[3][1], -want[7][1], -want[11][1]]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_text_search_equals_sql(spark, data_root, where):
    tables = f"{data_root}/{where}"
    assert_same(lexical.run_search(spark, tables), lexical.SEARCH_SQL, tables, ["documents", "benchmark"])


def test_text_search_in_small_blocks_and_tiles(spark, tmp_path, monkeypatch):
    items = [(1, prose(15, 400)), (2, "quiet Paper 日本語のテキスト"), (3, NONE), (4, "!?"), (5, "zebra"), (6, "river river RIVER")]
    spark.createDataFrame(items, "item_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/items")
    documents(spark).coalesce(1).write.parquet(f"{tmp_path}/docs")
    sql = lexical.SEARCH_SQL.replace("FROM documents", f"FROM '{tmp_path}/docs/*.parquet'").replace("FROM benchmark", f"FROM '{tmp_path}/items/*.parquet'")
    want = sql_rows(sql, "", [])
    docs, questions = documents(spark), spark.read.parquet(f"{tmp_path}/items")
    assert want and rows_of(lexical.search(docs, questions)) == want
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 20)
    assert rows_of(lexical.search(docs, questions)) == want


def test_text_search_of_odd_rows(spark):
    docs = documents(spark, extra=True).withColumn("item_id", lexical.F.lit("own"))
    questions = spark.createDataFrame([(1, "river"), (1, "stone"), (NONE, "light")], "item_id long, text string")
    got = lexical.search(docs, questions, k=100).collect()
    assert {r.item_id for r in got} == {1, NONE} and NONE in {r.doc_id for r in got}
    assert len([r for r in got if r.item_id == 1 and r.doc_id == 4]) == 2  # a repeated document is found twice
    for item in (1, NONE):
        assert [r["rank"] for r in got if r.item_id == item] == list(range(1, 1 + sum(r.item_id == item for r in got)))
    assert lexical.search(docs.limit(0), questions).count() == 0
    assert lexical.search(docs, questions.limit(0)).count() == 0


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_neighbours_equal_sql(spark, data_root, where):
    tables = f"{data_root}/{where}"
    assert_same(nearest.run_nearest(spark, tables), nearest.NEAREST_SQL, tables, ["embeddings"])


def vectors(spark, scale: float = 1.0):
    """Vectors of three numbers, a third of them equal, with odd ones among them."""
    random = np.random.default_rng(3)
    rows = [(i, [1.0, 0.5, -0.25] if i % 3 == 0 else random.normal(size=3).tolist()) for i in range(90)]
    rows += [(100, NONE), (101, [1.0, NONE, 1.0]), (102, [INF, 0.0, 0.0]), (103, [0.0, NAN, 0.0]), (104, [2.0]), (105, []), (NONE, [0.1, 0.2, 0.3])]
    rows = [(i, v and [x and x * scale for x in v], "own", "own") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, component string").repartition(3)


def plain(table) -> dict:
    kept = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return {i: [int(np.floor(256 * x)) for x in v + [0.0] * (3 - len(v))] for i, v in kept}


@pytest.mark.parametrize("scale", [1.0, 1e6])  # the second needs more than doubles hold
def test_neighbours_with_ties_and_odd_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    table = vectors(spark, scale)
    queries = table.filter("vec_id % 10 = 0 or vec_id is null")
    x = plain(table)
    want = []
    for q in [i for i in x if i is None or i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i is None, i) for i in x if i != q)
        want += [(q, rank, i, -s) for rank, (s, _, i) in enumerate(scores[:5], 1)]
    got = nearest.nearest(table, queries)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert rows_of(got) == sorted(want, key=repr)
    few = nearest.nearest(table.filter("vec_id < 3"), table.filter("vec_id = 0"))
    assert few.count() == 2 and nearest.nearest(table.limit(0), queries).count() == 0 == nearest.nearest(table, queries.limit(0)).count()


def check_whitened(got, x: dict, components: int):
    """Compare with eigenvectors of the distinct vectors' covariance; ids may be NULL."""
    once = np.unique(np.array([*x.values()]), axis=0)
    n, total = len(once), once.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T.astype(float), bias=True))
    assert len(got) == components * len(x)
    for c in range(components):
        value, direction = values[-c - 1], directions[:, -c - 1]
        rows = {r.vec_id: r for r in got if r.component == c + 1}
        signs = set()
        for i, v in x.items():
            r, place = rows[i], (np.array(v) - total / n) @ direction / np.sqrt(value)
            assert (r.n, r.deviation) == (n, int(((n * np.array(v) - total) ** 2).sum()))
            assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9
            assert abs(r.whitened) == pytest.approx(abs(place), abs=1e-9)
            if abs(place) > 1e-6:
                signs.add(r.whitened * place > 0)
        assert len(signs) == 1


def test_whitening_equals_numpy(spark, small_dir, monkeypatch):
    table = vectors(spark)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 8)
    monkeypatch.setattr(whitening, "GROUP_BLOCKS", 2)
    check_whitened(whitening.whitened(table).collect(), plain(table), 3)


def test_whitening_of_flat_and_empty_tables(spark):
    table = vectors(spark)
    assert whitening.whitened(table.filter("vec_id % 3 = 0 and vec_id < 90")).count() == 0  # one distinct vector
    assert whitening.whitened(table.filter("vec_id in (100, 101, 102, 105)")).count() == 0
    line = table.filter("vec_id in (0, 1)")
    assert [r.component for r in whitening.whitened(line).collect()] == [1, 1]
    assert whitening.whitened(table.limit(0)).columns == whitening.whitened(line).columns

"""Reports that compare, merge or order rows of a key: each against SQL or a plain version, with a key that most rows share."""

import datetime as dt
import os
import random
from itertools import product

import pytest

from signalworks.operators import graph
from signalworks.operators.graph import core_numbers
from signalworks.plans import call_analysis, keyword_dictionary, site_usage
from signalworks.plans.grids import matrices_of_rows, matrix_max
from signalworks.plans.history import values_as_of
from signalworks.plans.similar_names import similar_member_scores
from tests.oracle import assert_same, rows_of

CASES = [
    (call_analysis.run_overlapping_calls, call_analysis.OVERLAPPING_CALLS_SQL),
    (call_analysis.run_call_cube, call_analysis.CALL_CUBE_SQL),
    (site_usage.run_visit_paths, site_usage.VISIT_PATHS_SQL),
    (site_usage.run_error_bursts, site_usage.ERROR_BURSTS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, where):
    tables = f"{data_root}/{where}"
    assert_same(job(spark, tables), sql, tables, [f.removesuffix(".parquet") for f in os.listdir(tables)])


def test_calls_of_a_busy_number_over_several_days(spark):
    rnd, start = random.Random(5), dt.datetime(2024, 1, 1, 22)
    calls = []
    for i in range(300):
        begin = start + dt.timedelta(seconds=rnd.randrange(0, 200_000, 50))
        calls.append((i, "busy" if i % 3 else f"n{i % 5}", begin, begin + dt.timedelta(seconds=rnd.choice([0, 50, 100, 5000, 180_000]))))
    rows = [(i, n, str(a), str(b)) for i, n, a, b in calls] + [(900, None, str(start), str(start)), (901, "busy", None, "x")]
    got = call_analysis.overlapping_calls(spark.createDataFrame(rows + rows[:20], "call_id long, calling string, start_time string, end_time string"))
    real = [c for c in calls if c[2] < c[3]]
    want = [(i, n, sum(m == n and j != i and a < d and c < b for j, m, c, d in real)) for i, n, a, b in real]
    assert rows_of(got) == sorted(want, key=repr)


def test_overlapping_calls_move_once(spark):
    def call(i, number, first, last):
        return i, number, f"2024-01-{first:02} 10:00:00", f"2024-01-{last:02} 12:00:00"

    rows = [call(1, "a", 1, 1), call(1, "a", 1, 1), call(2, "a", 1, 9), call(3, "a", 5, 5), call(4, "", 1, 2), call(5, None, 1, 2), call(6, "b", 5, 5)]
    rows += [call(7, "c", 3, 3), call(7, "c", 3, 4), (8, "c", "1000-01-01 00:00:00", "9999-12-31 23:59:59")]  # one id, two records
    calls = spark.createDataFrame(rows, "call_id long, calling string, start_time string, end_time string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = call_analysis.overlapping_calls(calls)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The calls, the totals of their days to each number and back, and the two counts of each call.
    assert plan.count("ReusedExchange") == 1 and plan.count("Exchange hashpartitioning") - 1 == 4
    want = [(1, "a", 1), (2, "a", 2), (3, "a", 1), (4, "", 0), (6, "b", 0), (7, "c", 5), (8, "c", 2)]
    assert rows_of(call_analysis.overlapping_calls(calls)) == sorted(want, key=repr)
    assert rows_of(call_analysis.overlapping_calls(calls.limit(0))) == []


def test_paths_cross_midnight_and_need_their_order(spark):
    def line(client, day, time, page):
        return (f'{client} - - [2024/Mar/{day:02}:{time} +0000] "GET {page} HTTP/1.1" 200 1 "-" "-"',)

    rows = [
        line("a", 1, "23:50:00", "/1"), line("a", 2, "00:10:00", "/x"), line("a", 2, "00:30:00", "/2"), line("a", 2, "00:30:00", "/3"),
        line("b", 1, "10:00:00", "/2"), line("b", 1, "10:00:01", "/1"), line("b", 1, "10:40:00", "/2"),  # the second is another visit
        line("c", 1, "10:00:00", "/3"), line("c", 1, "10:00:00", "/2"), line("c", 1, "10:00:00", "/1"), ("c", ), ("",),
    ]
    log = spark.createDataFrame(rows, "value string")
    assert [tuple(r) for r in site_usage.visit_paths(log, ["/1", "/2", "/3"]).collect()] == [(1, "/1", 3), (2, "/2", 2), (3, "/3", 2)]
    assert [r.visits for r in site_usage.visit_paths(log.limit(0), ["/1", "/2"]).collect()] == [0, 0]


def test_keywords_of_a_long_list(spark, monkeypatch):
    monkeypatch.setattr(keyword_dictionary, "BLOCK_KEYWORDS", 3)
    words = ["a", "ab", "b", "ba", "é", "Ab", "zz", "", None, "a"]
    rows = [("abab", "b", None), ("xaé", "", "Ab"), (None, None, None), ("b", "b", "b")] * 2
    got = keyword_dictionary.dictionary_counts(spark.createDataFrame(rows, "x string, y string, z string"), spark.createDataFrame([(w,) for w in words], "keyword string"))
    want = {w: (sum(w in (f or "") for r in rows for f in r), sum(any(w in (f or "") for f in r) for r in rows)) for w in words if w}
    assert {r.keyword: (r.occurrences, r.rows) for r in got.collect()} == {w: n for w, n in want.items() if n[0]}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_all_comparisons(spark):
    names = ["".join(x) for n in range(4) for x in product("añ", repeat=n)] + ["anna", "ana", "anne", "Anna", "same", "same", "same", "日本", "日"]
    ages = [(n, f" {i} ") for i, n in enumerate(names)]
    scores = [(n, "3.5" if i % 2 else str(i)) for i, n in enumerate(reversed(names))] + [("sane", None)]
    got = similar_member_scores(spark.createDataFrame(ages, "name string, age string"), spark.createDataFrame(scores, "name string, score string"))
    want = [(a, b, int(x), int(y) if y and "." not in y else None) for a, x in ages for b, y in scores if distance(a, b) <= 1]
    assert rows_of(got) == sorted(want, key=repr)


def test_values_before_and_after_every_write(spark):
    rnd = random.Random(2)
    puts = [(0 if i % 3 else rnd.randrange(5), rnd.choice([None, f"v{i}"]), rnd.choice([None, i]), None, 10 * i) for i in range(200)]
    reads = sorted({(k, v) for k in range(7) for v in (-5, 0, 10, 995, 1000, 5000)})
    schema = "key long, value1 string, value2 int, value3 int, version long"
    got = values_as_of(spark.createDataFrame(puts + puts[:9], schema), spark.createDataFrame(reads + reads[:2], "key long, as_of long"), spans=7)

    def newest(key, as_of, column):
        return next((p[column] for p in reversed(puts) if p[0] == key and p[4] <= as_of and p[column] is not None), None)

    assert rows_of(got) == sorted([(k, v, *[newest(k, v, c) for c in (1, 2, 3, 4)]) for k, v in reads], key=repr)
    nothing = spark.createDataFrame([], schema)
    assert values_as_of(nothing, spark.createDataFrame([(1, 1)], "key long, as_of long")).collect() == [(1, 1, None, None, None, None)]


def test_cores_equal_removing_weak_nodes(spark):
    rnd = random.Random(4)
    pairs = {tuple(sorted((rnd.randrange(40), rnd.randrange(12)))) for _ in range(150)} | {(0, i) for i in range(1, 60)} | {(i, i + 1) for i in range(60, 70)}
    links = {n: set() for p in pairs for n in p}
    for a, b in pairs:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    left, want, k = {n: set(m) for n, m in links.items() if m}, {}, 0
    while left:
        weak = [n for n in left if len(left[n]) <= k]
        k += not weak
        for n in weak:
            want[n] = k
            for m in left.pop(n):
                left[m].discard(n) if m in left else None
    edges = spark.createDataFrame([e for a, b in pairs for e in {(a, b), (b, a)}], "src long, dst long")
    assert {r.node: (r.links, r.core) for r in core_numbers(edges).collect()} == {n: (len(links[n]), c) for n, c in want.items()}
    assert core_numbers(edges.limit(0)).count() == 0


def test_cores_of_a_long_chain_are_stored_every_few_rounds(spark, monkeypatch):
    stored, path = [], graph.scratch_path
    monkeypatch.setattr(graph, "scratch_path", lambda session, purpose: stored.append(purpose) or path(session, purpose))
    edges = spark.createDataFrame([e for i in range(24) for e in ((f"n{i}", f"n{i + 1}"), (f"n{i + 1}", f"n{i}"))], "src string, dst string")
    got = {r.node: (r.links, r.core) for r in core_numbers(edges).collect()}
    assert got == {f"n{i}": (1 if i in (0, 24) else 2, 1) for i in range(25)}
    assert len(stored) <= 6  # the chain's middle is reached after 12 rounds


def test_matrices_keep_the_place_of_missing_rows(spark):
    rows = [(i, "g", c) for i, c in enumerate([[1, 2], None, [-5, None, 7], [], [0, 9], [3], [-6], None, [None, 1]])] + [(50, "h", [4])]
    table = spark.createDataFrame(rows, "row_id long, grid string, cells array<int>")
    got = rows_of(matrix_max(matrices_of_rows(table, 4), keys=("grid",)))
    assert got == sorted([("g", 0, 0, 1), ("g", 0, 1, 9), ("g", 1, 0, 3), ("g", 2, 0, -5), ("g", 2, 1, None), ("g", 2, 2, 7), ("h", 0, 0, 4)], key=repr)

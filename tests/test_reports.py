"""Capacity, intake, visit, catalogue, rank and lexicon reports against small rows or plain Python."""

import datetime as dt
import random

import pytest

from signalworks.operators.graph import page_rank
from signalworks.plans import access_log, calls, calls_sql, posts, products, products_sql
from tests.oracle import assert_same, rows_of

CALL = "call_id BIGINT, calling STRING, start_time STRING, end_time STRING"


def test_range_summary_equals_sql(spark, sf_dir):
    assert_same(calls.run_range_summary(spark, sf_dir), calls_sql.RANGE_SUMMARY_SQL, sf_dir, ["call_records"])


def test_category_report_equals_sql(spark, sf_dir):
    assert_same(products.run_category_report(spark, sf_dir), products_sql.CATEGORY_REPORT_SQL, sf_dir, ["product_blocks"])


def test_peak_load_equals_counting_every_second(spark):
    rng, base = random.Random(3), dt.datetime(2024, 2, 28, 23, 59, 0)
    spans = [(base + dt.timedelta(seconds=rng.randrange(120)), rng.choice([0, 1, 5, 40, 90])) for _ in range(60)]
    spans.append((base, 3 * 86400))  # one call lasts three days
    rows = [(i, f"{55500 + i % 2}1", str(s), str(s + dt.timedelta(seconds=n))) for i, (s, n) in enumerate(spans)]
    odd = [rows[0], (900, None, *rows[1][2:]), (901, "555001", "0000-00-00 00:00:00", rows[0][3]), (902, "555001", rows[0][3], None)]

    levels = {}
    for (start, n), (_, calling, _, _) in zip(spans, rows):
        for s in range(n):
            t = start + dt.timedelta(seconds=s)
            levels[calling[:5], t] = levels.get((calling[:5], t), 0) + 1
    best = {}
    for (provider, t), n in levels.items():
        key = (t.date(), provider)
        best[key] = min(best.get(key, (0, t)), (-n, t))
    want = sorted(((d.isoformat(), p, -n, t.isoformat()) for (d, p), (n, t) in best.items()), key=repr)
    assert rows_of(calls.peak_load(spark.createDataFrame(rows + odd, CALL))) == want


def test_peak_load_moves_calls_once(spark):
    rows = [
        (1, "555001", "2024-02-28 23:10:00", "2024-03-01 00:00:00"), (1, "555001", "2024-02-28 23:10:00", "2024-03-01 00:00:00"),
        (2, "555002", "2024-02-28 22:59:59", "2024-02-28 23:10:00"),  # ends as the first begins
        (3, "555003", "2024-03-01 00:00:00", "2024-03-01 00:00:01"), (4, None, "2024-03-01 00:00:00", "2024-03-01 00:00:01"),
        (5, "", "1969-12-31 23:30:00", "1970-01-01 00:30:00"), (6, "", "1970-01-01 00:10:00", "1970-01-01 00:10:00"),
        (7, "7", "2024-03-01 10:00:00", "2024-03-01 11:00:00"), (7, "7", "2024-03-01 10:00:00", "2024-03-01 12:00:00"),  # one id, two records
    ]
    calls_table = spark.createDataFrame(rows, CALL)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = calls.peak_load(calls_table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The calls to their hours, and the summaries of hours to their provider.
    assert plan.count("Exchange hashpartitioning") == 2
    want = [
        ("1969-12-31", "", 1, "1969-12-31T23:30:00"), ("1970-01-01", "", 1, "1970-01-01T00:00:00"),
        ("2024-02-28", "55500", 1, "2024-02-28T22:59:59"), ("2024-02-29", "55500", 1, "2024-02-29T00:00:00"),
        ("2024-03-01", "55500", 1, "2024-03-01T00:00:00"), ("2024-03-01", "7", 2, "2024-03-01T10:00:00"),
    ]
    assert rows_of(calls.peak_load(calls_table)) == sorted(want, key=repr)
    assert rows_of(calls.peak_load(calls_table.limit(0))) == []


def test_file_intake_keeps_short_and_odd_lines(spark, tmp_path):
    full = '1|2|3|55501"9|a|b|2024-01-02|2024-01-02 10:00:00|2024-01-02 10:00:09||1|2|3|4|5|6'
    lines = [full, full, full.replace("1|", "2|", 1).rsplit("|", 1)[0], "3|x", ""]
    spark.createDataFrame([(x,) for x in lines], "value STRING").write.text(str(tmp_path / "in"))
    table = str(tmp_path / "table")
    got = rows_of(calls.file_intake(spark, str(tmp_path / "in"), table))
    assert got == [("2024-01-02", 3, 1, 2, 0, 18), (None, 2, 0, 1, 1, 0)]
    assert spark.read.parquet(table).filter("calling = '55501\"9' and orig_leg_id = 2").count() == 3


def test_page_rank_equals_power_iteration(spark):
    rng = random.Random(5)
    links = {(f"n{rng.randrange(30)}", f"n{min(rng.randrange(40), rng.randrange(40))}") for _ in range(80)}
    links |= {(f"leaf{i}", "hub") for i in range(40)} | {("hub", "leaf0"), ("hub", "hub")}
    nodes = sorted({n for pair in links for n in pair} | {"alone"})
    out = {n: [d for s, d in links if s == n and d != n] for n in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(rank[n] for n in nodes if not out[n]) / len(nodes)
        new = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * idle)
        for n in nodes:
            for d in out[n]:
                new[d] += 0.85 * rank[n] / len(out[n])
        rank = new
    got = page_rank(spark.createDataFrame([(n,) for n in nodes], "node STRING"), spark.createDataFrame([*links, *links], "src STRING, dst STRING"))
    got = dict(map(tuple, got.collect()))
    assert got.keys() == rank.keys()
    assert all(abs(got[n] - rank[n]) <= 1e-3 * rank[n] for n in nodes)


def test_word_impact_uses_the_newest_copy_and_keeps_unused_entries(spark, tmp_path):
    spark.createDataFrame([("good\t3",), ("bad\t-2",), ("not good\t-3",)], "value STRING").write.text(str(tmp_path / "lexicon"))
    rows = [(1, "bad", "5"), (1, "Good good\tbad!", "10"), (2, "good", "7"), (3, "bad", "1"), (3, None, "2")]
    table = spark.createDataFrame(rows, "id BIGINT, text STRING, timestamp_ms STRING")
    got = rows_of(posts.word_impact_of_file(table, str(tmp_path / "lexicon")))
    assert got == [("bad", -2, 0, 0, 0), ("good", 3, 3, 2, 9), ("not good", -3, 0, 0, 0)]


def test_newest_copy_does_not_depend_on_partitions(spark):
    rows = [(i % 50, f"t{i * 7 % 13}", str(i % 3)) for i in range(600)]
    table = spark.createDataFrame(rows, "id BIGINT, text STRING, timestamp_ms STRING")
    assert rows_of(posts.newest_copies(table.repartition(16))) == rows_of(posts.newest_copies(table.coalesce(1)))


def test_whole_log_names_the_first_bad_line(spark):
    good = '1.2.3.4 - - [05/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 '
    table = spark.createDataFrame([(9, "junk"), (4, good + "9" * 30), (1, good + "5")], "line_no BIGINT, line STRING")
    with pytest.raises(ValueError, match="9" * 30):
        access_log.whole_access_log_table(table, "line")
    assert access_log.whole_access_log_table(table.filter("line_no = 1"), "line").first()["content_size"] == 5
    assert access_log.whole_access_log_table(table.filter("line_no = 0"), "line").count() == 0

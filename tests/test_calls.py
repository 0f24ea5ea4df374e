import datetime as dt

import pytest

from signalworks.plans import calls, calls_sql
from tests.oracle import assert_same, rows_of

TABLES = ["call_records"]

CASES = [
    (calls.run_provider_summary, calls_sql.PROVIDER_SUMMARY_SQL),
    (calls.run_provider_summary_2024, calls_sql.PROVIDER_SUMMARY_2024_SQL),
    (calls.run_monthly_provider_summary, calls_sql.MONTHLY_PROVIDER_SUMMARY_SQL),
    (calls.run_daily_provider_summary, calls_sql.DAILY_PROVIDER_SUMMARY_SQL),
    (calls.run_yearly_provider_summary, calls_sql.YEARLY_PROVIDER_SUMMARY_SQL),
    (calls.run_consumer_summary, calls_sql.CONSUMER_SUMMARY_SQL),
    (calls.run_forwarded_provider_summary, calls_sql.FORWARDED_PROVIDER_SUMMARY_SQL),
    (calls.run_forwarded_consumer_summary, calls_sql.FORWARDED_CONSUMER_SUMMARY_SQL),
    (calls.run_top_callers, calls_sql.TOP_CALLERS_SQL),
    (calls.run_top_forwarded_callers, calls_sql.TOP_FORWARDED_CALLERS_SQL),
    (calls.run_call_durations, calls_sql.CALL_DURATIONS_SQL),
    (calls.run_forwarded_share, calls_sql.FORWARDED_SHARE_SQL),
    (calls.run_invalid_calls, calls_sql.INVALID_CALLS_SQL),
    (calls.run_duration_text_sum, calls_sql.DURATION_TEXT_SUM_SQL),
    (calls.run_typed_calls, calls_sql.TYPED_CALLS_SQL),
    (calls.run_load_and_report, calls_sql.PROVIDER_SUMMARY_SQL),
    (calls.run_sql_reports, calls_sql.SQL_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, TABLES)


def test_odd_rows_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(calls.run_provider_summary(spark, odd), calls_sql.PROVIDER_SUMMARY_SQL, odd, TABLES)
    assert_same(calls.run_invalid_calls(spark, odd), calls_sql.INVALID_CALLS_SQL, odd, TABLES)


def _raw(spark, rows):
    return spark.createDataFrame(rows, calls.CALL_RECORD_SCHEMA)


def _rec(cid, calling, orig, final, day, start, end):
    return (cid, 0, 0, calling, orig, final, day, start, end, None, 0, 0, 0, 0, 0, 0)


def test_edge_rows(spark):
    raw = _raw(
        spark,
        [
            _rec(1, "5550100001", "5550200002", "5550300003", "2024-03-01", "2024-03-01 23:59:00", "2024-03-02 00:01:05"),
            _rec(1, "5550100001", "5550200002", "5550300003", "2024-03-01", "2024-03-01 23:59:00", "2024-03-02 00:01:05"),
            _rec(2, "5550100002", None, "5550300003", "2024-03-02", "2024-03-02 10:00:00", "2024-03-02 09:00:00"),
            _rec(3, "5550100002", "x", "x", None, "0000-00-00 00:00:00", ""),
            _rec(4, None, "a", "b", "2024-03-02", "2024-03-02 10:00:00", "2024-03-02 10:00:01"),
            _rec(5, "5550100003", "a", "b", "2023-01-01", "2023-01-01 00:00:00", "2023-02-10 00:00:00"),
        ],
    )
    got = {r.provider: r for r in calls.provider_summary(raw).collect()}
    assert got["55501"].total_calls == 4
    assert got["55501"].total_seconds == 125 + 40 * 86400
    assert got["55501"].total_duration == "960:02:05"
    fwd = calls.forwarded_provider_summary(raw).collect()
    assert [(r.provider, r.total_calls) for r in fwd] == [("55501", 2)]
    reasons = dict(rows_of(calls.invalid_calls(raw)))
    assert reasons == {2: "negative", 3: "bad_start", 4: "no_caller"}
    typed = {r.call_id: r for r in calls.typed_calls(raw).collect()}
    assert typed[1].start_time == dt.datetime(2024, 3, 1, 23, 59)
    assert typed[3].start_time is None and typed[3].end_time is None


def test_large_totals_do_not_overflow(spark):
    rows = [_rec(i, "5550100001", None, None, "2024-01-01", "2000-01-01 00:00:00", "2024-01-01 00:00:00") for i in range(10)]
    r = calls.provider_summary(_raw(spark, rows)).collect()[0]
    assert r.total_seconds > 2**31
    h, m, s = r.total_duration.split(":")
    assert int(h) * 3600 + int(m) * 60 + int(s) == r.total_seconds


def test_tied_callers_break_by_number(spark):
    rows = [_rec(i, f"555030000{i % 3}", None, None, "2024-01-01", "2024-01-01 00:00:00", "2024-01-01 00:00:01") for i in range(6)]
    got = [r.phone_number for r in calls.top_callers(_raw(spark, rows), "55503", 2).collect()]
    assert got == ["5550300000", "5550300001"]


def test_period_filter(spark):
    rows = [
        _rec(1, "5550100001", None, None, "2024-02-29", "2024-01-01 00:00:00", "2024-01-01 00:00:01"),
        _rec(2, "5550100001", None, None, "2024-03-01", "2024-01-01 00:00:00", "2024-01-01 00:00:01"),
        _rec(3, "5550100001", None, None, "2023-02-28", "2024-01-01 00:00:00", "2024-01-01 00:00:01"),
    ]
    raw = _raw(spark, rows)
    assert calls.provider_summary(raw, period="2024-02").collect()[0].total_calls == 1
    assert calls.provider_summary(raw, period="2024").collect()[0].total_calls == 2
    monthly = rows_of(calls.period_summary(raw, "month"))
    assert [r[0] for r in monthly] == ["2023-02", "2024-02", "2024-03"]


def test_short_delimited_rows_are_padded(spark, tmp_path):
    p = tmp_path / "calls.txt"
    p.write_text(
        "1|2|3|5550100001|5550200002|5550300003|2024-03-01|2024-03-01 23:59:00|2024-03-02 00:01:05|0|0|0|4|64|4|64\n"
        "2|2|3|5550100001|5550200002|5550300003|2024-03-01|2024-03-01 23:59:00|2024-03-02 00:01:05|0|0|0|4|64|4\n"
        "3|x|3|5550100001|5550200002|5550300003|2024-03-01|2024-03-01 23:59:00|2024-03-02 00:01:05|0|0|0|4|64|4|64\n"
    )
    rows = {r.call_id: r for r in calls.scan_call_records(spark, str(p)).collect()}
    assert len(rows) == 3
    assert rows[2].dest_bandwidth is None and rows[2].dest_payload == 4
    assert rows[3].orig_leg_id is None and rows[3].calling == "5550100001"


def test_sql_functions_registered(spark):
    from signalworks.functions.durations import register_duration_functions

    register_duration_functions(spark)
    r = spark.sql(
        "SELECT format_hms(sum(hms_seconds(x))) AS t, call_seconds('2024-01-01 00:00:00', '2024-01-01 00:02:05') AS c "
        "FROM VALUES ('01:00:00'), ('00:30:30'), (NULL), ('bad') AS v(x)"
    ).collect()[0]
    assert r.t == "01:30:30" and r.c == 125


def test_sql_reports_agree_with_dataframe_reports(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/call_records.parquet")
    out = calls.sql_reports(spark, raw, provider="55503", year=2024)
    by = {}
    for r in out.collect():
        by.setdefault(r.report, []).append((r.key, r.total_calls, r.total_seconds, r.total_duration))
    assert sorted(by["provider"]) == sorted(map(tuple, calls.provider_summary(raw).collect()))
    assert sorted(by["provider_year"]) == sorted(map(tuple, calls.provider_summary(raw, period="2024").collect()))
    assert sorted(by["forwarded"]) == sorted(map(tuple, calls.forwarded_provider_summary(raw).collect()))
    consumer = {r.phone_number: (r.total_seconds, r.total_duration) for r in calls.consumer_summary(raw, "55503").collect()}
    assert {k: (s, d) for k, _, s, d in by["consumer"]} == consumer


def test_load_and_report_reads_one_period(spark, sf_dir, tmp_path):
    raw = spark.read.parquet(f"{sf_dir}/call_records.parquet")
    got = sorted(map(tuple, calls.load_and_report(spark, raw, str(tmp_path / "typed"), period="2024-03").collect()))
    assert got == sorted(map(tuple, calls.provider_summary(raw, period="2024-03").collect()))


def test_conform_keeps_rows_and_nulls_bad_fields(spark):
    df = spark.createDataFrame([(1, "x", "5550100001"), (2, "7", None)], "call_id bigint, orig_leg_id string, calling string")
    out = {r.call_id: r for r in calls.conform(df).collect()}
    assert len(out) == 2 and out[1].orig_leg_id is None and out[2].orig_leg_id == 7
    assert out[1].dest_bandwidth is None and calls.conform(df).columns == calls.CALL_RECORD_SCHEMA.names

import pytest

from signalworks.plans import access_log
from tests.oracle import rows_of

TABLES = ["log_lines"]


LINE = (
    '192.0.2.7 - u42 [2024/Mar/05:14:07:09 +2500] "GET /a.gif HTTP/1.0" 404 512 '
    '"www.shop.example/x/search-keyword=lamp" "Otter/2.0 (X11; U; Linux arm; en)"'
)
SITE_LINE = (
    '198.51.100.1 - - [05/Mar/2024:14:00:00 +0000] "www.a.example/search/keyword=Blue%20Lamp" 500 - '
    '"www.b.example/x/search-keyword=other" "Pike/6.0 (Macintosh; U; Intel Mac OS X 13_1; fr) Gecko/1 (x; y; z)"'
)


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_access_log_parse_and_reject(spark):
    lines = _lines(spark, LINE, SITE_LINE, "junk")
    parsed = access_log.access_log_table(lines, on_error="drop").collect()
    assert len(parsed) == 1 and parsed[0].content_size == 512 and parsed[0].date_time == "2024/Mar/05:14:07:09 +2500"
    assert sorted(r.value for r in access_log.rejects(lines).collect()) == [SITE_LINE, "junk"]
    with pytest.raises(Exception, match="unparsable access-log line"):
        access_log.access_log_table(lines).collect()


def test_frequent_ips_threshold_is_strict(spark):
    ten = ['10.0.0.1 - - [2024/Mar/05:14:07:09 +0000] "GET / HTTP/1.0" 200 5'] * 10
    eleven = ['10.0.0.2 - - [2024/Mar/05:14:07:09 +0000] "GET / HTTP/1.0" 200 5'] * 11
    log = access_log.access_log_table(_lines(spark, *ten, *eleven))
    assert rows_of(access_log.frequent_ips(log)) == [("10.0.0.2", 11)]


def test_size_stats_empty_is_nulls(spark):
    log = access_log.access_log_table(_lines(spark, "junk"), on_error="drop")
    assert rows_of(access_log.size_stats(log)) == [(None, None, None)]


def test_quarantine_holds_rejects(spark, tmp_path):
    lines = _lines(spark, LINE, SITE_LINE, "junk", "junk")
    parsed = access_log.parse_with_quarantine(lines, str(tmp_path / "q"))
    assert parsed.count() == 1
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "q")).collect()) == sorted([SITE_LINE, "junk", "junk"])


def test_mean_size_is_exact_beyond_doubles(spark):
    log = spark.createDataFrame([(2**53 + 1,)], "content_size long")
    assert access_log.size_stats(log).first().avg_size == 2**53 + 1

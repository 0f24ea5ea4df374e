import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalworks.functions.durations import format_hms, hms_seconds
from signalworks.functions.text import hashtags, whitespace_tokens
from signalworks.plans import calls
from tests.oracle import rows_of

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_call_reports_do_not_depend_on_partitioning(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/call_records.parquet")
    one = rows_of(calls.provider_summary(raw.repartition(1)))
    many = rows_of(calls.provider_summary(raw.repartition(9, "called_date")))
    assert one == many


def test_monthly_totals_add_up_to_dated_totals(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/call_records.parquet")
    monthly = calls.period_summary(raw, "month").groupBy("provider").agg(
        F.sum("total_calls").alias("c"), F.sum("total_seconds").alias("s")
    )
    yearly = calls.period_summary(raw, "year").groupBy("provider").agg(
        F.sum("total_calls").alias("c"), F.sum("total_seconds").alias("s")
    )
    assert rows_of(monthly) == rows_of(yearly)
    years = sorted({r.period for r in calls.period_summary(raw, "year").select("period").collect()})
    added: dict[str, list[int]] = {}
    for y in years:
        for p, c, secs, _ in rows_of(calls.provider_summary(raw, period=y)):
            acc = added.setdefault(p, [0, 0])
            acc[0] += c
            acc[1] += secs
    assert sorted((p, c, s) for p, (c, s) in added.items()) == sorted(rows_of(yearly))


@SLOW
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=40))
def test_hms_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    out = df.select("s", format_hms("s").alias("t")).select("s", "t", hms_seconds("t").alias("back")).collect()
    for r in out:
        assert r.back == r.s
        h, m, s = r.t.split(":")
        assert len(m) == 2 and len(s) == 2 and len(h) >= 2


TEXT = st.text(alphabet=st.sampled_from(list("ab#C1_ !.\n\t\r") + ["é", "🙂"]), max_size=30)


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_tokens_and_hashtags_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = {r.i: r for r in df.select("i", whitespace_tokens("t").alias("w"), hashtags("t").alias("h")).collect()}
    for i, t in enumerate(texts):
        words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", t) if w]
        assert out[i].w == words
        tags = [re.sub(r"[^A-Za-z0-9]", "", w) for w in words if w.startswith("#")]
        assert out[i].h == [x for x in tags if x]


WORD = st.text(alphabet=st.sampled_from(list("abcXYZ09-_") + ["é", "ß", "Ж"]), min_size=1, max_size=8)


@st.composite
def log_fields(draw):
    site = "www." + draw(st.text(alphabet=st.sampled_from(list("abcdef")), min_size=1, max_size=6)) + ".example"
    keyword = draw(st.one_of(st.none(), st.builds(lambda a, b: a + " " + b, WORD, WORD), WORD))
    day = draw(st.integers(min_value=1, max_value=31))
    hour = draw(st.integers(min_value=0, max_value=23))
    year_first = draw(st.booleans())
    site_layout = draw(st.booleans()) and (keyword is None or " " not in keyword)
    browser = draw(st.sampled_from(["Otter", "Heron", "Wren"]))
    system = draw(st.sampled_from(["X11; U; Linux arm; en", "compatible; MSIE 9.0; Windows 7", "Macintosh; U; PPC"]))
    status = draw(st.integers(min_value=100, max_value=599))
    return site, keyword, day, hour, year_first, site_layout, browser, system, status


@SLOW
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)),
            st.integers(min_value=-10**6, max_value=10**8),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_call_seconds_match_python(spark, pairs):
    from signalworks.functions.durations import call_seconds, format_hms

    rows = []
    for start, delta in pairs:
        start = start.replace(microsecond=0)
        end = start + dt.timedelta(seconds=delta)
        rows.append((start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S"), delta))
    df = spark.createDataFrame(rows, "s string, e string, want bigint")
    for r in df.select("want", call_seconds("s", "e").alias("got"), format_hms(call_seconds("s", "e")).alias("txt")).collect():
        if r.want < 0:
            assert r.got is None and r.txt is None
        else:
            assert r.got == r.want
            h, m, s = (int(x) for x in r.txt.split(":"))
            assert h * 3600 + m * 60 + s == r.want

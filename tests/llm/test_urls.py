import re

import pytest
from pyspark.sql import functions as F

from signalworks.llm import urls


def expected(url, rules, blocked):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.text))
        return host, path, best.text, best.verdict
    parents = {host.split(".", k)[-1] for k in range(host.count(".") + 1)}
    return host, path, None, "block" if parents & set(blocked) else "allow"


# The sites of the tables that no page should come from; they stand under several endings.
SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED = [f"{site}.example.{end}" for site in SITES for end in ("com", "net", "org")]


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_pages(spark, data_root, where):
    pages = spark.read.parquet(f"{data_root}/{where}/pages.parquet").collect()
    got = {r.page_id: tuple(r)[1:] for r in urls.run_url_verdicts(spark, f"{data_root}/{where}").collect()}
    assert got == {r.page_id: expected(r.url, urls.SITE_RULES, BLOCKED) for r in pages}
    assert {v[3] for v in got.values()} == {"allow", "block"}


def test_unwanted_hosts_come_from_the_pages(spark):
    # Made up for the test.
    hosts = ["m.Free-Bets.example.net", "www.free-bets.example.net", "onlinecasino.example", "a.b.xxx", "betsy.example", "roads.example", "spamalot.example", ""]
    pages = spark.createDataFrame([(f"http://{h}/p",) for h in hosts] + [(None,)], "url string")
    assert sorted(r.key for r in urls.unwanted_hosts(pages).collect()) == ["free-bets.example.net", "onlinecasino.example", "xxx"]


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    # Small filters make many mistakes, so that every level has some to pass on.
    monkeypatch.setattr(urls, "BITS_PER_KEY", 3)
    universe = spark.range(60000).select(F.concat(F.lit("h"), "id", F.lit(".example")).alias("key"))
    listed = universe.filter(F.xxhash64("key") % 7 == 0).union(spark.createDataFrame([("elsewhere",), (None,)], "key string"))
    levels = urls.filter_cascade(listed, universe)
    assert len(levels) > 2
    told = universe.withColumn("told", urls._listed(F.array("key"), levels)[0])
    assert told.filter(F.col("told") != (F.xxhash64("key") % 7 == 0)).count() == 0


def test_odd_rows(spark):
    given = [None, "", "no scheme", "http://", "HTTP://A.Example.COM", "x://a.net/fr/?q", "x://a.net?/fr/", "x://Bad.Host/p#/fr/", "a://b://c", "x://www.bad.host/\n/en/", "http://notnet/fr/"]
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(given + given)], "page_id long, url string, host string, key string")
    for blocked in (["bad.host", "bad.host"], []):
        hosts = spark.createDataFrame([(b,) for b in blocked], "key string")
        got = urls.with_verdict(pages, urls.SITE_RULES, hosts)
        assert {*got.columns} == {"page_id", "url", "key", "host", "path", "rule", "verdict"}
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: expected(u, urls.SITE_RULES, blocked) for i, u in enumerate(given + given)}
    assert urls.with_verdict(pages.limit(0), urls.SITE_RULES, hosts).count() == 0

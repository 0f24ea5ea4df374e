"""Generators for the two inputs the original tasks ask to build: a month of web-log lines and a project file.

Both start from ``spark.range`` and derive every field from the row number with
``xxhash64`` and a seed, so they are deterministic, spread over as many tasks as asked,
and reach any size without a driver-side loop.  The web-log generator also returns the
fields each line was rendered from, so extraction can be checked as an exact round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented vocabularies for generated rows.
SITES = ["www.alder.example", "www.brook.example", "www.cinder.example", "www.dune.example", "www.ember.example"]
PATHS = ["/", "/index.html", "/p/lamp.html", "/cart/add.jsp", "/img/logo.gif", "/search"]
KEYWORDS = ["lamp", "Blue Kettle", "desk", "ÉTÉ", "chair", "rug"]
BROWSERS = ["Otter", "Heron", "Wren", "Pike"]
AGENT_SYSTEMS = ["X11; U; Linux x86_64; en", "Macintosh; U; Intel Mac OS X 13_1; fr", "compatible; MSIE 9.0; Windows 7; Trident/5.0", "Linux; U; Android 14; es"]
STATUSES = [200, 200, 200, 301, 304, 404, 500, 503]
OFFSETS = ["+0000", "+0530", "-0800", "+2500", "+4512"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOCATIONS = ["Velmora", "Kestrel Bay", "Port Anselm", "Duncarrow", "Marisko", "Ellisford"]
SEGMENTS = ["TELECOM", "ENERGY", "HEALTH", "RETAIL", "MEDIA", "RETAIL/TELECOM"]
FIRST_NAMES = ["Orlan", "Tamsin", "Ines", "Hallvard", "Danae", "Tobiah"]
LAST_NAMES = ["Teska", "Fairleigh", "Pelletier", "Varn", "Quarrystone", "Wilde"]


def _pick(values: list, h: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.get(arr, F.pmod(h, F.lit(len(values))).cast("int"))


def _h(seed: int, salt: int) -> Column:
    return F.abs(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)))


def generate_weblog(spark: SparkSession, n: int, year: int = 2024, month: int = 3, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` log lines of one month with the fields they hold.

    Columns: value (the line) and the expected url, status, browser, os, log_date,
    log_time, keyword, source.  About one line in eight uses the site-in-request layout;
    most referrers carry a search keyword, some with spaces, mixed case or accents.
    """
    base = spark.range(0, n, 1, partitions)
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    days = F.datediff(F.add_months(first, 1), first)
    day = F.date_add(first, F.pmod(_h(seed, 1), days).cast("int"))
    hh, mm, ss = (F.pmod(_h(seed, i), F.lit(m)) for i, m in ((2, 24), (3, 60), (4, 60)))
    log_time = F.format_string("%02d:%02d:%02d", hh, mm, ss)
    site, path, kw = _pick(SITES, _h(seed, 5)), _pick(PATHS, _h(seed, 6)), _pick(KEYWORDS, _h(seed, 7))
    has_kw = F.pmod(_h(seed, 8), F.lit(4)) != 0
    site_layout = F.pmod(_h(seed, 9), F.lit(8)) == 0
    browser, system = _pick(BROWSERS, _h(seed, 10)), _pick(AGENT_SYSTEMS, _h(seed, 11))
    status = _pick(STATUSES, _h(seed, 12))
    referrer = F.when(has_kw, F.concat(site, F.lit("/x/search-keyword="), kw)).otherwise(F.concat(site, F.lit("/mr/")))
    request_site = F.when(has_kw, F.concat(site, F.lit("/search/keyword="), F.regexp_replace(kw, " ", "%20"))).otherwise(
        F.concat(site, F.lit("/sessionid=1a/account/reset"))
    )
    year_first = F.pmod(_h(seed, 13), F.lit(2)) == 0
    mon = _pick(MONTH_NAMES, F.month(day) - 1)
    date_text = F.when(
        year_first, F.format_string("%04d/%s/%02d", F.year(day), mon, F.dayofmonth(day))
    ).otherwise(F.format_string("%02d/%s/%04d", F.dayofmonth(day), mon, F.year(day)))
    ip = F.format_string("10.%d.%d.%d", F.pmod(_h(seed, 14), F.lit(256)), F.pmod(_h(seed, 15), F.lit(256)), F.pmod(_h(seed, 16), F.lit(256)))
    agent = F.concat(browser, F.lit("/"), (F.pmod(_h(seed, 17), F.lit(9)) + 1).cast("string"), F.lit(".0 ("), system, F.lit(")"))
    request = F.when(site_layout, request_site).otherwise(F.concat(_pick(["GET", "POST"], _h(seed, 18)), F.lit(" "), path, F.lit(" HTTP/1.1")))
    size = (F.pmod(_h(seed, 19), F.lit(50000)) + 1).cast("string")
    line = F.format_string(
        '%s - - [%s:%s %s] "%s" %d %s "%s" "%s"',
        ip, date_text, log_time, _pick(OFFSETS, _h(seed, 20)), request, status, size, referrer, agent,
    )
    source = F.when(site_layout, request_site).otherwise(referrer)
    keyword = F.when(site_layout & has_kw, F.regexp_replace(kw, " ", "%20")).when(~site_layout & has_kw, kw)
    os_item = F.trim(F.get(F.split(system, ";"), 2))
    return base.select(
        line.alias("value"),
        F.substring_index(source, "/", 1).alias("url"),
        status.alias("status"),
        browser.alias("browser"),
        os_item.alias("os"),
        day.alias("log_date"),
        log_time.alias("log_time"),
        keyword.alias("keyword"),
        source.alias("source"),
    )


def generate_projects(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` project rows with unique ids and the ten text columns of the project file.

    Values include padding and case variants of locations and segments, so equality
    after trimming and substring matching give different counts.
    """
    base = spark.range(0, n, 1, partitions)
    loc = _pick(LOCATIONS, _h(seed, 1))
    seg = _pick(SEGMENTS, _h(seed, 2))
    variant = F.pmod(_h(seed, 3), F.lit(10))
    location = F.when(variant == 0, F.lower(loc)).when(variant == 1, F.concat(loc, F.lit(" "))).when(
        variant == 2, F.concat(loc, F.lit(" North"))
    ).otherwise(loc)
    segment = F.when(variant == 3, F.concat(F.lit(" "), seg)).otherwise(seg)
    manager = F.concat_ws(" ", _pick(FIRST_NAMES, _h(seed, 4)), _pick(LAST_NAMES, _h(seed, 5)))
    members = F.when(variant == 4, F.lit("n/a")).otherwise(F.lpad((F.pmod(_h(seed, 6), F.lit(90)) + 2).cast("string"), 3, " "))
    return base.select(
        F.lpad(F.col("id").cast("string"), 9, "0").alias("project_id"),
        F.concat_ws(" ", _pick(LAST_NAMES, _h(seed, 7)), (F.pmod(_h(seed, 8), F.lit(100))).cast("string")).alias("project_name"),
        location.alias("base_location"),
        manager.alias("project_manager"),
        segment.alias("description"),
        F.concat(F.lower(_pick(FIRST_NAMES, _h(seed, 4))), F.lit("."), F.col("id").cast("string"), F.lit("@mail.example")).alias("mail_id"),
        F.concat_ws(", ", _pick(LOCATIONS, _h(seed, 9)), _pick(SEGMENTS, _h(seed, 10))).alias("comment"),
        F.format_string("555-%04d-%04d", F.pmod(_h(seed, 11), F.lit(10000)), F.pmod(_h(seed, 12), F.lit(10000))).alias("contact_number"),
        F.concat(F.lit("SW"), F.lpad(F.pmod(_h(seed, 13), F.lit(100000)).cast("string"), 5, "0")).alias("swon_no"),
        members.alias("no_members"),
    )


def write_projects_csv(df: DataFrame, path: str) -> str:
    """Write the project file as CSV with a header, quoting fields that hold commas, keeping padding."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def write_weblog(df: DataFrame, path: str) -> str:
    """Write generated lines as plain text, replacing earlier output."""
    df.select("value").write.mode("overwrite").text(path)
    return path

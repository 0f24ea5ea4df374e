"""What the web log says about the site's use: paths that visits take, and hours with unusually many errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.plans.weblog import has_three_quoted_fields, joined_runs, request_time, weblog_fields
from signalworks.sources.tables import read_table


def requested_page(line: Column) -> Column:
    """The second of exactly three parts of a line's first quoted field; NULL for other lines."""
    parts = F.split(F.regexp_extract(line, r'^[^"]*"([^"]*)"', 1), " ")
    return F.when(F.size(parts) == 3, F.get(parts, 1))


def visit_paths(lines: DataFrame, pages: Sequence[str], line_col: str = "value", gap: str = "30 minutes") -> DataFrame:
    """How many visits go through the first page, the first two, and so on: step, page, visits.

    Other pages may lie between, and pages of the same second count in any order.  A client's
    requests are first joined within each day.  Such a run is kept as a short list that tells, for
    each step a visit may have reached before it, the step reached after it, so a visit of many
    days is put together from one list a day and never from its lines.
    """
    if len({*pages}) < len(pages):
        raise ValueError("pages must differ")
    line, last = F.col(line_col), len(pages)
    steps = F.sequence(F.lit(0), F.lit(last))
    page = requested_page(line)
    step = F.coalesce(*[F.when(page == p, k) for k, p in enumerate(pages, 1)]) if pages else F.lit(None).cast("int")
    seconds = (
        lines.select(F.substring_index(line, " ", 1).alias("client"), request_time(line).alias("visit_start"), step.alias("step"))
        .filter(F.col("visit_start").isNotNull())
        .groupBy("client", "visit_start").agg(F.sort_array(F.collect_set("step")).alias("found"))
        .withColumns({"day": F.to_date("visit_start"), "visit_end": F.col("visit_start")})
    )

    def after(reached: Column, second: Column) -> Column:
        """The step reached after a second in which the pages of the steps ``found`` were seen."""
        return F.aggregate(second["found"], reached, lambda state, k: F.when(k == state + 1, k).otherwise(state))

    seen = F.sort_array(F.collect_list(F.when(F.size("found") > 0, F.struct("visit_start", "found"))))
    days = joined_runs(seconds, ["client", "day"], gap, seen.alias("seen")).drop("day")
    days = days.withColumn("moves", F.transform(steps, lambda s: F.aggregate("seen", s, after))).drop("seen")
    whole = joined_runs(days, ["client"], gap, F.sort_array(F.collect_list(F.struct("visit_start", "moves"))).alias("days"))
    reached = F.aggregate("days", F.lit(0), lambda state, day: day["moves"][state])
    counts = whole.select(reached.alias("reached")).agg(
        F.array(*[F.struct(F.lit(k).alias("step"), F.lit(p).alias("page"), F.count_if(F.col("reached") >= k).alias("visits")) for k, p in enumerate(pages, 1)]).alias("steps")
    )
    return counts.select(F.inline("steps"))


def error_bursts(lines: DataFrame, line_col: str = "value", hours: int = 24, least: int = 5, factor: float = 3) -> DataFrame:
    """Hours in which a URL's errors are at least ``least`` and above ``factor`` times usual: url, hour, errors, usual.

    Usual is the median of the ``hours`` hours before.  Hours without errors have no row; they
    are counted as the zeros that come first in the sorted list.
    """
    line = F.col(line_col)
    fields, at = weblog_fields(line), request_time(line)
    log = lines.filter(has_three_quoted_fields(line)).select(fields["url"].alias("url"), fields["status"].alias("status"), at.alias("at")).filter("at is not null")
    log = log.withColumn("hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.to_date("at").cast("timestamp_ntz")) + F.hour("at"))
    counts = log.groupBy("url", "hour").agg(F.count_if(F.col("status").between(400, 599)).alias("errors"))
    first = counts.agg(F.min("hour").alias("first"))  # one row

    before = Window.partitionBy("url").orderBy("hour").rangeBetween(-hours, -1)
    known = F.sort_array(F.collect_list("errors").over(before))

    def at_place(place: int) -> Column:
        """The value at a place from 1 among all hours."""
        return F.coalesce(F.get("known", F.size("known") - hours + place - 1), F.lit(0))

    usual = (at_place((hours + 1) // 2) + at_place(hours // 2 + 1)) / 2
    found = counts.withColumn("known", known).filter(F.col("errors") >= least).withColumn("usual", usual)
    found = found.filter(F.col("errors") > factor * F.col("usual")).join(F.broadcast(first), F.col("hour") >= F.col("first") + hours)
    hour = F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return found.select("url", hour.alias("hour"), "errors", "usual")


# ---- jobs over a folder of tables -------------------------------------------------

PURCHASE = ("/", "/p/lamp.html", "/cart/add.jsp")

_TIMED = r"""
SELECT line, string_split(line, ' ')[1] AS client, string_split(line, '"') AS q,
       coalesce(try_strptime(t, '%Y/%b/%d:%H:%M:%S'), try_strptime(t, '%d/%b/%Y:%H:%M:%S')) AS moment
FROM (SELECT line, regexp_extract(line, '^[^\[]*\[([^:\]]*:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS t FROM log_lines)
"""
VISIT_PATHS_SQL = f"""
WITH l AS (SELECT client, moment, CASE WHEN len(q) > 2 AND len(string_split(q[2], ' ')) = 3 THEN string_split(q[2], ' ')[2] END AS page FROM ({_TIMED}) WHERE moment IS NOT NULL),
g AS (SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY client ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM l),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY client ORDER BY moment ROWS UNBOUNDED PRECEDING) AS visit FROM g),
a AS (SELECT client, visit, min(moment) AS moment FROM v WHERE page = '/' GROUP BY ALL),
b AS (SELECT a.client, a.visit, min(v.moment) AS moment FROM a JOIN v USING (client, visit) WHERE page = '/p/lamp.html' AND v.moment >= a.moment GROUP BY ALL),
c AS (SELECT b.client, b.visit FROM b JOIN v USING (client, visit) WHERE page = '/cart/add.jsp' AND v.moment >= b.moment GROUP BY ALL)
SELECT 1 AS step, '/' AS page, (SELECT count(*) FROM a) AS visits UNION ALL SELECT 2, '/p/lamp.html', (SELECT count(*) FROM b)
UNION ALL SELECT 3, '/cart/add.jsp', (SELECT count(*) FROM c)
"""
ERROR_BURSTS_SQL = f"""
WITH l AS (
  SELECT string_split(CASE WHEN contains(q[2], ' ') THEN q[4] ELSE q[2] END, '/')[1] AS url, date_trunc('hour', moment) AS hour,
         coalesce(TRY_CAST(string_split(trim(q[3]), ' ')[1] AS INTEGER) BETWEEN 400 AND 599, false) AS error
  FROM ({_TIMED}) WHERE moment IS NOT NULL AND len(q) >= 7),
c AS (SELECT url, hour, count(*) FILTER (error) AS errors FROM l GROUP BY ALL),
h AS (SELECT c.url, c.hour, c.errors, median(coalesce(p.errors, 0)) AS usual
      FROM c CROSS JOIN range(1, 25) r(back) LEFT JOIN c p ON p.url = c.url AND p.hour = c.hour - to_hours(back) WHERE c.errors >= 5 GROUP BY ALL)
SELECT url, hour, errors, usual::DOUBLE AS usual FROM h WHERE errors > 3 * usual AND hour >= (SELECT min(hour) FROM l) + INTERVAL 24 HOUR
"""


def run_visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_paths(read_table(spark, tables_dir, "log_lines"), PURCHASE, "line")


def run_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_bursts(read_table(spark, tables_dir, "log_lines"), "line")

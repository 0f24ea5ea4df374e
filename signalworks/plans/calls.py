"""Call-detail records: calls and talk time per provider and subscriber.

A record is one call leg as declared over the pipe-delimited switch export.  The provider
is the first five characters of the calling number as stored.  Repeated deliveries of a
record share its ``call_id`` and are identical, so every report first keeps one row per
call id.  That is the only wide shuffle of the raw data, and it moves only the few
columns a report needs; the per-provider or per-subscriber totals that follow are
combined map-side, so even a subscriber holding a large share of all calls costs one
small partial row per task.

Reports accept an optional ``period`` (``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``) that
keeps calls whose ``called_date`` falls inside it.  Its text prefix is also pushed into
the Parquet scan, so row groups of other periods are skipped.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from signalworks.functions.durations import (
    calendar_day,
    call_seconds,
    format_hms,
    hms_seconds,
    wall_clock,
)
from signalworks.operators.ranking import top_by
from signalworks.sources.delimited import scan_delimited
from signalworks.sources.tables import read_table, sql_over_views
from signalworks.sources.text import scan_text_lines

# The 16 columns of a call record, in file order, as declared over the delimited export.
CALL_RECORD_SCHEMA = StructType(
    [
        StructField("call_id", LongType()),
        StructField("orig_leg_id", IntegerType()),
        StructField("dest_leg_id", IntegerType()),
        StructField("calling", StringType()),
        StructField("original_called", StringType()),
        StructField("final_called", StringType()),
        StructField("called_date", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("last_redirect", StringType()),
        StructField("orig_cause", IntegerType()),
        StructField("dest_cause", IntegerType()),
        StructField("orig_payload", IntegerType()),
        StructField("orig_bandwidth", IntegerType()),
        StructField("dest_payload", IntegerType()),
        StructField("dest_bandwidth", IntegerType()),
    ]
)

SUMMARY_COLUMNS = ["total_calls", "total_seconds", "total_duration"]

PERIOD_GRAINS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def scan_call_records(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Raw call records from delimited text; short rows are padded with NULLs and kept."""
    return scan_delimited(spark, path, CALL_RECORD_SCHEMA, sep=sep)


def conform(raw: DataFrame, schema: StructType = CALL_RECORD_SCHEMA) -> DataFrame:
    """Hold records to the declared columns: each read as its declared type (NULL when it does
    not read), a missing column NULL, extra columns dropped, every row kept."""
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def provider_of(calling: str | Column = "calling") -> Column:
    """First five characters of the calling number as stored (NULL stays NULL)."""
    c = F.col(calling) if isinstance(calling, str) else calling
    return F.substring(c, 1, 5)


def is_forwarded(original: str = "original_called", final: str = "final_called") -> Column:
    """Forwarded when both called numbers are present and differ as stored."""
    o, f = F.col(original), F.col(final)
    return o.isNotNull() & f.isNotNull() & (o != f)


def _period_bounds(period: str) -> tuple[Column, Column]:
    parts = period.split("-")
    if len(parts) == 1:
        lo = F.make_date(F.lit(int(parts[0])), F.lit(1), F.lit(1))
        return lo, F.add_months(lo, 12)
    if len(parts) == 2:
        lo = F.make_date(F.lit(int(parts[0])), F.lit(int(parts[1])), F.lit(1))
        return lo, F.add_months(lo, 1)
    if len(parts) == 3:
        lo = F.make_date(F.lit(int(parts[0])), F.lit(int(parts[1])), F.lit(int(parts[2])))
        return lo, F.date_add(lo, 1)
    raise ValueError(f"period must be YYYY, YYYY-MM or YYYY-MM-DD, not {period!r}")


def _prefilter(
    raw: DataFrame,
    period: str | None = None,
    provider: str | None = None,
    forwarded_only: bool = False,
    need_caller: bool = True,
) -> DataFrame:
    """Row filters that hold for every copy of a record alike, applied before de-duplication.

    ``startswith`` reaches the Parquet reader as a pushed filter, so these cut I/O as well.
    """
    df = raw
    if need_caller:
        df = df.filter(F.col("calling").isNotNull())
    if provider is not None:
        df = df.filter(F.col("calling").startswith(provider))
    if forwarded_only:
        df = df.filter(is_forwarded())
    if period is not None:
        lo, hi = _period_bounds(period)
        day = calendar_day("called_date")
        df = df.filter(F.col("called_date").startswith(period)).filter((day >= lo) & (day < hi))
    return df


def call_facts(
    raw: DataFrame,
    period: str | None = None,
    provider: str | None = None,
    forwarded_only: bool = False,
    with_day: bool = False,
) -> DataFrame:
    """One narrow row per distinct call: call_id, calling, provider, forwarded, seconds (and day).

    Copies of a record are identical, so every column here is a function of the copy and
    ``distinct`` keeps exactly one row per call id.  It is a hash aggregate that removes
    copies on each task before the shuffle, and it moves only these few columns.
    """
    cols = [
        F.col("call_id"),
        F.col("calling"),
        provider_of().alias("provider"),
        is_forwarded().alias("forwarded"),
        call_seconds("start_time", "end_time").alias("seconds"),
    ]
    if with_day:
        cols.append(calendar_day("called_date").alias("day"))
    return _prefilter(raw, period, provider, forwarded_only).select(*cols).distinct()


def _summary(facts: DataFrame, keys: list[str], with_calls: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_calls")] if with_calls else []
    aggs.append(F.coalesce(F.sum("seconds"), F.lit(0).cast("long")).alias("total_seconds"))
    out = facts.groupBy(*keys).agg(*aggs)
    return out.withColumn("total_duration", format_hms("total_seconds"))


def provider_summary(raw: DataFrame, period: str | None = None) -> DataFrame:
    """Calls and talk time per provider: provider, total_calls, total_seconds, total_duration."""
    return _summary(call_facts(raw, period=period), ["provider"])


def consumer_summary(raw: DataFrame, provider: str, period: str | None = None) -> DataFrame:
    """Talk time per subscriber of one provider: phone_number, total_seconds, total_duration."""
    facts = call_facts(raw, period=period, provider=provider).withColumnRenamed("calling", "phone_number")
    return _summary(facts, ["phone_number"], with_calls=False)


def forwarded_provider_summary(raw: DataFrame, period: str | None = None) -> DataFrame:
    """Provider summary over forwarded calls only."""
    return _summary(call_facts(raw, period=period, forwarded_only=True), ["provider"])


def forwarded_consumer_summary(raw: DataFrame, provider: str, period: str | None = None) -> DataFrame:
    """Forwarded calls and their talk time per subscriber of one provider."""
    facts = call_facts(raw, period=period, provider=provider, forwarded_only=True)
    return _summary(facts.withColumnRenamed("calling", "phone_number"), ["phone_number"])


def period_summary(raw: DataFrame, grain: str = "month", period: str | None = None) -> DataFrame:
    """Provider summary for each day, month or year of ``called_date`` (unreadable dates left out)."""
    pattern = PERIOD_GRAINS[grain]
    facts = call_facts(raw, period=period, with_day=True).filter(F.col("day").isNotNull())
    facts = facts.withColumn("period", F.date_format("day", pattern))
    return _summary(facts, ["period", "provider"]).select("period", "provider", *SUMMARY_COLUMNS)


def range_summary(raw: DataFrame, grain: str, first: str, last: str) -> DataFrame:
    """Provider summary for each day, month or year over the days ``first`` to ``last``, both included.

    Months and years at the edges hold only the days in range, so totals of adjoining ranges
    add up.  The text bounds hold for every ``yyyy-MM-dd`` day in range and reach the Parquet scan.
    """
    lo, hi = date.fromisoformat(first), date.fromisoformat(last)
    day = F.col("called_date")
    within = raw.filter(day.between(lo.isoformat(), hi.isoformat()))
    return period_summary(within, grain)


def peak_load(raw: DataFrame) -> DataFrame:
    """The most calls that each provider had in progress at once on each day, and the first second of it.

    Calls move once, to the hours in which they start and end, where copies are dropped too.  An hour
    is summed up by its own highest level and its change, so only one row for each provider and hour
    moves on.  What is open from the hours before raises an hour's level, and later days begin with it,
    also when no call starts or ends on them.
    """
    calls = raw.filter(F.col("calling").isNotNull()).select(
        "call_id", provider_of().alias("provider"), wall_clock("start_time").alias("start"), wall_clock("end_time").alias("end")
    )
    hours_of = F.array_distinct(F.array(*[F.struct(F.to_date(t).alias("day"), F.hour(t).alias("hour")) for t in ("start", "end")]))
    # Rows double once they are dealt, so small partitions aren't merged.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = calls.filter("start < end").select("*", F.inline(hours_of)).repartition(parts, "provider", "day", "hour")

    edges = F.array(*[
        F.struct(F.col(at).alias("second"), F.lit(change).alias("change"), F.col(other).alias("other")) for at, change, other in [("start", 1, "end"), ("end", -1, "start")]
    ])
    hour = ["provider", "day", "hour"]
    edges = calls.select("call_id", *hour, F.inline(edges)).filter((F.to_date("second") == F.col("day")) & (F.hour("second") == F.col("hour")))
    copies = Window.partitionBy(*hour, "second", "change", "call_id", "other").orderBy("call_id")
    edges = edges.withColumn("copy", F.row_number().over(copies)).filter("copy = 1")

    midnight = F.col("day").cast("timestamp_ntz")
    highest = [F.max("calls").alias("peak_calls"), F.min_by("second", F.struct(-F.col("calls"), "second")).alias("peak_time")]
    hours = edges.withColumn("calls", F.sum("change").over(Window.partitionBy(*hour).orderBy("second"))).groupBy(*hour).agg(
        F.sum("change").alias("change"), F.sum(F.when(F.col("second") == midnight, F.col("change")).otherwise(0)).alias("at_midnight"), *highest
    )

    in_order = Window.partitionBy("provider").orderBy("day", "hour")
    hours = hours.withColumns({
        "open": F.sum("change").over(in_order), "next_day": F.lead("day").over(in_order), "next_change": F.lead("at_midnight").over(in_order)
    })
    # The days after this hour's, up to the next with a start or an end, begin with what is open now.
    last = F.when(F.col("open") > 0, F.col("next_day")).otherwise(F.col("day"))
    days = hours.withColumns({"first_day": F.col("day"), "day": F.explode(F.sequence("day", last))})
    own = F.col("day") == F.col("first_day")
    carried = F.col("open") + F.when(F.col("day") == F.col("next_day"), F.col("next_change")).otherwise(0)
    levels = days.select(
        "day", "provider",
        F.when(own, F.col("peak_time")).otherwise(midnight).alias("second"),
        F.when(own, F.col("open") - F.col("change") + F.col("peak_calls")).otherwise(carried).alias("calls"),
    )
    return levels.groupBy("day", "provider").agg(*highest).filter("peak_calls > 0")


def scan_call_lines(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Every line of delimited call files by the declared columns, with its number of ``fields``.

    Missing, empty and unreadable fields are NULL; quotes are ordinary characters; no line is dropped.
    """
    parts = scan_text_lines(spark, path).select(F.split("value", re.escape(sep), -1).alias("parts"))
    columns = [
        F.nullif(F.get("parts", i), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(CALL_RECORD_SCHEMA.fields)
    ]
    return parts.select(*columns, F.size("parts").alias("fields"))


def file_intake(spark: SparkSession, files: str, table_path: str) -> DataFrame:
    """Whole intake job: load delimited call files into a call table, then reconcile it per called date.

    One row per date (unreadable dates together): lines, lines a field short, distinct calls, calls
    without a length, and talk time.  The lines of all dates add up to the lines of the files.
    """
    scan_call_lines(spark, files).write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    calls = table.groupBy(calendar_day("called_date").alias("called_date"), "call_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("fields") == len(CALL_RECORD_SCHEMA) - 1).alias("short_lines"),
        F.max(call_seconds("start_time", "end_time")).alias("seconds"),
    )
    return calls.groupBy("called_date").agg(
        F.sum("lines").alias("lines"),
        F.sum("short_lines").alias("short_lines"),
        F.count("call_id").alias("calls"),
        F.count_if(F.col("call_id").isNotNull() & F.col("seconds").isNull()).alias("untimed_calls"),
        F.coalesce(F.sum("seconds"), F.lit(0).cast("long")).alias("total_seconds"),
    )


def top_callers(raw: DataFrame, provider: str, n: int = 10, forwarded_only: bool = False, period: str | None = None) -> DataFrame:
    """A provider's subscribers with the most distinct calls: phone_number, call_count."""
    facts = call_facts(raw, period=period, provider=provider, forwarded_only=forwarded_only)
    counts = facts.groupBy(F.col("calling").alias("phone_number")).agg(F.count(F.lit(1)).alias("call_count"))
    return top_by(counts, "phone_number", "call_count", n)


def forwarded_share(raw: DataFrame, period: str | None = None) -> DataFrame:
    """All calls next to forwarded calls per provider, in one pass over the calls."""
    facts = call_facts(raw, period=period)
    out = facts.groupBy("provider").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count(F.when(F.col("forwarded"), F.lit(1))).alias("forwarded_calls"),
    )
    return out.withColumn("forwarded_share", F.col("forwarded_calls").cast("double") / F.col("total_calls"))


def typed_calls(raw: DataFrame) -> DataFrame:
    """One row per call id with called_date as a date and the times as wall-clock ``timestamp_ntz``.

    Copies are identical rows, so a hash ``distinct`` keeps one of each.
    """
    return raw.distinct().select(
        "call_id",
        "orig_leg_id",
        "dest_leg_id",
        "calling",
        "original_called",
        "final_called",
        calendar_day("called_date").alias("called_date"),
        wall_clock("start_time").alias("start_time"),
        wall_clock("end_time").alias("end_time"),
        "last_redirect",
        "orig_cause",
        "dest_cause",
        "orig_payload",
        "orig_bandwidth",
        "dest_payload",
        "dest_bandwidth",
    )


def call_durations(raw: DataFrame) -> DataFrame:
    """Length of every distinct call: call_id, provider, seconds, duration."""
    secs = call_seconds("start_time", "end_time")
    return (
        raw.select("call_id", provider_of().alias("provider"), secs.alias("seconds"))
        .distinct()
        .withColumn("duration", format_hms("seconds"))
    )


# Quarantine checks, in the order they are tried; the first that fails names the reason.
INVALID_CALL_CHECKS = ["no_caller", "bad_start", "bad_end", "negative", "no_date"]


def invalid_calls(raw: DataFrame) -> DataFrame:
    """Calls that cannot be counted or timed, one row per call id with the first failing check."""
    start, end = wall_clock("start_time"), wall_clock("end_time")
    reason = (
        F.when(F.col("calling").isNull(), F.lit("no_caller"))
        .when(start.isNull(), F.lit("bad_start"))
        .when(end.isNull(), F.lit("bad_end"))
        .when(end < start, F.lit("negative"))
        .when(calendar_day("called_date").isNull(), F.lit("no_date"))
    )
    return raw.select("call_id", reason.alias("reason")).filter(F.col("reason").isNotNull()).distinct()


def duration_text_sum(raw: DataFrame) -> DataFrame:
    """Add per-call ``HH:MM:SS`` texts per called date, as the switch's duration-sum function did."""
    per_call = (
        raw.select("call_id", calendar_day("called_date").alias("day"), call_seconds("start_time", "end_time").alias("seconds"))
        .filter(F.col("day").isNotNull())
        .distinct()
        .select(F.date_format("day", "yyyy-MM-dd").alias("called_date"), format_hms("seconds").alias("duration"))
    )
    return duration_sum(per_call, ["called_date"], "duration")


def duration_sum(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Add ``H:MM:SS`` duration texts per group: keys, total_seconds, total_duration.

    Texts that do not read add nothing; a group with none gives 0.
    """
    out = df.groupBy(*keys).agg(F.coalesce(F.sum(hms_seconds(col)), F.lit(0).cast("long")).alias("total_seconds"))
    return out.withColumn("total_duration", format_hms("total_seconds"))


def distinct_subscribers_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct calling numbers per provider (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so no calling number is shuffled; copies of a record do not
    change the distinct set, so no de-duplication is needed.
    """
    return (
        raw.filter(F.col("calling").isNotNull())
        .groupBy(provider_of().alias("provider"))
        .agg(F.approx_count_distinct("calling", rsd).alias("subscribers"))
    )


def duration_quantiles_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile call length per provider over timed distinct calls."""
    facts = call_facts(raw).filter(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return facts.groupBy("provider").agg(q.alias("q")).select(
        "provider", F.get("q", 0).cast("long").alias("p50"), F.get("q", 1).cast("long").alias("p95")
    )


def write_typed_calls(raw: DataFrame, path: str) -> str:
    """Write the typed call table partitioned by called month (``called_month=yyyy-MM``)."""
    typed = typed_calls(raw).withColumn("called_month", F.date_format("called_date", "yyyy-MM"))
    # Rows are dealt by month first, large months over several tasks, so months are few files.
    typed.hint("rebalance", "called_month").write.mode("overwrite").partitionBy("called_month").parquet(path)
    return path


def load_and_report(spark: SparkSession, raw: DataFrame, typed_path: str, period: str | None = None) -> DataFrame:
    """Whole call job: keep a typed call table, then report calls and talk time per provider in SQL.

    The typed table is partitioned by month, so a period report reads only its months.
    """
    write_typed_calls(raw, typed_path)
    view = _view_name("typed_calls")
    where, args = "", {}
    if period is not None:
        where = "AND called_month LIKE :month AND date_format(called_date, 'yyyy-MM-dd') LIKE :prefix"
        args = {"month": period[:7] + "%", "prefix": period + "%"}
    return sql_over_views(
        spark,
        f"""
        SELECT substr(calling, 1, 5) AS provider,
               count(*) AS total_calls,
               coalesce(sum(secs), 0L) AS total_seconds,
               format_hms(coalesce(sum(secs), 0L)) AS total_duration
        FROM (SELECT calling, called_date, called_month,
                     CASE WHEN timestampdiff(SECOND, start_time, end_time) >= 0
                          THEN timestampdiff(SECOND, start_time, end_time) END AS secs
              FROM {view}) t
        WHERE calling IS NOT NULL {where}
        GROUP BY substr(calling, 1, 5)
        """,
        {view: spark.read.parquet(typed_path)},
        args,
    )


def _view_name(prefix: str) -> str:
    """A session-unique view name, so jobs sharing a session never see each other's views."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def sql_reports(spark: SparkSession, raw: DataFrame, provider: str = "55503", year: int = 2024) -> DataFrame:
    """Register the call view and duration functions, then run the call reports as SQL.

    Named parameters carry the provider and year.  Returns the reports in long form:
    report, key, total_calls, total_seconds, total_duration.  The calls are de-duplicated
    once; each call is then fanned out to the reports it belongs to and one grouped
    aggregate (combined map-side) computes all four.
    """
    view = _view_name("call_records")
    return sql_over_views(
        spark,
        f"""
        WITH d AS (
          SELECT DISTINCT call_id, calling, substr(calling, 1, 5) AS provider,
                 original_called, final_called,
                 try_to_date(called_date, 'yyyy-MM-dd') AS day,
                 call_seconds(start_time, end_time) AS secs
          FROM {view} WHERE calling IS NOT NULL),
        k AS (
          SELECT r.report, r.key, secs
          FROM d LATERAL VIEW explode(array(
            named_struct('report', 'provider', 'key', provider),
            IF(year(day) = :year, named_struct('report', 'provider_year', 'key', provider), NULL),
            IF(provider = :provider, named_struct('report', 'consumer', 'key', calling), NULL),
            IF(original_called <> final_called, named_struct('report', 'forwarded', 'key', provider), NULL)
          )) t AS r
          WHERE r IS NOT NULL)
        SELECT report, key, count(*) AS total_calls,
               coalesce(sum(secs), 0L) AS total_seconds, format_hms(coalesce(sum(secs), 0L)) AS total_duration
        FROM k GROUP BY report, key
        """,
        {view: raw},
        {"provider": provider, "year": year},
    )


# ---- jobs over a folder of tables -------------------------------------------------

DEFAULT_PROVIDER = "55503"


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_records")


def run_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_summary(_calls(spark, tables_dir))


def run_provider_summary_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_summary(_calls(spark, tables_dir), period="2024")


def run_monthly_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_summary(_calls(spark, tables_dir), "month")


def run_daily_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_summary(_calls(spark, tables_dir), "day")


def run_yearly_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_summary(_calls(spark, tables_dir), "year")


def run_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_summary(_calls(spark, tables_dir), "month", "2023-02-15", "2024-11-14")


def run_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_load(_calls(spark, tables_dir))


def run_consumer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_summary(_calls(spark, tables_dir), DEFAULT_PROVIDER)


def run_forwarded_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forwarded_provider_summary(_calls(spark, tables_dir))


def run_forwarded_consumer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forwarded_consumer_summary(_calls(spark, tables_dir), DEFAULT_PROVIDER)


def run_top_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_callers(_calls(spark, tables_dir), DEFAULT_PROVIDER, 10)


def run_top_forwarded_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_callers(_calls(spark, tables_dir), DEFAULT_PROVIDER, 10, forwarded_only=True)


def run_call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_durations(_calls(spark, tables_dir))


def run_typed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_calls(_calls(spark, tables_dir))


def run_invalid_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_calls(_calls(spark, tables_dir))


def run_forwarded_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forwarded_share(_calls(spark, tables_dir))


def run_duration_text_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_text_sum(_calls(spark, tables_dir))


def run_distinct_subscribers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_subscribers_approx(_calls(spark, tables_dir))


def run_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_quantiles_approx(_calls(spark, tables_dir))


def run_load_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    return load_and_report(spark, conform(_calls(spark, tables_dir)), scratch_path(spark, "typed-calls"))


def run_sql_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_reports(spark, _calls(spark, tables_dir))

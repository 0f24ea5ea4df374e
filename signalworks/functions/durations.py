"""Call lengths and hours:minutes:seconds texts.

A call's length is its end minus its start, both read as ``yyyy-MM-dd HH:mm:ss``
wall-clock times.  Text that does not read, or an end before the start, gives NULL:
the call still counts as a call but adds no time.  Totals are longs (talk time of a
large provider overflows 32 bits) and are shown as ``HH:MM:SS`` with unbounded hours.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Exact shapes of the two text layouts; the cast that follows checks the field ranges.
WALL_CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def wall_clock(text: str | Column, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Parse text to ``timestamp_ntz``; NULL when it does not read.

    The default layout is checked by shape and then cast, a single fast parse that keeps
    the wall-clock value whatever the session time zone.  Other layouts go through the
    pattern parser: ``try_to_timestamp`` decides whether the text reads and the zone-free
    parse keeps its value.
    """
    t = _col(text)
    if fmt == WALL_CLOCK_FORMAT:
        return F.when(t.rlike(WALL_CLOCK_SHAPE), t.try_cast("timestamp_ntz"))
    return F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(t, F.lit(fmt)))


def calendar_day(text: str | Column, fmt: str = DAY_FORMAT) -> Column:
    """Parse text to a date; NULL when it does not read."""
    t = _col(text)
    if fmt == DAY_FORMAT:
        return F.when(t.rlike(DAY_SHAPE), t.try_cast("date"))
    return F.try_to_date(t, fmt)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end; NULL when either is NULL or the result is negative."""
    diff = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.when(diff >= 0, diff)


def call_seconds(start_text: str | Column, end_text: str | Column) -> Column:
    """Length of a call in seconds from its raw start and end texts."""
    return seconds_between(wall_clock(start_text), wall_clock(end_text))


def format_hms(seconds: str | Column) -> Column:
    """Seconds as ``HH:MM:SS``, each part at least two digits, hours unbounded; NULL stays NULL."""
    s = _col(seconds).cast("long")
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("long"), F.floor((s % 3600) / 60).cast("long"), s % 60),
    )


def hms_seconds(text: str | Column) -> Column:
    """Parse ``H:MM:SS`` text (hours unbounded) back to seconds; NULL when it does not read."""
    t = _col(text)
    parts = F.split(t, ":")
    return F.when(
        t.rlike(r"^[0-9]+:[0-9]{2}:[0-9]{2}$"),
        F.get(parts, 0).try_cast("long") * 3600 + F.get(parts, 1).cast("long") * 60 + F.get(parts, 2).cast("long"),
    )


def sum_hms(text: str | Column) -> Column:
    """Aggregate: add duration texts; NULL texts add nothing, no rows gives 0."""
    return F.coalesce(F.sum(hms_seconds(text)), F.lit(0).cast("long"))


# SQL spellings of the same expressions, registered as session functions so SQL
# reports can write format_hms(sum(hms_seconds(x))) and call_seconds(start, end).
SQL_FUNCTIONS = {
    "wall_clock": (
        "CREATE OR REPLACE TEMPORARY FUNCTION wall_clock(t STRING) RETURNS TIMESTAMP_NTZ RETURN "
        "CASE WHEN t RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' "
        "THEN try_cast(t AS TIMESTAMP_NTZ) END"
    ),
    "call_seconds": (
        "CREATE OR REPLACE TEMPORARY FUNCTION call_seconds(s STRING, e STRING) RETURNS BIGINT RETURN "
        "CASE WHEN timestampdiff(SECOND, wall_clock(s), wall_clock(e)) >= 0 "
        "THEN timestampdiff(SECOND, wall_clock(s), wall_clock(e)) END"
    ),
    "format_hms": (
        "CREATE OR REPLACE TEMPORARY FUNCTION format_hms(s BIGINT) RETURNS STRING RETURN "
        "CASE WHEN s IS NOT NULL THEN format_string('%02d:%02d:%02d', s div 3600, (s % 3600) div 60, s % 60) END"
    ),
    "hms_seconds": (
        "CREATE OR REPLACE TEMPORARY FUNCTION hms_seconds(t STRING) RETURNS BIGINT RETURN "
        "CASE WHEN t RLIKE '^[0-9]+:[0-9]{2}:[0-9]{2}$' THEN "
        "CAST(split_part(t, ':', 1) AS BIGINT) * 3600 + CAST(split_part(t, ':', 2) AS BIGINT) * 60 "
        "+ CAST(split_part(t, ':', 3) AS BIGINT) END"
    ),
}


def register_duration_functions(spark: SparkSession) -> None:
    """Make wall_clock, call_seconds, format_hms and hms_seconds callable from SQL.

    They are SQL functions, so Catalyst inlines them; no Python runs per row.
    """
    for name in ("wall_clock", "call_seconds", "format_hms", "hms_seconds"):
        spark.sql(SQL_FUNCTIONS[name])

"""Access logs in Common Log Format: parse once, then size, status, client and endpoint reports.

A line parses when it matches the nine-group pattern below from its start; combined-format
lines (with referrer and agent after the size) match too.  A size of ``-`` or a request
without three parts does not.  By default an unparsable line stops the job with an error
that quotes it; ``on_error="drop"`` skips such lines instead, and ``rejects`` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ranking import rank_within, top_by
from signalworks.sources.tables import read_table

# Common Log Format, anchored at the start only; groups in ACCESS_LOG_FIELDS order.
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
ACCESS_LOG_FIELDS = [
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]


def parses(line: Column) -> Column:
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def access_log_table(lines: DataFrame, line_col: str = "value", on_error: str = "fail") -> DataFrame:
    """Lines to the nine typed access-log columns.

    ``on_error="fail"`` raises on the first unparsable line a task meets, naming it;
    ``"drop"`` keeps only parsed lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    line = F.col(line_col)
    ok = parses(line)
    if on_error == "fail":
        checked = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparsable access-log line: "), F.coalesce(line, F.lit("NULL")))).cast("boolean")
        )
        kept = lines.filter(checked)
    else:
        kept = lines.filter(ok)
    cols = []
    for i, name in enumerate(ACCESS_LOG_FIELDS, start=1):
        c = F.regexp_extract(line, ACCESS_LOG_PATTERN, i)
        if name == "response_code":
            c = c.cast("int")
        elif name == "content_size":
            c = c.try_cast("long")
        cols.append(c.alias(name))
    return kept.select(*cols)


def whole_access_log_table(lines: DataFrame, line_col: str = "value", order_col: str = "line_no") -> DataFrame:
    """The access-log table of a log that must be whole.

    Every line is checked first; if any does not parse, or its size does not fit 64 bits, a
    ``ValueError`` quotes the one that comes first by ``order_col`` and no row is returned.
    """
    line = F.col(line_col)
    size = F.regexp_extract(line, ACCESS_LOG_PATTERN, ACCESS_LOG_FIELDS.index("content_size") + 1)
    bad = lines.filter(~parses(line) | size.try_cast("long").isNull())
    first = bad.agg(F.min(F.struct(F.col(order_col), line.alias("line"))).alias("bad")).first()["bad"]
    if first is not None:
        raise ValueError(f"unparsable access-log line {first[0]}: {first[1]}")
    return access_log_table(lines, line_col, on_error="drop")


def rejects(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The lines that do not parse, unchanged, repeats kept (a quarantine output)."""
    return lines.filter(~parses(F.col(line_col))).select(F.col(line_col).alias("value"))


def parse_with_quarantine(lines: DataFrame, quarantine_path: str, line_col: str = "value") -> DataFrame:
    """Write the unparsable lines to ``quarantine_path`` (replacing earlier output), return the parsed table."""
    rejects(lines, line_col).write.mode("overwrite").text(quarantine_path)
    return access_log_table(lines, line_col, on_error="drop")


def size_stats(log: DataFrame) -> DataFrame:
    """One row: integer mean (sum div count), smallest and largest content size; NULLs when empty."""
    out = log.agg(
        F.sum("content_size").alias("s"),
        F.count("content_size").alias("n"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )
    avg = F.when(F.col("n") > 0, F.expr("s div n"))
    return out.select(avg.alias("avg_size"), "min_size", "max_size")


def status_counts(log: DataFrame, n: int | None = 100) -> DataFrame:
    counts = log.groupBy("response_code").agg(F.count(F.lit(1)).alias("hits"))
    return top_by(counts, "response_code", "hits", n)


def frequent_ips(log: DataFrame, more_than: int = 10, n: int | None = 100) -> DataFrame:
    counts = log.groupBy("ip_address").agg(F.count(F.lit(1)).alias("hits")).filter(F.col("hits") > more_than)
    return top_by(counts, "ip_address", "hits", n)


def top_endpoints(log: DataFrame, n: int | None = 10) -> DataFrame:
    counts = log.groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))
    return top_by(counts, "endpoint", "hits", n)


def analyzer(
    lines: DataFrame,
    line_col: str = "value",
    on_error: str = "fail",
    more_than: int = 10,
    clients: int = 100,
    endpoints: int = 10,
) -> DataFrame:
    """All four reports from one pass over the parsed lines, in long form (report, item, value).

    Each parsed line is fanned out to one key per report and a single aggregation counts
    them (partial counts are combined map-side), so the log is scanned and parsed once.
    Ranked reports keep their top rows with a per-report row limit.
    """
    log = access_log_table(lines, line_col, on_error)
    keyed = log.select(
        F.col("content_size"),
        F.explode(
            F.array(
                F.struct(F.lit("size").alias("report"), F.lit("").alias("item")),
                F.struct(F.lit("status").alias("report"), F.col("response_code").cast("string").alias("item")),
                F.struct(F.lit("client").alias("report"), F.col("ip_address").alias("item")),
                F.struct(F.lit("endpoint").alias("report"), F.col("endpoint").alias("item")),
            )
        ).alias("k"),
    ).select("k.report", "k.item", "content_size")
    agg = keyed.groupBy("report", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("report") == "size", F.col("content_size"))).alias("s"),
        F.min(F.when(F.col("report") == "size", F.col("content_size"))).alias("lo"),
        F.max(F.when(F.col("report") == "size", F.col("content_size"))).alias("hi"),
    )
    size = agg.filter(F.col("report") == "size").select(
        F.lit("size").alias("report"),
        F.explode(
            F.array(
                F.struct(F.lit("avg").alias("item"), F.expr("s div n").alias("value")),
                F.struct(F.lit("min").alias("item"), F.col("lo").alias("value")),
                F.struct(F.lit("max").alias("item"), F.col("hi").alias("value")),
            )
        ).alias("v"),
    ).select("report", "v.item", "v.value")
    status = agg.filter(F.col("report") == "status").select("report", "item", F.col("n").alias("value"))
    ranked_src = agg.filter(
        ((F.col("report") == "client") & (F.col("n") > more_than)) | (F.col("report") == "endpoint")
    )
    ranked = rank_within(ranked_src, ["report"], [F.col("n").desc(), F.col("item").asc()], max(clients, endpoints), "r")
    ranked = ranked.filter(
        ((F.col("report") == "client") & (F.col("r") <= clients)) | ((F.col("report") == "endpoint") & (F.col("r") <= endpoints))
    ).select("report", "item", F.col("n").alias("value"))
    return size.unionByName(status).unionByName(ranked)


# ---- jobs over a folder of tables -------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines").select(F.col("line").alias("value"))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_table(_lines(spark, tables_dir), on_error="drop")


def run_access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    return parse_with_quarantine(_lines(spark, tables_dir), scratch_path(spark, "access-log-rejects"))


def run_whole_access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whole_access_log_table(read_table(spark, tables_dir, "access_lines"), "line")


def run_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_lines(spark, tables_dir))


def run_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_stats(_parsed(spark, tables_dir))


def run_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts(_parsed(spark, tables_dir))


def run_frequent_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_ips(_parsed(spark, tables_dir))


def run_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_endpoints(_parsed(spark, tables_dir))


def run_analyzer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyzer(_lines(spark, tables_dir), on_error="drop")

"""Table jobs: joins of small lookup tables, keyed loads, wide-column cells and put semantics.

The keyed store follows the public model of a wide-column store: a row key, cells named
``family:qualifier``, and a write that replaces a cell and leaves other keys alone.
Spark rows carry no arrival order, so every put carries a ``version`` (its write time);
the newest non-NULL value of a cell wins, and a NULL writes no cell.  Choosing the
newest value is ``max_by`` under a grouping, which aggregates partially on each task, so
keys that receive a large share of the writes cost one partial row per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.sources.files import path_exists
from signalworks.sources.tables import read_table

KEYED_COLUMNS = ["key", "value1", "value2", "value3", "version"]
KEYED_DDL = "key BIGINT, value1 STRING, value2 INT, value3 INT, version BIGINT"

# Column-to-cell mapping of the keyed store: the row key, then family:qualifier per value column.
KEYED_MAPPING = ":key,a:b,a:c,d:e"


def goods_with_company(goods: DataFrame, companies: DataFrame) -> DataFrame:
    """Goods joined to the companies that make them; unmatched goods drop, a repeated company repeats goods.

    Spark broadcasts the company list while its files are small, so the goods are not
    shuffled; a longer list is joined by key, with large companies split by adaptive execution.
    """
    comp = companies.select("company_id", F.col("name").alias("company_name"), "city")
    items = goods.select("id", F.col("name").alias("goods_name"), "unit", "company_id")
    return items.join(comp, "company_id").select("id", "goods_name", "unit", "company_id", "company_name", "city")


def whole_int(text: str | Column) -> Column:
    """Text read as a whole integer after trimming spaces; anything else (``n/a``, ``3.5``, empty) is NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def member_age_scores(ages: DataFrame, scores: DataFrame) -> DataFrame:
    """Ages and scores joined on exact name; repeated names multiply, unreadable numbers are NULL."""
    a = ages.select("name", whole_int("age").alias("age"))
    s = scores.select("name", whole_int("score").alias("score"))
    return a.join(s, "name").select("name", "age", "score")


def read_member_files(spark: SparkSession, path: str, value_col: str, sep: str = ",", header: bool = True) -> DataFrame:
    """A two-column delimited file of name and a number kept as raw text."""
    return spark.read.schema(f"name STRING, {value_col} STRING").option("sep", sep).option("header", str(header).lower()).csv(path)


def member_file_scores(spark: SparkSession, ages_path: str, scores_path: str) -> DataFrame:
    """Ages and scores joined from two comma-separated files with a header; a short row has no number."""
    return member_age_scores(read_member_files(spark, ages_path, "age"), read_member_files(spark, scores_path, "score"))


# ---- keyed table loads -------------------------------------------------------------


def keyed_table_load(spark: SparkSession, puts: DataFrame, table: str, location: str, times: int = 2) -> DataFrame:
    """Create the keyed table if it does not exist, append the puts ``times`` times, read it back."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({KEYED_DDL}) USING parquet LOCATION '{location}'")
    for _ in range(times):
        puts.select(*KEYED_COLUMNS).write.insertInto(table, overwrite=False)
    return spark.table(table)


def keyed_insert_overwrite(spark: SparkSession, puts: DataFrame, table: str, location: str, times: int = 2) -> DataFrame:
    """Replace a table's contents from a query, by column position, casting value2 to its decimal text."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (key BIGINT, value1 STRING, value2 STRING, value3 INT) "
        f"USING parquet LOCATION '{location}'"
    )
    view = f"{table}_source"
    puts.createOrReplaceTempView(view)
    for _ in range(times):
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT key, value1, CAST(value2 AS STRING), value3 FROM {view}")
    return spark.table(table)


# ---- wide-column cells ---------------------------------------------------------------


def parse_mapping(mapping: str) -> tuple[int, list[tuple[int, str, str]]]:
    """``:key,a:b,a:c,d:e`` to the key position and (position, family, qualifier) per value column."""
    parts = [p.strip() for p in mapping.split(",")]
    key_pos = parts.index(":key")
    cells = []
    for i, p in enumerate(parts):
        if i == key_pos:
            continue
        family, qualifier = p.split(":", 1)
        cells.append((i, family, qualifier))
    return key_pos, cells


def wide_column_cells(df: DataFrame, columns: Sequence[str], mapping: str = KEYED_MAPPING, version: str | None = "version") -> DataFrame:
    """Rows to cells ``row_key, family, qualifier, value[, version]``; a NULL value makes no cell.

    ``columns`` lists the row's columns in mapping order.  Values become text first, since
    one cell column cannot hold mixed types.
    """
    key_pos, cells = parse_mapping(mapping)
    entries = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(columns[i]).cast("string").alias("value"))
            for i, fam, qual in cells
        ]
    )
    extra = [F.col(version)] if version else []
    out = df.select(F.col(columns[key_pos]).cast("string").alias("row_key"), *extra, F.explode(entries).alias("c"))
    out = out.filter(F.col("c.value").isNotNull())
    return out.select("row_key", "c.family", "c.qualifier", "c.value", *extra)


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per (row_key, family, qualifier), the value of the highest version."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version")
    )


def keyed_upsert(base: DataFrame | None, updates: DataFrame, keys: Sequence[str], version: str, values: Sequence[str]) -> DataFrame:
    """Put semantics over rows: per key, each value column from its newest non-NULL write.

    Updates beat the base on equal versions.  ``version`` is the key's newest version.
    """
    rows = updates.select(*keys, *values, version, F.lit(1).alias("_side"))
    if base is not None:
        rows = rows.unionByName(base.select(*keys, *values, version, F.lit(0).alias("_side")))
    order = F.struct(F.col(version), F.col("_side"))
    aggs = [F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order)).alias(v) for v in values]
    return rows.groupBy(*keys).agg(*aggs, F.max(version).alias(version))


def cells_to_rows(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cells back to one row per row key, one column per ``family:qualifier`` (NULL where no cell)."""
    named = cells.withColumn("cell", F.concat_ws(":", "family", "qualifier"))
    return named.groupBy("row_key").pivot("cell", list(names)).agg(F.first("value"))


CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The store's current cells: row_key, family, qualifier, value, version."""
    if not path_exists(spark, store_root):
        return spark.createDataFrame([], CELL_SCHEMA)
    return latest_cells(spark.read.schema(CELL_SCHEMA).parquet(store_root))


def store_put(spark: SparkSession, store_root: str, cells: DataFrame) -> str:
    """Write cells into the store: newer versions replace cells, other keys stay.

    The store is an ordinary table to which a put adds its cells and nothing else; readers take
    the newest version of each cell.  Returns the store's folder.
    """
    cells.select("row_key", "family", "qualifier", "value", "version").write.mode("append").parquet(store_root)
    return store_root.rstrip("/")


def keyed_load_job(spark: SparkSession, puts: DataFrame, staging_path: str, store_root: str) -> DataFrame:
    """Whole keyed-store job: stage the keyed rows as a table, then put them into the store by row key."""
    puts.select(*KEYED_COLUMNS).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path).dropDuplicates(["key", "version"])
    cells = wide_column_cells(staged, ["key", "value1", "value2", "value3"])
    return read_store(spark, store_put(spark, store_root, cells))


# ---- jobs over a folder of tables -------------------------------------------------


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_goods_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_with_company(_t(spark, tables_dir, "company_goods"), _t(spark, tables_dir, "companies"))


def run_member_age_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_age_scores(_t(spark, tables_dir, "member_ages"), _t(spark, tables_dir, "member_scores"))


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def run_keyed_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    return keyed_table_load(spark, _t(spark, tables_dir, "keyed_puts"), _table_name("keyed"), scratch_path(spark, "keyed-table"))


def run_keyed_insert_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    return keyed_insert_overwrite(
        spark, _t(spark, tables_dir, "keyed_puts"), _table_name("keyed_text"), scratch_path(spark, "keyed-overwrite")
    )


def run_keyed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    puts = _t(spark, tables_dir, "keyed_puts").dropDuplicates(["key", "version"])
    return wide_column_cells(puts, ["key", "value1", "value2", "value3"])


def run_keyed_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_upsert(None, _t(spark, tables_dir, "keyed_puts"), ["key"], "version", ["value1", "value2", "value3"])


def run_keyed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    base = scratch_path(spark, "keyed-store")
    store = keyed_load_job(spark, _t(spark, tables_dir, "keyed_puts"), f"{base}/staging", f"{base}/store")
    return store.select("row_key", "family", "qualifier", "value")


def run_keyed_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    puts = _t(spark, tables_dir, "keyed_puts")
    cells = latest_cells(wide_column_cells(puts, ["key", "value1", "value2", "value3"]))
    rows = cells_to_rows(cells, KEYED_MAPPING.split(",")[1:])
    return rows.withColumnsRenamed({"a:b": "b", "a:c": "c", "d:e": "e"}).select("row_key", "b", "c", "e")


def run_external_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the keyed store's current cells."""
    from signalworks.session import scratch_path

    base = scratch_path(spark, "external-store")
    root = store_put(spark, base, wide_column_cells(_t(spark, tables_dir, "keyed_puts"), ["key", "value1", "value2", "value3"]))
    return read_store(spark, root)

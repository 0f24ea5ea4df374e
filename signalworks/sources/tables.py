"""Named Parquet tables in a folder, and managed tables created, appended or overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir`` (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))


def create_table_if_absent(spark: SparkSession, name: str, ddl_columns: str, location: str, fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` a data-source table stored at ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING {fmt} LOCATION '{location}'")


def table_load(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """Insert rows into an existing table by column position (append, or replace when asked); read it back."""
    df.write.insertInto(name, overwrite=overwrite)
    return df.sparkSession.table(name)


def table_insert_overwrite(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Replace a table's contents with the rows of a query, matched by column position."""
    spark.sql(f"INSERT OVERWRITE TABLE {name} {select_sql}")
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register DataFrames as temporary views and the duration functions, then run SQL with named parameters.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    from signalworks.functions.durations import register_duration_functions

    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_duration_functions(spark)
    return spark.sql(sql, args=args or {})


def scan_external_table(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Full scan of a table held outside (a JDBC database, a key-value store connector...).

    The connector named by ``fmt`` must be on the classpath; partitioned JDBC reads take
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` so the scan is
    split across executors instead of running as one query.
    """
    return spark.read.format(fmt).options(**options).load()

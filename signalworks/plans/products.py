"""Product catalogue: labelled multi-line records to an items table plus similar, category and review tables.

A catalogue file is a sequence of blank-line-separated blocks with CR LF line ends.  A
block is a product record when one of its lines starts with ``Id:``; the file's preamble
and other blocks are skipped.  Fields are found by their labels, not by line number, so a
discontinued product with only ``Id`` and ``ASIN`` gives NULLs and empty lists instead of
failing.  Lists stay real arrays in file order; values stay whole (commas, brackets and
parentheses in category names are kept).

Parsing is one projection of array functions over the block's lines; the only shuffle is
the removal of identical record blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.functions.text import explode_values, whitespace_tokens
from signalworks.sources.delimited import sink_delimited
from signalworks.sources.tables import read_table
from signalworks.sources.text import scan_paragraphs

RECORD_COLUMNS = [
    "id",
    "asin",
    "title",
    "product_group",
    "salesrank",
    "similar_count",
    "similar",
    "category_count",
    "categories",
    "review_total",
    "review_downloaded",
    "avg_rating",
    "reviews",
]
ITEM_COLUMNS = ["id", "asin", "title", "product_group", "salesrank"]

# Paragraph separator of a CRLF catalogue file: a blank line.
CATALOG_RECORD_SEPARATOR = "\r\n\r\n"


def _lines(block: Column) -> Column:
    return F.split(block, "\r\n")


def _label_line(lines: Column, label: str, indented: bool = True) -> Column:
    """The first line that starts with ``label`` (after leading spaces when indented)."""
    if indented:
        return F.get(F.filter(lines, lambda l: F.ltrim(l).startswith(label)), 0)
    return F.get(F.filter(lines, lambda l: l.startswith(label)), 0)


def _after_label(line: Column, label: str) -> Column:
    """Text after the label on its line, surrounding spaces trimmed; NULL when the line is absent."""
    return F.trim(F.substring(F.ltrim(line), len(label) + 1, 1 << 30))


def _label_value(lines: Column, label: str, indented: bool = True) -> Column:
    return _after_label(_label_line(lines, label, indented), label)


def _index_of(lines: Column, label: str) -> Column:
    """0-based index of the first line starting with ``label`` after spaces; -1 when absent."""
    return F.array_position(F.transform(lines, lambda l: F.ltrim(l).startswith(label)), F.lit(True)) - 1


def _following(lines: Column, start: Column, keep) -> Column:
    """Trimmed lines after position ``start`` that satisfy ``keep``; empty when ``start`` is -1."""
    after = F.when(start >= 0, F.slice(lines, start + 2, F.greatest(F.size(lines) - start - 1, F.lit(0)))).otherwise(
        F.array().cast("array<string>")
    )
    return F.transform(F.filter(after, keep), lambda l: F.trim(l))


def _explode_list(records: DataFrame, col: str, name: str) -> DataFrame:
    """One row per element of a list column; empty lists give no row.

    ``explode_outer`` plus a NULL filter keeps Spark from copying the list expression
    into a filter below the de-duplication.
    """
    return records.select("id", F.explode_outer(col).alias(name)).filter(F.col(name).isNotNull())


def is_record(block: Column) -> Column:
    """A block is a record when one of its CR LF lines starts with ``Id:``."""
    return F.coalesce(block.rlike(r"(^|\r\n)Id:"), F.lit(False))


def product_records(blocks: DataFrame, block_col: str = "block") -> DataFrame:
    """Record blocks to the thirteen fields; identical record blocks count once.

    The block is split into lines once; label lines and list positions are found in a
    second projection, and the values are cut from them in a third, so no expression
    re-splits the block.
    """
    records = blocks.select(F.col(block_col).alias("block")).filter(is_record(F.col("block"))).dropDuplicates(["block"])
    lines = records.select(_lines(F.col("block")).alias("lines"))
    ln = F.col("lines")
    labelled = lines.select(
        "lines",
        _label_line(ln, "Id:", indented=False).alias("id_line"),
        _label_line(ln, "ASIN:").alias("asin_line"),
        _label_line(ln, "title:").alias("title_line"),
        _label_line(ln, "group:").alias("group_line"),
        _label_line(ln, "salesrank:").alias("rank_line"),
        _label_line(ln, "similar:").alias("similar_line"),
        _label_line(ln, "categories:").alias("categories_line"),
        _label_line(ln, "reviews:").alias("reviews_line"),
        _index_of(ln, "categories:").alias("categories_at"),
        _index_of(ln, "reviews:").alias("reviews_at"),
    )
    parts = labelled.select(
        _after_label(F.col("id_line"), "Id:").alias("id_text"),
        _after_label(F.col("asin_line"), "ASIN:").alias("asin"),
        _after_label(F.col("title_line"), "title:").alias("title"),
        _after_label(F.col("group_line"), "group:").alias("product_group"),
        _after_label(F.col("rank_line"), "salesrank:").alias("rank_text"),
        whitespace_tokens(_after_label(F.col("similar_line"), "similar:")).alias("similar_tokens"),
        _after_label(F.col("categories_line"), "categories:").alias("category_text"),
        _after_label(F.col("reviews_line"), "reviews:").alias("reviews_text"),
        _following(ln, F.col("categories_at"), lambda l: F.ltrim(l).startswith("|")).alias("categories"),
        _following(ln, F.col("reviews_at"), lambda l: l.contains("rating:")).alias("reviews"),
    )
    rv = F.col("reviews_text")
    sim = F.col("similar_tokens")
    return parts.select(
        F.col("id_text").try_cast("long").alias("id"),
        "asin",
        "title",
        "product_group",
        F.col("rank_text").try_cast("long").alias("salesrank"),
        F.get(sim, 0).try_cast("int").alias("similar_count"),
        F.coalesce(F.slice(sim, 2, 1 << 30), F.array().cast("array<string>")).alias("similar"),
        F.col("category_text").try_cast("int").alias("category_count"),
        "categories",
        F.regexp_extract(rv, r"total:\s*(\S+)", 1).try_cast("int").alias("review_total"),
        F.regexp_extract(rv, r"downloaded:\s*(\S+)", 1).try_cast("int").alias("review_downloaded"),
        F.regexp_extract(rv, r"avg rating:\s*(\S+)", 1).try_cast("double").alias("avg_rating"),
        "reviews",
    )


def product_items(records: DataFrame) -> DataFrame:
    return records.select(*ITEM_COLUMNS)


def product_similar(records: DataFrame) -> DataFrame:
    return _explode_list(records, "similar", "similar_asin")


def product_categories(records: DataFrame) -> DataFrame:
    return _explode_list(records, "categories", "category")


def product_reviews(records: DataFrame) -> DataFrame:
    return _explode_list(records, "reviews", "review")


def category_report(records: DataFrame) -> DataFrame:
    """Products, reviews and average rating of every category at every level of the category tree.

    A category line ``|A|B|C`` counts for ``|A``, ``|A|B`` and ``|A|B|C``, once per product.  The
    average is over the whole numbers after ``rating:`` in the products' review lines.
    """
    parts = F.transform("categories", lambda c: F.split(c, r"\|", -1))
    levels = F.transform(
        parts, lambda p: F.transform(F.sequence(F.lit(2), F.size(p)), lambda n: F.array_join(F.slice(p, 1, n), "|"))
    )
    ratings = F.transform("reviews", lambda r: F.regexp_extract(r, r"rating:\s*([0-9]+)", 1).try_cast("long"))
    rated = records.select(
        F.array_distinct(F.flatten(levels)).alias("names"),
        F.size("reviews").cast("long").alias("reviews"),
        F.array_compact(ratings).alias("ratings"),
    ).select(
        "names", "reviews", F.size("ratings").alias("rated"),
        F.aggregate("ratings", F.lit(0).cast("long"), lambda total, r: total + r).alias("stars"),
    )
    named = explode_values(rated, F.col("names"), "category", "reviews", "rated", "stars")
    totals = named.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    )
    depth = F.length("category") - F.length(F.replace("category", F.lit("|"), F.lit("")))
    return totals.select("category", depth.alias("depth"), "products", "reviews", "avg_rating")


def catalog_tables(spark: SparkSession, catalog_path: str, out_dir: str, sep: str = CATALOG_RECORD_SEPARATOR) -> DataFrame:
    """Whole catalogue job: read files as blank-line-separated records, write four tables, return items.

    Records are parsed once and written once (checkpointed to the output folder); the
    items, similar, categories and reviews tables are then projections of that file.
    """
    blocks = scan_paragraphs(spark, catalog_path, sep=sep).select(F.col("value").alias("block"))
    records_path = f"{out_dir.rstrip('/')}/records"
    product_records(blocks).write.mode("overwrite").parquet(records_path)
    records = spark.read.parquet(records_path)
    for name, table in (
        ("items", product_items(records)),
        ("similar", product_similar(records)),
        ("categories", product_categories(records)),
        ("reviews", product_reviews(records)),
    ):
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/items")


# The separator the legacy paragraph reader left at the end of every record.
LEGACY_RECORD_TAIL = "\n\r\n"


def paragraph_word_count(blocks: DataFrame, block_col: str = "block", compat: bool = False) -> DataFrame:
    """Case-sensitive word counts over whole records split on any whitespace; every block counts.

    ``compat=True`` counts as the legacy job did: the record keeps its separator and is
    split on spaces only, so line breaks stay inside words.
    """
    if compat:
        text = F.concat(F.col(block_col), F.lit(LEGACY_RECORD_TAIL))
        tokens = F.array_remove(F.split(text, " "), "")
    else:
        tokens = whitespace_tokens(block_col)
    words = explode_values(blocks, tokens, "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def line_word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Word counts over lines split on the space character, empty tokens dropped."""
    words = explode_values(lines, F.array_remove(F.split(line_col, " "), ""), "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_count_job(lines: DataFrame, out_path: str, line_col: str = "value") -> DataFrame:
    """Scheduled word count: replace earlier output with ``word<TAB>count`` text, then read it back."""
    counts = line_word_count(lines, line_col)
    sink_delimited(counts, out_path, sep="\t", quoted=True)
    spark = lines.sparkSession
    return (
        spark.read.schema("word STRING, occurrences BIGINT")
        .option("sep", "\t")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out_path)
    )


def similar_edges(records: DataFrame) -> DataFrame:
    """Undirected product links (both directions) between a record's ASIN and each listed ASIN."""
    one_way = explode_values(records.filter(F.col("asin").isNotNull()), F.col("similar"), "dst", F.col("asin").alias("src"))
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def similar_groups(records: DataFrame) -> DataFrame:
    """Connected groups of products: asin, group_asin (smallest ASIN reachable, itself included)."""
    from signalworks.operators.graph import min_label_components

    nodes = (
        records.filter(F.col("asin").isNotNull())
        .select(F.col("asin").alias("node"))
        .unionByName(explode_values(records, F.col("similar"), "node"))
        .distinct()
    )
    groups = min_label_components(nodes, similar_edges(records))
    return groups.select(F.col("node").alias("asin"), F.col("label").alias("group_asin"))


def link_rank(records: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """PageRank of every product in the network of similar-product lists: asin, rank (summing to 1)."""
    from signalworks.operators.graph import page_rank

    named = records.filter("asin <> ''")
    links = explode_values(named, F.col("similar"), "dst", F.col("asin").alias("src"))
    nodes = named.select(F.col("asin").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    return page_rank(nodes, links, damping, tolerance).select(F.col("node").alias("asin"), "rank")


def product_cores(records: DataFrame) -> DataFrame:
    """How densely each product is tied into the network of similar products: asin, links, core."""
    from signalworks.operators.graph import core_numbers
    from signalworks.session import write_scratch

    named = write_scratch(records.filter("asin <> ''").select("asin", "similar"), "similar-lists")  # blocks are parsed once
    nodes = named.select(F.col("asin").alias("node")).unionByName(explode_values(named, F.col("similar"), "node")).distinct()
    cores = core_numbers(similar_edges(named).filter("src <> dst"))
    none = F.lit(0)
    return nodes.join(cores, "node", "left").select(
        F.col("node").alias("asin"), F.coalesce("links", none.cast("long")).alias("links"), F.coalesce("core", none).alias("core")
    )


# ---- jobs over a folder of tables -------------------------------------------------


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_blocks")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_records(_blocks(spark, tables_dir))


def run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def run_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_items(_records(spark, tables_dir))


def run_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_similar(_records(spark, tables_dir))


def run_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_categories(_records(spark, tables_dir))


def run_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_reviews(_records(spark, tables_dir))


def run_paragraph_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paragraph_word_count(_blocks(spark, tables_dir))


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from signalworks.session import scratch_path

    lines = _blocks(spark, tables_dir).select(F.explode(F.split("block", "\r\n")).alias("value"))
    return word_count_job(lines, scratch_path(spark, "word-count"))


def run_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_groups(_records(spark, tables_dir))


def run_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_report(_records(spark, tables_dir))


def run_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_rank(_records(spark, tables_dir))


def run_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_cores(_records(spark, tables_dir))

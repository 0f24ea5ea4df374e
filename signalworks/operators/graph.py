"""Connected components of an undirected graph by alternating star steps, PageRank, and core numbers.

Each round replaces the edges by fewer, shorter ones that connect the same nodes: first every
node links its larger neighbours to its smallest one, then every node links all its smaller
neighbours to the smallest of them.  The graph ends as one star per component, centred on the
component's smallest node.  The number of rounds grows with the logarithm of the longest chain.

A round is two grouped minima, joined back to the edges, so a node with very many neighbours
costs one partial row per task, and adaptive execution can split its edges.  Every round is
written to the shared checkpoint folder and read back: a lost executor costs at most one round,
plans and size estimates do not pile up, and the round before it is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalworks.session import remove_scratch, scratch_path, write_keyed, write_scratch

ROUNDS_STORED = 4  # rounds of core numbers from one stored state to the next


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def star_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, label)`` for every node that an edge links to a smaller one; others are their own label.

    ``label`` is the smallest node that can be reached.  Edges may be given in either or both
    directions; loops and edges with a NULL end are ignored.
    """
    spark = edges.sparkSession
    current = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
    current = current.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") > F.col("b"))).distinct()
    before, folder = None, None
    while True:
        target = scratch_path(spark, "components")
        current.write.parquet(target)
        stored = spark.read.schema(current.schema).parquet(target)
        if folder is not None:
            remove_scratch(spark, folder)
        folder = target
        # Order-free digest of the edges: equal digests in two rounds mean that nothing moved.
        state = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stored.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before, current = state, _link_smaller(_link_larger(stored))


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, label)``, the smallest node of each component."""
    labels = star_components(edges)
    return nodes.distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``nodes(node)`` and directed ``links(src, dst)`` to ``(node, rank)``; ranks sum to 1.

    Repeated links count once and loops not at all; nodes without links pass their rank to all nodes
    alike.  That share is equal for every node, so the weights ``1 + damping * (received)`` are in
    proportion to the ranks and no total is needed until the end.  From one round to the next, the
    weights' error shrinks at least by the factor ``1 - 1/largest weight``; rounds end when this
    bounds every node's relative error by ``tolerance``.
    """
    spark = nodes.sparkSession
    once = links.filter("src <> dst").select("src", "dst").distinct()
    shares = once.join(once.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share")), "src")
    shares = write_keyed(shares, "rank-links", "src")  # a round moves the weights to the links, not the links
    nodes = write_scratch(nodes.select("node").distinct(), "rank-nodes")
    weights, folder = nodes.withColumn("weight", F.lit(1.0)), None
    while True:
        received = shares.join(weights.select(F.col("node").alias("src"), "weight"), "src")
        received = received.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("weight")).alias("received"))
        # The weight before is at least 1 and never above the new one.
        moved = weights.select("node", F.col("weight").alias("before")).join(received, "node", "left")
        moved = moved.select("node", "before", (1 + F.coalesce("received", F.lit(0.0))).alias("weight"))
        target = scratch_path(spark, "rank")
        moved.write.parquet(target)
        if folder is not None:
            remove_scratch(spark, folder)
        folder = target
        weights = spark.read.schema(moved.schema).parquet(target)
        state = weights.agg(F.max(1 - F.col("before") / F.col("weight")), F.max("weight"), F.sum("weight")).first()
        if state[0] is None or state[0] * state[1] <= tolerance / 2:
            return weights.select("node", (F.col("weight") / F.lit(state[2])).alias("rank"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)``, each in both directions, to ``(node, links, core)``.

    ``core`` is the largest k for which the node belongs to some nodes that are each linked to at
    least k others of them.  Every node starts with its number of links and takes, round by round,
    the largest k that k of its neighbours still hold, until nothing changes.  Neighbours are
    counted by what they hold before they are looked at, so a node with very many costs few rows.
    Rounds move numbers in place of the nodes' names, and only every ``ROUNDS_STORED``-th is stored.
    Edges must not repeat; a node takes part through its edges only.
    """
    spark = edges.sparkSession
    named = write_scratch(edges.filter("src <> dst").select("src", "dst"), "core-edges")
    nodes = named.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    nodes = write_scratch(nodes.withColumn("id", F.monotonically_increasing_id()), "core-nodes")  # stored, so that the ids stay
    links = named.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("a")), "src")
    links = links.join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst").select("a", "b")
    links = write_keyed(links, "core-links", "a")
    cores = nodes.select("id", F.col("links").alias("core"))
    from_top = Window.partitionBy("b").orderBy(F.col("core").desc())
    before, folder = None, None
    while True:
        target = scratch_path(spark, "cores")
        cores.write.parquet(target)
        if folder is not None:
            remove_scratch(spark, folder)
        folder = target
        stored = cores = spark.read.schema(cores.schema).parquet(target)
        total = stored.agg(F.sum("core")).first()[0]  # cores only ever fall, so an equal sum means that none did
        if total == before:
            return nodes.join(stored, "id").select("node", "links", F.col("core").cast("int").alias("core"))
        before = total
        for _ in range(ROUNDS_STORED):
            held = links.join(cores.withColumnRenamed("id", "a"), "a").groupBy("b", "core").agg(F.count(F.lit(1)).alias("n"))
            reached = held.select(F.col("b").alias("id"), F.least("core", F.sum("n").over(from_top)).alias("core"))
            cores = reached.groupBy("id").agg(F.max("core").alias("core"))

"""Iterative graph and tree operators.

Each round is a set of joins over DataFrames whose lineage is cut by storing
them in the session's checkpoint folder, so a lost executor
recomputes at most one round and plans stay shallow.  The driver only loops
over rounds and reads one count per round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.joins import write_bucketed
from lineworks.session import materialize as _cut
from lineworks.session import scratch_path, stored


LINK_SALTS = 4


def stored_links(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct edges ``_s, _d`` without self-links, stored in buckets that joins read as they are.

    Buckets follow the source and a salt from the target, so a hub's edges fill several.
    """
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where("_s != _d").distinct()
    links = links.withColumn("_salt", F.pmod(F.xxhash64("_d"), F.lit(LINK_SALTS)).cast("int"))
    return write_bucketed(links, ["_s", "_salt"], int(spark.conf.get("spark.sql.shuffle.partitions")), scratch_path(spark, "links"))


def follow(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` joined with the links that leave them; only ``nodes`` (one row each) are shuffled.

    They are never broadcast: a file of a few MB can hold millions of nodes, which the driver would have to gather.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(LINK_SALTS - 1)))
    return links.hint("merge").join(nodes.withColumnRenamed("node", "_s").withColumn("_salt", salts), ["_s", "_salt"])


def bfs(
    edges: DataFrame,
    sources: DataFrame | Sequence[int],
    src: str = "src",
    dst: str = "dst",
    max_depth: int | None = None,
) -> DataFrame:
    """``node, distance``: fewest directed hops from any node of ``sources``.

    ``sources`` is a DataFrame with one column ``node`` or a list of node ids
    (typed like ``src``).  Repeated edges and self-links do not
    matter; unreachable nodes are left out.  Each round joins the frontier
    with the edges, keeps targets not yet visited and stops when the frontier
    is empty or ``max_depth`` is reached.  The edges are stored once in
    buckets (:func:`stored_links`), so no round shuffles them.
    """
    if not isinstance(sources, DataFrame):
        node_type = edges.schema[src].dataType.simpleString()
        sources = edges.sparkSession.createDataFrame([(n,) for n in sources], f"node {node_type}")
    links = stored_links(edges, src, dst)
    found = _cut(sources.select("node", F.lit(0).alias("distance")).where("node is not null").distinct())
    rounds, depth = [found], 0
    while (max_depth is None or depth < max_depth) and not rounds[-1].isEmpty():
        reached = follow(rounds[-1].select("node"), links).select(F.col("_d").alias("node")).distinct()
        depth += 1
        rounds.append(_cut(reached.join(found, "node", "left_anti").withColumn("distance", F.lit(depth))))
        found = found.unionByName(rounds[-1])
        if depth % 8 == 0:
            found = _cut(found)
    return found.select("node", "distance")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``node, rank`` for every node of the edges; ranks add up to 1.

    A node passes ``damping`` of its rank on, in equal parts to the distinct other nodes that it links to,
    or to all nodes if there are none; the rest is shared by all.  Each round passes ranks on once, with
    partial sums before the shuffle.  Rounds end when no rank changes by more than ``tolerance``
    of what every node gets anyway, ``(1 - damping) / n``: then each rank is within the
    share ``tolerance`` of the exact solution, however small it is.
    """
    links = stored_links(edges, src, dst)
    degrees = links.groupBy(F.col("_s").alias("node")).agg(F.count("*").alias("degree"))
    nodes = edges.select(F.explode(F.array(src, dst)).alias("node"), F.lit(0).cast("long").alias("degree")).where("node is not null").distinct()
    nodes = stored(nodes.unionByName(degrees).groupBy("node").agg(F.max("degree").alias("degree")))
    n, idle = nodes.agg(F.count("*"), F.count_if(F.col("degree") == 0)).first()
    state, lost, change = nodes.select("node", "degree", F.lit(1 / max(n, 1)).alias("rank")), idle / max(n, 1), 1.0
    while n and change > tolerance * (1 - damping) / n:
        passed = follow(state.where("degree > 0").select("node", (F.col("rank") / F.col("degree")).alias("part")), links)
        parts = passed.select(F.col("_d").alias("node"), "part", F.lit(0).cast("long").alias("degree"), F.lit(0.0).alias("before"))
        own = state.select("node", F.lit(0.0).alias("part"), "degree", F.col("rank").alias("before"))
        sums = parts.unionByName(own).groupBy("node").agg(F.sum("part").alias("part"), F.max("degree").alias("degree"), F.max("before").alias("before"))
        rank = F.lit((1 - damping + damping * lost) / n) + damping * F.col("part")
        state = stored(sums.select("node", "degree", "before", rank.alias("rank")))
        change, lost = state.agg(F.max(F.abs(F.col("rank") - F.col("before"))), F.sum(F.when(F.col("degree") == 0, F.col("rank")).otherwise(0.0))).first()
    return state.select("node", "rank")


def tree_depth(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """``node, depth``: parent steps from each node to a node whose parent is NULL.

    Depth is NULL when the chain reaches a parent that is not a row or runs
    into a cycle.  Every round doubles the steps that each node looks up, with one row per
    node, so a tree of depth D takes about log2(D) rounds.  Chains that go
    on after as many rounds as the number of nodes allows are cycles.
    """
    up = nodes.select(F.col(node).alias("node"), F.col(parent).alias("up"), F.lit(0).alias("depth")).distinct()
    state = _cut(up.withColumn("depth", F.when(F.col("up").isNotNull(), 1).otherwise(0)).withColumn("whole", F.col("up").isNull()))
    for _ in range(state.count().bit_length()):
        # ``whole`` marks chains followed to a root; a chain without it and without ``up`` is broken.
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("whole").alias("_whole"))
        going = state.where("up is not null").join(above, "up", "left").select(
            "node", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.coalesce("_whole", F.lit(False)).alias("whole")
        )
        state = _cut(state.where("up is null").unionByName(going))
        if state.where("up is not null").isEmpty():
            break
    found = state.where("whole").select("node", F.col("depth").cast("int").alias("depth")).distinct()
    return nodes.select(F.col(node).alias("node")).join(found, "node", "left")


def propagate_availability(
    nodes: DataFrame, node: str = "node", parent: str = "parent", flag: str = "available"
) -> DataFrame:
    """``node, available``: true when the node or any node below it is available.

    NULL flags count as not available.  One row per input row.  Availability
    moves up by doubling: after round k a node knows of all nodes less than 2^k
    steps below it, and points to its ancestor 2^k steps up.
    """
    own = F.coalesce(F.col(flag), F.lit(False))
    state = _cut(nodes.groupBy(F.col(node).alias("node"), F.col(parent).alias("up")).agg(F.max(own).alias("available")))
    for _ in range(state.count().bit_length()):
        below = state.where("available and up is not null").select(F.col("up").alias("node"), F.lit(True).alias("_below")).distinct()
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        state = _cut(
            state.join(below, "node", "left").join(above, "up", "left")
            .select("node", F.col("_up").alias("up"), (F.col("available") | F.coalesce("_below", F.lit(False))).alias("available"))
        )
        if state.where("up is not null").isEmpty():
            break
    found = state.groupBy("node").agg(F.max("available").alias("available"))
    return nodes.select(F.col(node).alias("node")).join(found, "node")


def _with_descendants(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add up ``n`` and ``n_available`` over each node and all below it, for ``node, up, n, n_available``.

    After round k a node holds the sums of all nodes less than 2^k steps below it and points to its
    ancestor 2^k steps up.  Returns the sums and the nodes still pointing up, whose chains never end.
    """
    for _ in range(state.count().bit_length()):
        if state.where("up is not null").isEmpty():
            break
        below = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n").alias("_n"), F.sum("n_available").alias("_available"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        joined = state.join(below, "node", "left").join(above, "up", "left")
        state = stored(joined.select(
            "node", F.col("_up").alias("up"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            (F.col("n_available") + F.coalesce("_available", F.lit(0))).alias("n_available"),
        ))
    return state, state.where("up is not null")


def _cycle_names(cycle: DataFrame) -> DataFrame:
    """``node, cycle``: the smallest node on each node's cycle, for ``node, up`` rows that form cycles."""
    state = stored(cycle.select("node", "up", F.least("node", "up").alias("cycle")))
    for _ in range(state.count().bit_length()):
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("cycle").alias("_cycle"))
        state = stored(state.join(above, "up").select("node", F.col("_up").alias("up"), F.least("cycle", "_cycle").alias("cycle")))
    return state.select("node", "cycle")


def subtree_counts(nodes: DataFrame, node: str = "node", parent: str = "parent", flag: str = "available") -> DataFrame:
    """``node, n_below, n_available_below`` for every row: the nodes below it, itself excluded.

    A node has one parent; links to parents that are no rows lead nowhere, and NULL flags count as not
    available.  Nodes on a cycle are below each other.  There is one row per node in every round, and
    about log2(depth) rounds.
    """
    own = F.coalesce(F.col(flag), F.lit(False)).cast("long")
    rows = nodes.groupBy(F.col(node).alias("node")).agg(F.max(parent).alias("up"), F.max(own).alias("own"))
    known = nodes.select(F.col(node).alias("up"), F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, "up", "left").select("node", F.when(F.col("_known"), F.col("up")).alias("up"), "own")
    rows = stored(rows)
    start = rows.select("node", "up", F.lit(1).cast("long").alias("n"), F.col("own").alias("n_available"))
    sums, endless = _with_descendants(start)
    if not endless.isEmpty():
        # Chains without an end lead into cycles, and by now point at the nodes on them.
        on_cycle = endless.select(F.col("up").alias("node")).distinct()
        cycles = stored(_cycle_names(rows.join(on_cycle, "node", "left_semi")))
        cut = start.join(cycles, "node", "left").withColumn("up", F.when(F.col("cycle").isNull(), F.col("up")))
        sums, _ = _with_descendants(stored(cut.select("node", "up", "n", "n_available")))
        whole = sums.join(cycles, "node").groupBy("cycle").agg(F.sum("n").alias("_n"), F.sum("n_available").alias("_available"))
        sums = sums.join(cycles.join(whole, "cycle"), "node", "left").select(
            "node", F.coalesce("_n", "n").alias("n"), F.coalesce("_available", "n_available").alias("n_available")
        )
    counts = sums.join(rows.select("node", "own"), "node")
    counts = counts.select("node", (F.col("n") - 1).alias("n_below"), (F.col("n_available") - F.col("own")).alias("n_available_below"))
    return nodes.select(F.col(node).alias("node")).join(counts, "node", "left").select(
        "node", F.coalesce("n_below", F.lit(0)).alias("n_below"), F.coalesce("n_available_below", F.lit(0)).alias("n_available_below")
    )

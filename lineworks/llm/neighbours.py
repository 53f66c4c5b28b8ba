"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector of the table is put in a leaf.  A query
visits leaves in best-bin-first order: a priority queue holds the branches passed by, nearest centre
first.  How many leaves it takes is measured on queries whose true neighbours are known
from comparing them with the whole table.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import materialize

BRANCHES = 8
BLOCK_ROWS = 4_096


@dataclass
class Tree:
    centres: list[np.ndarray] = field(default_factory=list)  # of each inner node's children
    children: list[np.ndarray] = field(default_factory=list)  # child node, or -1 - leaf
    leaves: int = 0


def usable(vector: Column) -> Column:
    """Vectors with at least one component other than zero, none of them NULL or non-finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(axis=1))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def grow(sample: np.ndarray, leaf_rows: int, seed: int = 5, steps: int = 8) -> Tree:
    """Split the sample by k-means, again and again, until parts have ``leaf_rows`` rows at most."""
    tree, random = Tree(), np.random.default_rng(seed)

    def split(rows: np.ndarray) -> int:
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:1]
        if len(distinct) < 2:
            tree.leaves += 1
            return -tree.leaves
        centres = distinct[random.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(steps):
            near = _nearest(rows, centres)
            centres = np.stack([rows[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
        near = _nearest(rows, centres)
        centres, near = centres[np.unique(near)], np.unique(near, return_inverse=True)[1]
        if len(centres) < 2:
            tree.leaves += 1
            return -tree.leaves
        node = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append(np.zeros(len(centres), np.int64))
        tree.children[node][:] = [split(rows[near == i]) for i in range(len(centres))]
        return node

    if split(sample) < 0:
        tree.centres, tree.children = [np.zeros((1, sample.shape[1]))], [np.array([-1])]
    return tree


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector belongs to."""
    at = np.zeros(len(vectors), np.int64)
    while (inner := np.unique(at[at >= 0])).size:
        for node in inner:
            rows = np.flatnonzero(at == node)
            at[rows] = tree.children[node][_nearest(vectors[rows], tree.centres[node])]
    return -1 - at


def visits(tree: Tree, query: np.ndarray):
    """The leaves in best-bin-first order."""
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if node < 0:
            yield -1 - node
        else:
            for distance, child in zip(distances(tree.centres[node], query).tolist(), tree.children[node].tolist(), strict=True):
                heapq.heappush(queue, (distance, child))


def matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_rows(query_ids, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """``query_id, vec_id, score`` of the ``k`` nearest other rows to each query, ties to smaller ids."""
    found = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        score = distances(vectors, query)
        score[ids == query_id] = np.inf
        limit = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
        close = np.flatnonzero((score <= limit) & np.isfinite(score))
        close = close[np.lexsort((ids[close], score[close]))][:k]
        found.append((np.full(len(close), query_id), ids[close], score[close]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2]})


FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def brute_force(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """True neighbours of a bounded set of queries, by one pass over ``vec_id, embedding``."""
    ids, points = queries["vec_id"].to_numpy(), matrix(queries["embedding"])

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from nearest_rows(ids, points, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), k).to_batches()

    return ranked(rows.mapInArrow(run, FOUND), k)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, sample: int = 20_000, leaf_rows: int = 100, probes: int = 200
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows to every query row.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding``; queries are its rows that fit
    ``is_query``, candidates all rows but those with the query's id.  ``score`` is the Euclidean distance in double precision;
    nearest first, ties to smaller ids.  The tree is fitted on about ``sample`` rows, with
    ``leaf_rows`` of them in a leaf; about ``probes`` queries measure how many leaves must be
    visited for ``recall``.  Rows with a NULL id, and vectors that are NULL, zero, of unusual length, or hold NULL or
    non-finite components, take no part.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asking"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    spark = vectors.sparkSession
    if common is None or not common.asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["size"])
    place = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30))
    fitted = rows.where(place < (1 << 30) * min(1.0, sample / common.n)).select("embedding").toArrow()
    tree = grow(matrix(fitted["embedding"]) if fitted.num_rows else np.zeros((1, common["size"])), leaf_rows)

    def put(batches):
        for batch in batches:
            leaf = leaf_of(tree, matrix(batch.column("embedding"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "asks", "leaf"])

    indexed = materialize(rows.mapInArrow(put, f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, asks boolean, leaf long"))
    filled = np.zeros(tree.leaves or 1, np.int64)
    for leaf, n in indexed.groupBy("leaf").count().collect():
        filled[leaf] = n
    asking = indexed.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "embedding")
    probing = asking.where(place < (1 << 30) * min(1.0, probes / common.asking)).toArrow()
    needed = k
    if probing.num_rows:
        truth = brute_force(indexed.select("vec_id", "embedding"), probing, k).join(indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
        order = {i: {leaf: n for n, leaf in enumerate(visits(tree, q), 1)} for i, q in zip(probing["vec_id"].to_pylist(), matrix(probing["embedding"]), strict=True)}
        turns = sorted(order[q][leaf] for q, leaf in zip(truth.query_id, truth.leaf, strict=True))
        needed = turns[min(len(turns) - 1, int(np.ceil(recall * len(turns))))] if turns else 1

    def ask(batches):
        for batch in batches:
            at, leaves = [], []
            for i, query in enumerate(matrix(batch.column("embedding")) if batch.num_rows else []):
                seen = 0
                for turn, leaf in enumerate(visits(tree, query), 1):
                    at.append(i)
                    leaves.append(leaf)
                    seen += filled[leaf]
                    if turn >= needed and seen > k:
                        break
            yield pa.RecordBatch.from_arrays([c.take(pa.array(at, pa.int64())) for c in batch.columns] + [pa.array(leaves, pa.int64())], names=["vec_id", "embedding", "leaf"])

    schema = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, leaf long"
    asked = materialize(asking.mapInArrow(ask, schema))
    # Both sides of a leaf are cut in blocks, and every block of one side meets every block of the other.
    sizes = asked.groupBy("leaf").agg(F.count("*").alias("queries")).collect()
    plan = spark.createDataFrame(
        [(int(leaf), int(-(-max(filled[leaf], 1) // BLOCK_ROWS)), int(-(-queries // BLOCK_ROWS))) for leaf, queries in sizes],
        "leaf long, row_blocks int, query_blocks int",
    )
    mine = F.xxhash64("vec_id", F.lit(9))
    stored = indexed.drop("asks").join(F.broadcast(plan), "leaf").select(
        "leaf", F.pmod(mine, F.col("row_blocks")).cast("int").alias("row_block"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"), "vec_id", "embedding"
    )
    asked = asked.join(F.broadcast(plan), "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("row_block"), F.pmod(mine, F.col("query_blocks")).cast("int").alias("query_block"), "vec_id", "embedding"
    )
    block = ["leaf", "row_block", "query_block"]

    def meet(queries: pa.Table, stored: pa.Table) -> pa.Table:
        if not queries.num_rows or not stored.num_rows:
            return nearest_rows(np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), k)
        return nearest_rows(queries["vec_id"].to_numpy(), matrix(queries["embedding"]), stored["vec_id"].to_numpy(), matrix(stored["embedding"]), k)

    return ranked(asked.groupBy(*block).cogroup(stored.groupBy(*block)).applyInArrow(meet, FOUND), k)

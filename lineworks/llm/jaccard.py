"""Exact-threshold Jaccard join of documents on word shingles, by groups and their token unions.

Documents with equal shingle sets are one node.  Only nodes that share a signature of three
minimum hashes can be linked; of ``BANDS`` signatures, a pair at the threshold shares none with a probability
under 1e-9.  Similar nodes are first gathered in groups around leaders.
Nodes that still meet another group are then held against the union of that group's
shingles: only if the union covers enough of the node is the group opened and the node
compared with its members.  Every link is decided on the two texts' full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import SMALL_SLICE, text_slices, texts_of
from lineworks.llm.shingles import text_shingles
from lineworks.llm.textfeatures import mixed
from lineworks.session import stored

PERCENT = 75
BANDS, ROWS = 40, 3
GATHERINGS = 3
BLOCK_NODES, BLOCK_SHINGLES = 512, 200_000


def signatures(rows: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``BANDS`` signatures for each text that has shingles; ``starts`` is where their shingles begin."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)
    found = np.zeros((len(starts), BANDS), np.uint64)
    for i, (turn, factor) in enumerate(seeds):
        least = np.minimum.reduceat((short ^ turn) * (factor | np.uint32(1)), starts)
        found[:, i // ROWS] = mixed(found[:, i // ROWS] + least.astype(np.uint64) + np.uint64(i))
    return found


def summarize(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands`` per document; ``node`` stands for the shingle set."""
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
    ])

    def run(batches):
        for batch in text_slices(batches, limit=SMALL_SLICE):
            rows, hashes = text_shingles(texts_of(batch))
            counts = np.bincount(rows, minlength=batch.num_rows)
            filled = counts > 0
            starts = (np.cumsum(counts) - counts)[filled]
            node = np.zeros(batch.num_rows, np.uint64)
            bands = np.zeros((0, BANDS), np.uint64)
            if len(rows):
                node[filled] = mixed(np.add.reduceat(mixed(hashes), starts))
                bands = signatures(rows, hashes, starts)
            offsets = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts), pa.array(node.view(np.int64), mask=~filled),
                 pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())],
                names=schema.fieldNames(),
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, schema)


def linked(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` whose texts' shingle sets share ``percent`` of their union at least."""
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def run(batches):
        for batch in text_slices(batches, "text_a", SMALL_SLICE // 2):
            n = batch.num_rows
            rows, hashes = text_shingles(pa.concat_arrays([texts_of(batch, "text_a"), texts_of(batch, "text_b")]))
            total = np.bincount(rows % n, minlength=n)
            order = np.lexsort((hashes, rows % n))
            row, value = (rows % n)[order], hashes[order]
            same = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=n)
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * (total - same)))

    return both.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")))
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = stored(step.join(jump, "component").select("node", "old", F.least("component", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where("component < old").isEmpty():
            return labels


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, n, component``) after links ``a, b`` between their nodes.

    Only the components that the links touch are named anew, so later rounds work on few of them.
    """
    at = groups.select("node", "component")
    ends = links.join(at.select(F.col("node").alias("a"), F.col("component").alias("from")), "a")
    ends = ends.join(at.select(F.col("node").alias("b"), F.col("component").alias("to")), "b")
    names = components(ends.select(F.col("from").alias("a"), F.col("to").alias("b")))
    names = names.select(F.col("node").alias("component"), F.col("component").alias("name"))
    return groups.join(names, "component", "left").select("node", "n", F.coalesce("name", "component").alias("component"))


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their sets of five-word shingles share ``percent`` of their union at
    least (75 or more, for which the signatures are laid out); ``component_id`` is the smallest
    ``doc_id`` reachable by links, its own included.  A NULL text, or one without words,
    has no shingles and stands alone.  Rows with equal ``doc_id`` are judged each by its text.
    """
    docs = docs.select("doc_id", "text")
    summary = stored(summarize(docs))
    members = summary.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("text_of"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")
    )
    members = stored(members)
    keys = members.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    keys = stored(keys.join(shared, "key"))  # signatures of one node alone lead nowhere
    active = members.join(keys.select("node").distinct(), "node")
    wanted = active.select("node", F.col("text_of.doc_id").alias("_id"), F.col("text_of.text_hash").alias("_hash"))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]))

    groups = stored(active.select("node", "n", F.col("node").alias("component")))
    for turn in range(GATHERINGS):
        # In every third signature, nodes are compared with one leader.  Each signature picks its own, so
        # a node of a large group meets many of its members, and never all.
        place = F.xxhash64("node", "key")
        at = keys.where(F.pmod("key", F.lit(GATHERINGS)) == turn).join(groups, "node")
        leaders = at.groupBy("key").agg(F.min(F.struct(place.alias("place"), "node", "component", "n")).alias("leader"))
        pairs = at.join(leaders, "key").where("component != leader.component").where(_sizes_fit("n", "leader.n", percent))
        pairs = pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
        groups = stored(merged_groups(groups, stored(linked(pairs, texts, percent))))

    at = keys.join(groups, "node")
    mixed_keys = at.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    groups = stored(merged_groups(groups, stored(matrix_links(stored(at.join(mixed_keys, "key")), texts, percent))))

    named = members.select("node", "least_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named.select("node", "least_id", "component"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return summary.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Whether two sets of these sizes can share ``percent`` of their union."""
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def blocks_of(at: DataFrame) -> DataFrame:
    """``node, component, block``: nodes that share their commonest signature, in blocks of bounded size."""
    times = at.groupBy("key").agg(F.count("*").alias("times"))
    homes = at.join(times, "key").groupBy("node", "component", "n").agg(F.max(F.struct("times", "key"))["key"].alias("home"))
    parts = homes.groupBy("home").agg(F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("parts"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))
    return homes.join(parts, "home").select("node", "component", block.alias("block"))


def matrix_links(at: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between groups (``component``) that meet in a signature, for rows ``key, node, n, component``.

    Blocks of nodes are compared two by two, each pair in a task of its own, if they share a signature and hold
    nodes of different groups.  There, a token-group matrix has the union of the shingles of each group's members:
    a group is opened only for nodes of which its union covers ``percent``.  One link for a node and group is enough.
    """
    blocks = stored(blocks_of(at))
    in_key = at.select("key", "node").join(blocks, "node").groupBy("key", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = in_key.select("key", F.col("block").alias("block_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    cells = in_key.withColumnRenamed("block", "block_a").join(other, "key").where("block_a <= block_b and least(low, low_b) < greatest(high, high_b)")
    cells = stored(cells.select("block_a", "block_b").distinct())
    sets = stored(shingle_sets(texts.join(blocks, "node")))
    sides = sets.join(cells, F.col("block") == F.col("block_a")).withColumn("side", F.lit(0))
    sides = sides.unionByName(sets.join(cells, F.col("block") == F.col("block_b")).withColumn("side", F.lit(1)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("component", "ascending")])
        node, component, side = (table[name].to_numpy() for name in ("node", "component", "side"))
        lists = table["shingles"].combine_chunks()
        size = lists.value_lengths().to_numpy()
        ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        first = np.cumsum(size) - size
        asking = int((side == 0).sum())
        asked, starts = ids[: size[:asking].sum()], first[:asking]
        held = np.zeros(int(ids.max()) + 1, bool)

        def shared(rows: range) -> np.ndarray:
            """How many shingles of each asking node the rows hold together."""
            mine = ids[first[rows[0]] : first[rows[-1]] + size[rows[-1]]]
            held[mine] = True
            found = np.add.reduceat(held[asked], starts, dtype=np.int64)
            held[mine] = False
            return found

        links = []
        borders = np.flatnonzero(np.diff(component[asking:], prepend=component[asking] + 1)) + asking
        for start, end in zip(borders, [*borders[1:], len(node)], strict=True):
            open_for = (100 * shared(range(start, end)) >= percent * size[:asking]) & (component[:asking] != component[start])
            for member in range(start, end):
                if not open_for.any():
                    break
                both = shared(range(member, member + 1))
                near = np.flatnonzero(open_for & (100 * both >= percent * (size[:asking] + size[member] - both)))
                links += [(node[i], node[member]) for i in near]
                open_for[near] = False
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)} if len(found) else {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    return sides.groupBy("block_a", "block_b").applyInArrow(compare, "a long, b long").distinct()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node, component, block, shingles``: the distinct shingles of each text, as an array."""

    def run(batches):
        for batch in text_slices(batches, limit=SMALL_SLICE):
            rows, hashes = text_shingles(texts_of(batch))
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "component", "block")), lists], names=["node", "component", "block", "shingles"])

    return texts.select("node", "component", "block", "text").mapInArrow(run, "node long, component long, block long, shingles array<long>")

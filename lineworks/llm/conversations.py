"""A prefix trie of conversations, built by peeling off last turns.

From the deepest level up, the conversations that end at a depth are merged with the nodes
that the level below left there; each merged group is a node.  Its last turn is then
stripped, and the shorter prefixes are grouped again.  A node's counts and sums are complete when it
is found, so every level is read and written once.

A turn is known by a 32-character digest, and a prefix by the digests of its turns in a row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.session import materialize, scratch_path

DIGEST = 32
DEEP_TURNS = 20_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` per conversation of ``conv_id, turn, role, text``: its turns' digests and UTF-8 lengths.

    Turns are in the order of ``turn``, NULL first; equal numbers are ordered by digest, so reruns
    agree.  A NULL role or text is an empty one.  Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    lists = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns"))


def _ends(ended: DataFrame) -> DataFrame:
    """``path, ends_sha256``: a digest of the ascending ids of the conversations with each path.

    Ids arrive sorted and are hashed as they come, so that a path which very many
    conversations share takes no more memory than others.
    """

    def run(batches):
        path, digest = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if key == path:
                    digest.update(b",%d" % conv_id)
                else:
                    done.append((path, digest))
                    path, digest = key, hashlib.sha256(b"%d" % conv_id)
            yield _digests(done)
        yield _digests([(path, digest)])

    def _digests(done):
        done = [(path, digest.hexdigest()) for path, digest in done if digest]
        return pa.RecordBatch.from_pylist([{"path": p, "ends_sha256": d} for p, d in done], pa.schema({"path": pa.string(), "ends_sha256": pa.string()}))

    ids = ended.select(F.md5("path").alias("path"), "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    return ids.mapInArrow(run, "path string, ends_sha256 string")


NODE = "depth int, path string, bytes array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes of one depth, from conversations that end there and from their children's rows."""
    nodes = parts.groupBy("depth", "path").agg(
        F.any_value("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    own = (F.col("n_convs") - 1) * F.coalesce(F.get("bytes", F.col("depth") - 1), F.lit(0))
    return nodes.select(
        "depth", "path", "bytes", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("below") + own).alias("saved_tokens"), "ends_sha256",
    )


def _stripped(nodes: DataFrame) -> DataFrame:
    """What each node adds to its parent."""
    depth = F.col("depth") - 1
    return nodes.select(
        depth.alias("depth"), F.substring("path", F.lit(1), depth * DIGEST).alias("path"), F.slice("bytes", F.lit(1), depth).alias("bytes"),
        "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
    )


def _peeled(rows: list[dict], top: int) -> list[dict]:
    """The same peeling of few, deep conversations within a task, down to depth ``top``."""
    levels: dict[int, list[dict]] = {}
    for row in rows:
        levels.setdefault(row["depth"], []).append(row)
    nodes = []
    for depth in range(max(levels), top - 1, -1):
        found: dict[str, dict] = {}
        for row in levels.pop(depth, []):
            node = found.setdefault(row["path"], row)
            if node is not row:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
        for node in found.values():
            node["n_leaves"] = max(node["n_leaves"], 1)
            node["saved_tokens"] += (node["n_convs"] - 1) * node["bytes"][depth - 1]
            above = {**node, "depth": depth - 1, "path": node["path"][: (depth - 1) * DIGEST], "n_children": 1, "ends_sha256": None}
            levels.setdefault(depth - 1, []).append(above)
        nodes += found.values()
    return nodes


def prefix_trie(lists: DataFrame, deep_turns: int = DEEP_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations ``conv_id, turns`` (see :func:`turn_lists`).

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with the prefix, ``depth`` its
    turns and ``parent_conv_id`` that of the prefix one turn shorter (NULL for the root).  ``n_leaves``
    counts the childless nodes of the subtree, ``saved_tokens`` adds up the bytes that storing
    each of its nodes once saves, and ``ends_sha256`` digests the ids of conversations that end at the node.
    Conversations without turns end at the root; without conversations there are no nodes.

    Each depth takes one grouping of its nodes, with partial sums before the shuffle.  The deepest
    levels, which hold ``deep_turns`` turns together at most, are peeled within tasks, so that a few very
    long conversations don't each add a Spark job.
    """
    spark = lists.sparkSession
    path = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    ended = materialize(lists.select(F.size("turns").alias("depth"), path.alias("path"), F.col("turns.bytes").alias("bytes"), "conv_id"))
    zero = F.lit(0).cast("long")
    groups = ended.groupBy("depth", "path").agg(F.any_value("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    groups = groups.withColumn("digest", F.md5("path")).join(_ends(ended).withColumnRenamed("path", "digest"), "digest")
    groups = groups.select("depth", "path", "bytes", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"), "ends_sha256")
    groups = materialize(groups)

    lengths = sorted((r.depth, r.n) for r in groups.groupBy("depth").agg(F.count("*").alias("n")).collect())
    top, turns, alive = (lengths[-1][0] if lengths else -1), 0, 0
    ends_at = dict(lengths)
    while top > 0 and turns + alive + ends_at.get(top, 0) <= deep_turns:
        alive += ends_at.get(top, 0)
        turns += alive
        top -= 1

    # Nodes deeper than ``top`` first, then one level after another.
    levels = []

    def store(nodes: DataFrame) -> DataFrame:
        levels.append(scratch_path(spark, "trie-level"))
        nodes.write.parquet(levels[-1])
        return spark.read.schema(NODE).parquet(levels[-1])

    def peel(table: pa.Table) -> pa.Table:
        table = table.drop_columns("key")
        schema = pa.schema([(f.name, pa.list_(pa.int64()) if f.name == "bytes" else f.type) for f in table.schema])
        return pa.Table.from_pylist(_peeled(table.to_pylist(), top + 1), schema)

    nodes = None
    if lengths and top < lengths[-1][0]:
        deep = groups.where(F.col("depth") > top)
        nodes = store(deep.select(F.substring("path", 1, (top + 1) * DIGEST).alias("key"), "*").groupBy("key").applyInArrow(peel, NODE))
        nodes = nodes.where(F.col("depth") == top + 1)
    for depth in range(top, -1, -1):
        parts = groups.where(F.col("depth") == depth)
        nodes = store(_merged(parts if nodes is None else parts.unionByName(_stripped(nodes))))
    found = spark.read.schema(NODE).parquet(*levels) if levels else spark.createDataFrame([], NODE)
    parents = found.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.md5("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.md5(F.substring("path", F.lit(1), (F.col("depth") - 1) * DIGEST)))
    return found.withColumn("above", above).join(parents, ["depth", "above"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )

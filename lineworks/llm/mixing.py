"""Mixing sources to target weights by minimum-cost flow.

Documents may belong to several sources.  They are added up by membership pattern; a
flow then routes each pattern's words to the quotas of its sources, where every
further repetition of a pattern costs more, so nothing is repeated before all that can
serve is used once.  Within a pattern, a seeded order decides which documents
get the last repetition.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BIN_ROWS = 1_000
# Small tables go to Spark as Arrow data; from Python rows it would build them in further Python workers on the executors.
PATTERN = ("pattern", pa.list_(pa.string()))
PLAN = pa.schema([PATTERN, ("copies", pa.int64()), ("rest", pa.int64()), ("source_size", pa.int64()), ("target", pa.float64())])
ENDS = pa.schema([PATTERN, ("last_bin", pa.int64()), ("open", pa.int64())])


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: dict, weights: dict, most: float = MAX_COPIES) -> dict:
    """Share the total size by weight; what exceeds ``most`` times a source is shared anew among the others."""
    total, targets, open_sources = float(sum(sizes.values())), {}, set(sizes)
    while open_sources:
        rest, weight = total - sum(targets.values()), sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if rest * weights[s] / weight > most * sizes[s]}
        for s in over or open_sources:
            targets[s] = float(most * sizes[s]) if over else rest * weights[s] / weight
        open_sources = open_sources - over if over else set()
    return targets


def route(capacity: dict[tuple, int], quotas: dict, most: int = MAX_COPIES) -> dict[tuple, int]:
    """Words that each pattern (a tuple of sources) gives, at the least total cost of repetition.

    The ``k``-th use of a word costs ``k``, so the cheapest augmenting paths are those of the
    lowest use with room left: the flow is grown use by use, rerouting what
    flows already where that makes room.
    """
    flow: dict[tuple, dict] = {pattern: defaultdict(int) for pattern in capacity}
    left = {source: int(round(quota)) for source, quota in quotas.items()}
    sharing = defaultdict(set)
    for pattern in capacity:
        for source in pattern:
            sharing[source].add(pattern)
    given = dict.fromkeys(capacity, 0)
    for use in range(1, most + 1):
        for start in capacity:
            while (room := capacity[start] * use - given[start]) > 0:
                came = {start: None}  # patterns reached, with the pattern and source that make way
                queue, end = deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in pattern:
                        if left.get(source, 0) > 0:
                            end = (pattern, source)
                            break
                        for other in sharing[source]:
                            if other not in came and flow[other][source] > 0:
                                came[other] = (pattern, source)
                                queue.append(other)
                if end is None:
                    break
                pattern, source = end
                amount, at = min(room, left[source]), pattern
                while came[at]:
                    amount, at = min(amount, flow[at][came[at][1]]), came[at][0]
                left[source] -= amount
                flow[pattern][source] += amount
                while came[pattern]:
                    before, source = came[pattern]
                    flow[pattern][source] -= amount
                    flow[before][source] += amount
                    pattern = before
                given[start] += amount
    return given


def code_point_order(sources) -> list:
    """Source names in code point order, NULL last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def mix(docs: DataFrame, weights: Callable[[list], list], seed: int = 11, most: int = MAX_COPIES) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to ``docs``.

    ``docs`` has ``doc_id``, ``sources`` (an array; a NULL entry is a source of its own)
    and ``size``, its number of words.  ``weights`` gives the weights of a list of sources in code
    point order.  Each source gets words in proportion to its weight, at most ``most``
    times its own; a document is used 0 to ``most`` times.  ``source_size`` and ``target`` are
    sums over the document's sources.  The same rows and seed give the same mix, and
    rows with equal ``doc_id`` and ``sources`` are used alike.  An empty table gives an empty mix, documents
    without sources get no copies and NULL targets.

    Documents take the last repetition in a seeded order, cut in bins of about ``BIN_ROWS``
    rows.  Only in the bin where a pattern's quota ends are documents looked at one by
    one: each that still fits is taken, and one more if that brings the total closer.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(F.array_distinct("sources"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sized = materialize(docs.select("doc_id", pattern.alias("pattern"), "size", place.alias("place")).where("size(pattern) > 0"))
    digits = max(0, (sized.count() // BIN_ROWS).bit_length() - 1)
    sized = sized.withColumn("bin", F.shiftright("place", 63 - digits))
    by_bin = materialize(sized.groupBy("pattern", "bin").agg(F.sum("size").alias("size")))
    capacity = {tuple(r[0]): r[1] for r in by_bin.groupBy("pattern").agg(F.sum("size")).orderBy("pattern").collect()}
    own: dict = defaultdict(int)
    for sources, size in capacity.items():
        for source in sources:
            own[source] += size
    ordered = code_point_order(own)
    targets = source_targets(own, dict(zip(ordered, weights(ordered), strict=True)), most)
    given = route(capacity, targets, most)
    plan = [
        (list(p), given[p] // max(size, 1), given[p] % max(size, 1), sum(own[s] for s in p), sum(targets[s] for s in p))
        for p, size in capacity.items()
    ]
    plan = spark.createDataFrame(_table(plan, PLAN))
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("bin"))
    ends = by_bin.join(F.broadcast(plan), "pattern").withColumn("upto", upto).where("upto > rest and upto - size <= rest")
    ends = [(r.pattern, r.bin, r.rest - r.upto + r["size"]) for r in ends.collect()]
    ends = spark.createDataFrame(_table(ends, ENDS))
    edge = sized.join(F.broadcast(ends), "pattern").where("bin = last_bin")
    edge = edge.groupBy("pattern", "open", "doc_id", "place").agg(F.sum("size").alias("size"))

    def fitting(rows):
        rows = rows.sort_values(["place", "doc_id"])
        left, taken = int(rows.open.iloc[0]), []
        for size in rows["size"]:
            taken.append(size <= left)
            left -= size * taken[-1]
        # What is still open goes to one more document if that comes closer to the quota.
        over = (rows["size"] - left).abs().where(~pd.Series(taken, rows.index, dtype=bool))
        if left > 0 and over.min() < left:
            taken[rows.index.get_loc(over.idxmin())] = True
        return rows[taken][["pattern", "doc_id"]]

    schema = T.StructType([edge.schema["pattern"], edge.schema["doc_id"]])
    taken = materialize(edge.groupBy("pattern").applyInPandas(fitting, schema))
    taken = taken.select(F.col("pattern").alias("_taken"), F.col("doc_id").alias("_taken_id"))
    # The documents' own columns travel as one, so that their names can't clash with those used here.
    given = F.struct(*[c for c in docs.columns if c not in ("copies", "source_size", "target")]).alias("given")
    found = docs.select(given, F.col("doc_id").alias("_id"), pattern.alias("_pattern"), F.shiftright(place, 63 - digits).alias("_bin"))
    found = found.join(F.broadcast(plan.join(F.broadcast(ends), "pattern", "left")), F.col("_pattern") == F.col("pattern"), "left")
    found = found.join(F.broadcast(taken), (F.col("_pattern") == F.col("_taken")) & F.col("_id").eqNullSafe(F.col("_taken_id")), "left")
    once_more = (F.col("_bin") < F.col("last_bin")) | F.col("_taken").isNotNull()
    copies = F.least(F.col("copies") + F.coalesce(once_more, F.lit(False)).cast("long"), F.lit(most).cast("long"))
    return found.select("given.*", F.coalesce(copies, F.lit(0).cast("long")).alias("copies"), "source_size", "target")

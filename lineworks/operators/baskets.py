"""Basket parsing and market-basket co-occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.functions.records import basket_record

# Baskets with more distinct items than this are split into blocks before
# their pairs are generated.
DEFAULT_BLOCK = 1024


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+\\z", "")


def explode_baskets(
    df: DataFrame, line: str = "line", carry: Sequence[str] = (), trim: bool = False, drop_empty: bool = False
) -> DataFrame:
    """One row per product occurrence: ``*carry, pos, customer, product``.

    Lines that do not parse as ``customer:[...]`` give no rows.  Repeats
    within a basket stay.  ``trim`` strips white space around customer and
    products; ``drop_empty`` then drops empty products.
    """
    parsed = df.select(*carry, basket_record(line).alias("_b")).where(F.col("_b").isNotNull())
    rows = parsed.select(
        *carry, F.col("_b.customer").alias("customer"), F.posexplode("_b.products").alias("_pos0", "product")
    )
    customer, product = F.col("customer"), F.col("product")
    if trim:
        customer, product = _strip_ws(customer), _strip_ws(product)
    out = rows.select(*carry, (F.col("_pos0") + 1).cast("int").alias("pos"), customer.alias("customer"),
                      product.alias("product"))
    return out.where(F.col("product") != "") if drop_empty else out


def item_sets(df: DataFrame, group: str, item: str) -> DataFrame:
    """``g, i``: each group's distinct non-NULL items."""
    return df.select(F.col(group).alias("g"), F.col(item).alias("i")).where(F.col("i").isNotNull()).distinct()


def pairs_from_sets(sets: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``item, other, n`` from :func:`item_sets` rows (see :func:`also_bought`)."""
    large = (
        sets.groupBy("g").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > block)
        .select("g", F.ceil(F.col("_size") / block).cast("int").alias("_k"))
    )
    tagged = sets.join(large, "g", "left").withColumn("_k", F.coalesce("_k", F.lit(1)))
    tagged = tagged.withColumn("_blk", F.pmod(F.xxhash64("i"), F.col("_k")).cast("int"))
    every = F.sequence(F.lit(0), F.col("_k") - 1)
    left = tagged.select("g", F.col("_blk").alias("_bl"), F.explode(every).alias("_br"), F.col("i").alias("item"))
    right = tagged.select("g", F.explode(every).alias("_bl"), F.col("_blk").alias("_br"), F.col("i").alias("other"))
    # The join's output is quadratic in its input, which adaptive execution
    # cannot see when it merges small shuffle partitions; an explicit
    # partition count keeps the block pairs of a large group in separate tasks.
    n = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = left.repartition(n, "g", "_bl", "_br"), right.repartition(n, "g", "_bl", "_br")
    pairs = left.join(right, ["g", "_bl", "_br"]).where(F.col("item") != F.col("other"))
    return pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("n"))


def also_bought(df: DataFrame, group: str, item: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``item, other, n``: groups holding both items, for every ordered pair.

    Items are first made distinct per group.  Pairs come from a self-join on
    the group key; a group with more than ``block`` distinct items is split
    into ``k = ceil(size / block)`` hash blocks and joined block against
    block, so its ``size^2`` pairs are spread over ``k^2`` join keys instead
    of one.  The list of such large groups has at most rows/block entries;
    adaptive execution broadcasts it when its measured shuffle output is
    small.  Every pair is counted exactly; nothing is capped or sampled.
    """
    return pairs_from_sets(item_sets(df, group, item), block)


def pairs_in_rows(df: DataFrame, items: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``item, other, n``: rows whose array ``items`` holds both, for every ordered pair.

    Each unordered pair is built inside its row and counted with partial aggregation;
    the counts are mirrored last.  Rows with more than ``block`` distinct items are cut
    into blocks, and the pairs of two blocks are built in a task of their own.
    """
    sets = df.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("a")).where(F.size("a") > 1)
    small = sets.where(F.size("a") <= block).select("a", F.col("a").alias("b"))
    places = F.sequence(F.lit(1), F.size("a"), F.lit(block))
    large = sets.where(F.size("a") > block).select("a", F.explode(places).alias("i"))
    large = large.select("a", "i", F.explode(F.filter(places, lambda j: j >= F.col("i"))).alias("j"))
    large = large.select(F.slice("a", F.col("i"), block).alias("a"), F.slice("a", F.col("j"), block).alias("b"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = small.unionByName(large.repartition(tasks))
    both = both.select(F.explode("a").alias("item"), "b")
    pairs = both.select("item", F.explode(F.filter("b", lambda other: other > F.col("item"))).alias("other"))
    counts = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("n"))
    mirrored = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counts.select(F.explode(mirrored).alias("p"), "n").select("p.item", "p.other", "n")


def association_rules(df: DataFrame, items: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Support, confidence and lift for every ordered pair of items sharing a row.

    ``items`` is an array column.  With N rows holding any item and n(x) rows
    holding x: support = n / N, confidence = n / n(item) (share of the item's
    rows that also hold the other) and lift = confidence / (n(other) / N).
    """
    sets = df.select(F.array_distinct(F.array_compact(items)).alias("items")).where(F.size("items") > 0)
    per_item = sets.select(F.explode("items").alias("i")).groupBy("i").agg(F.count(F.lit(1)).alias("_n"))
    n_rows = sets.count()
    a = per_item.select(F.col("i").alias("item"), F.col("_n").alias("n_item"))
    b = per_item.select(F.col("i").alias("other"), F.col("_n").alias("n_other"))
    rules = pairs_in_rows(sets, "items", block).join(a, "item").join(b, "other")
    confidence = F.col("n") / F.col("n_item")
    return rules.select(
        "item", "other", "n",
        (F.col("n") / n_rows).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.lit(float(n_rows)) / F.col("n_other")).alias("lift"),
    )

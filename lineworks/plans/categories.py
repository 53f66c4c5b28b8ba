"""Category tree: availability propagation, depth and subtree sizes.

``category_nodes`` lists each node with its parent and its own availability.
All three queries look twice as many steps up the tree in every round, with one
row per node (a few stored join rounds), so they work for any depth and
stay correct when a chain breaks or loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineworks.operators.graph import propagate_availability, subtree_counts, tree_depth
from lineworks.sources.files import read_table


def category_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``category_nodes`` table: node, parent, available."""
    return read_table(spark, tables_dir, "category_nodes")


def category_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, available``: available when the node or anything below it is."""
    return propagate_availability(category_nodes(spark, tables_dir))


def category_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, depth``: parent steps to a root; NULL for broken or looping chains."""
    return tree_depth(category_nodes(spark, tables_dir))


def category_subtree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, n_below, n_available_below`` for every node."""
    return subtree_counts(category_nodes(spark, tables_dir))


_ANCESTORS = """
WITH RECURSIVE anc(node, a) AS (
  SELECT node, parent FROM category_nodes WHERE parent IS NOT NULL
  UNION
  SELECT anc.node, c.parent FROM anc JOIN category_nodes c ON c.node = anc.a WHERE c.parent IS NOT NULL)
"""

CATEGORY_AVAILABILITY_SQL = _ANCESTORS + """
SELECT n.node, coalesce(n.available, false) OR n.node IN (
  SELECT anc.a FROM anc JOIN category_nodes d ON d.node = anc.node WHERE d.available AND anc.a <> anc.node
) AS available
FROM category_nodes n
"""

CATEGORY_SUBTREE_COUNTS_SQL = _ANCESTORS + """
, below AS (
  SELECT anc.a AS node, count(*) AS n_below, count(*) FILTER (WHERE d.available) AS n_available_below
  FROM anc JOIN category_nodes d ON d.node = anc.node WHERE anc.a <> anc.node GROUP BY anc.a)
SELECT n.node, coalesce(b.n_below, 0) AS n_below, coalesce(b.n_available_below, 0) AS n_available_below
FROM category_nodes n LEFT JOIN below b USING (node)
"""

CATEGORY_DEPTH_SQL = """
WITH RECURSIVE walk(node, cur, d) AS (
  SELECT node, node, 0 FROM category_nodes
  UNION ALL
  SELECT w.node, c.parent, w.d + 1 FROM walk w JOIN category_nodes c ON c.node = w.cur
  WHERE c.parent IS NOT NULL AND w.d < (SELECT count(*) FROM category_nodes))
SELECT n.node, CAST(r.d AS INTEGER) AS depth FROM category_nodes n LEFT JOIN (
  SELECT w.node, w.d FROM walk w JOIN category_nodes c ON c.node = w.cur WHERE c.parent IS NULL) r
ON r.node = n.node
"""

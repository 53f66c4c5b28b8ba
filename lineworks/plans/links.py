"""Member link graph: breadth-first distances, influence and out-degrees.

``link_edges`` holds directed links ``src -> dst``; repeated links and
self-links carry no extra meaning.  A few hub members link to and from
almost everyone, which the join strategy must absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.graph import bfs, pagerank
from lineworks.operators.ranking import top_k
from lineworks.sources.files import read_table

# Member from which distances are measured.
SOURCE = 1


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``link_edges`` table: src, dst, kind, since."""
    return read_table(spark, tables_dir, "link_edges")


def distances(spark: SparkSession, tables_dir: str, source: int = SOURCE, max_depth: int | None = None) -> DataFrame:
    """BFS distances from ``source`` over the link graph, up to ``max_depth`` hops if given."""
    return bfs(link_edges(spark, tables_dir), [source], "src", "dst", max_depth=max_depth)


def link_bfs_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, distance``: fewest directed hops from member 1 to every reachable member."""
    return distances(spark, tables_dir)


def link_bfs_within_depth(spark: SparkSession, tables_dir: str, depth: int = 3) -> DataFrame:
    """Members at most ``depth`` hops from member 1, with their distance.

    The search stops after ``depth`` rounds instead of exploring the rest.
    """
    return distances(spark, tables_dir, max_depth=depth)


def bfs_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``distance, n_nodes``: members at each hop distance from member 1."""
    return distances(spark, tables_dir).groupBy("distance").agg(F.count(F.lit(1)).alias("n_nodes"))


def member_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank``: influence of every member, by PageRank over the distinct links between them."""
    return pagerank(link_edges(spark, tables_dir))


def top_out_degree_nodes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` members linking to the most distinct other members."""
    edges = link_edges(spark, tables_dir).where(F.col("src") != F.col("dst"))
    degree = edges.groupBy(F.col("src").alias("node")).agg(F.count_distinct("dst").alias("out_degree"))
    return top_k(degree, "out_degree", ["node"], k)


_BFS = """
WITH RECURSIVE r(node, d) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.dst, r.d + 1 FROM r JOIN link_edges e ON e.src = r.node
  WHERE r.d < (SELECT count(DISTINCT dst) FROM link_edges)),
dist AS (SELECT node, CAST(min(d) AS INTEGER) AS distance FROM r GROUP BY node)
"""

LINK_BFS_DISTANCE_SQL = _BFS + "SELECT node, distance FROM dist"

LINK_BFS_WITHIN_DEPTH_SQL = _BFS + "SELECT node, distance FROM dist WHERE distance <= 3"

BFS_DISTANCE_HISTOGRAM_SQL = _BFS + "SELECT distance, count(*) AS n_nodes FROM dist GROUP BY distance"

TOP_OUT_DEGREE_NODES_SQL = """
SELECT src AS node, count(DISTINCT dst) AS out_degree FROM link_edges WHERE src <> dst
GROUP BY src ORDER BY out_degree DESC, node LIMIT 10
"""

"""Connected components of a graph represented as an edge list.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) reduce each component to a star rooted at its smallest node. Even a long chain
converges in a logarithmic number of steps, and the edge count never increases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.scratch import materialize


def connected_components(
    edges_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted."""
    links = _orient_edges(edges_df, F.col(src_column), F.col(dst_column))
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links.toDF("node", "root")


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from larger to smaller node, drop self-loops, deduplicate and materialize."""
    endpoints = [
        F.greatest(src, dst).alias("child"),
        F.least(src, dst).alias("parent"),
    ]
    return materialize(edges_df.filter(src != dst).select(endpoints).distinct())


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent, if it has one."""
    min_parents_df = _get_min_parents(links).withColumnRenamed("child", "parent")
    joined_df = hot_key_join(links, Lookup(min_parents_df, ["parent"], unique=True))
    return _orient_edges(joined_df, F.col("child"), F.coalesce("lowest", "parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined_df = hot_key_join(
        links, Lookup(_get_min_parents(links), ["child"], unique=True)
    )
    return _orient_edges(joined_df, new_child, F.col("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_child") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()

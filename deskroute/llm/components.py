"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.session import ensure_checkpoint_dir


def merged(table: DataFrame) -> DataFrame:
    """Join ``table`` by sorting both sides, however small it looks.

    A broadcast would pass it through Spark's driver. One after another, tables that grow with
    the corpus would fill the driver's memory there.
    """
    return table.hint("merge")


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Add to each row (node, other) the smallest ``other`` of the node, or the node itself."""
    smallest = links.groupBy("node").agg(F.min("other").alias("root"))
    return links.join(merged(smallest), "node").withColumn("root", F.least("root", "node"))


def _state(edges: DataFrame) -> tuple:
    """A checksum of the links, equal when a round has changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` holds two columns of one orderable type, in either direction; repeated links,
    links of a node to itself and an empty table are fine, and a row with a null end is no
    link. Returns ``node`` and ``component``, one row for each linked node except the smallest
    of each component.

    The links are rewired by alternating large-star and small-star steps until every node
    hangs directly on the smallest one. Both steps are groupings and joins on a node, which
    hold no group in memory; the number of links never grows. Each round is checkpointed in
    the shared folder, so that a lost executor doesn't undo earlier rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _with_smallest_neighbour(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        rooted = _with_smallest_neighbour(large)
        small = (
            rooted.select(F.col("other").alias("node"), F.col("root").alias("other"))
            .unionByName(rooted.select("node", F.col("root").alias("other")))
            .where("node != other")
            .distinct()
        )
        edges = small.checkpoint()
        state = _state(edges)
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
        before = state

"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept


def _is_forest_of_stars(links: DataFrame) -> bool:
    """True when every node is either a root or linked to exactly one root."""
    nodes = links.select(F.col("node").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("root")).unionByName(
        links.select(F.col("root").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("root"))
    )
    roles = nodes.groupBy("n").agg((F.sum("child") + F.max("root")).alias("roles"))
    return roles.where("roles > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, root.

    ``links`` has columns ``a`` and ``b``.  Only nodes with a smaller
    neighbour somewhere in their component are returned; every other node is
    its own root.  Each pass reconnects all larger neighbours of a node, then
    all smaller ones, to its smallest neighbour, so a component turns into one
    star in a few passes whatever its shape.  Hubs are aggregated, never
    gathered into lists.
    """
    links = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node <> root")
        .distinct()
    )
    links = kept(links, "links")
    while not _is_forest_of_stars(links):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("lowest"))
        above = (
            both.where("root > node")
            .join(lowest, "node")
            .select(F.col("root").alias("node"), F.least("node", "lowest").alias("root"))
            .distinct()
        )
        lowest = above.groupBy("node").agg(F.min("root").alias("lowest"))
        links = kept(
            above.join(lowest, "node")
            .select(
                F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(F.col("root")).alias("node"),
                F.col("lowest").alias("root"),
            )
            .distinct(),
            "links",
        )
    return links

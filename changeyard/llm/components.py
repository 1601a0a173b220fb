"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every node is linked to the
smallest node among its neighbours until each component is a star around its
smallest node.  Neighbour lists are never gathered; a step is one grouped
minimum, combined before the shuffle, and one join on the node, which
adaptive execution splits when a node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.lineage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``) but the roots themselves.

    ``root`` is the smallest node of the component.  Repeated edges and loops
    do not matter; nodes without another neighbour do not appear; an empty
    edge table gives an empty result.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    mark = _mark(links)
    while mark[0]:
        links = stored(_small_star(_large_star(links)))
        last, mark = mark, _mark(links)
        if mark == last:
            break
    return links


def _mark(links: DataFrame) -> tuple[int, int | None]:
    """Count and order-free checksum, to see whether a step changed anything."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where("root > node").join(low, "node")
    return larger.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("node").agg(F.min("root").alias("low"))
    others = links.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return others.unionByName(low.select("node", F.col("low").alias("root"))).distinct()

"""Connected components of a link table, without gathering links or groups in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.text import written


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of each node at its smallest neighbour.

    ``links`` has a > b.  The large star moves a node's larger neighbours,
    the small star its smaller ones; each keeps every component connected.
    The smallest neighbour comes from a pre-aggregated minimum and a join, so
    Spark can split the rows of a node that most of the table links to.
    """
    if smaller_only:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
        lowest = sides.groupBy("node").agg(F.min("near").alias("low"))
        moved = sides.join(lowest, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        lowest = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        moved = (sides.where("near > node").join(lowest, "node")
                 .select(F.col("near").alias("a"), F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that has a link.

    ``links`` holds pairs of longs ``a`` and ``b`` in any order, repeats and
    self-links included; a pair with a null is ignored.  Alternates large and
    small stars until no link changes, which takes a number of rounds that
    grows with the logarithm of the longest chain.  An empty table gives an
    empty result.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a is not null and b is not null and a > b").distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == mark or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = tuple(state)
        links = written(_stars(_stars(links, smaller_only=False), smaller_only=True), "links")

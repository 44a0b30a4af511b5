"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.session import write_and_read


def components(edges: DataFrame) -> DataFrame:
    """The component of each node: ``node, class``, the class being its least node.

    ``edges`` has two columns of node ids. Alternating star steps link all larger
    neighbours of a node, then all smaller ones, to the least neighbour, until the
    edges are stars around the least nodes. Each step writes its edges, so a lost
    executor costs one step at most.
    """
    edges = write_and_read(edges.toDF("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        ways = edges.union(edges.select("b", "a")).distinct()
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = ways.join(least, "a").where("b > a").select("b", "m").toDF("a", "b").distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a")
        edges = write_and_read(
            small.select("b", "m")
            .union(small.select("a", "m"))
            .toDF("a", "b")
            .where("a <> b")
            .distinct(),
            "edges",
        )
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**32)).first()
        if state == last:
            return edges.toDF("node", "class")

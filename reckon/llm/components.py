"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.session import Workspace


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to the smallest it knows."""
    both = links.select("node", "root").union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    larger = (
        both.filter("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    ).distinct()
    lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
    rest = larger.join(lowest, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return rest.union(lowest.select("node", F.col("least").alias("root"))).distinct()


def connected(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is the root.

    ``links`` has columns node and root, in any direction.  Links are replaced
    by links to smaller nodes until nothing changes, a number of steps that
    grows with the logarithm of the graph's size.  Every step is a written
    table; common nodes are combined before the shuffle and split in joins.
    """
    sign = (F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    current = work.write(
        links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).filter("node != root").distinct(),
        f"{name}_0",
    )
    before, step = None, 0
    while (now := current.agg(*sign).first()) != before:
        before, step = now, step + 1
        current = work.write(_toward_smallest(current), f"{name}_{step}")
    return current

"""Numbering the rows of a table in order, without bringing them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.session import Workspace


def ranked(rows: DataFrame, work: Workspace, *order: Column) -> DataFrame:
    """``rows`` with ``place``: 1, 2, 3 ... in the given order, whatever the number of rows.

    Tasks sort ranges of rows and number them in the written table; only the
    size of each range is collected.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = work.write(placed, "ranges")
    part = F.shiftright("place", 33)
    before, sizes = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        sizes.append((row["part"], before))
        before += row["count"]
    starts = rows.sparkSession.createDataFrame(sizes, "part long, before long")
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    found = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return found.withColumn("place", F.col("before") + within + 1).select(*rows.columns, "place")

"""What was known about a key at a point in time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_MICROS = 3_600_000_000


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


#: Aggregates that can be taken per period and then combined.
AGGREGATES = {"sum": (F.sum, _sum), "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(
    rows: DataFrame, key: Sequence[str], at: str, aggregates: Mapping[str, tuple[str, str]], backwards: bool = False
) -> DataFrame:
    """``rows`` with aggregates over all rows of the same key up to and including the row's own instant.

    ``at`` names a column of epoch microseconds and ``aggregates`` maps each new column to a function of
    :data:`AGGREGATES` and its input column; ``backwards`` aggregates from the row's instant on instead.  Rows are
    searched hour by hour and a summary with one row per key and hour brings in the hours before, so that a key
    with very many rows is spread over many tasks.
    """
    sign = -1 if backwards else 1
    placed = rows.withColumn("_period", F.floor(F.col(at) / F.lit(PERIOD_MICROS)) * sign)
    within = Window.partitionBy(*key, "_period").orderBy(F.col(at) * sign).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)

    totals = placed.groupBy(*key, "_period").agg(*[AGGREGATES[how][0](column).alias(name) for name, (how, column) in aggregates.items()])
    earlier = totals.select(*key, "_period", *[AGGREGATES[how][0](name).over(before).alias(f"_{name}") for name, (how, _) in aggregates.items()])
    recent = placed.select("*", *[AGGREGATES[how][0](column).over(within).alias(name) for name, (how, column) in aggregates.items()])
    combined = [AGGREGATES[how][1](F.col(name), F.col(f"_{name}")).alias(name) for name, (how, _) in aggregates.items()]
    return recent.join(earlier, [*key, "_period"], "left").select(*rows.columns, *combined)

"""Joins to small dimension tables, such as the web-property list or the failure-mode register."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_dimension(dim: DataFrame, key: str) -> DataFrame:
    """``dim`` with one row per ``key`` (first wins).  Spark broadcasts it if its measured size is small enough."""
    return dim.dropDuplicates([key])

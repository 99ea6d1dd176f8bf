"""Small tables that every micro-batch of a stream replaces.

A batch writes the whole table as a version of its own.  Versions take turns in
a fixed number of folders, so a stream that runs for years leaves as many files
as one that ran for a day.  A reader of the newest version has until ``KEPT - 1``
more batches have ended before its files are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT = 16


def _folder(table: str, batch_id: int) -> str:
    return f"{table}/turn={batch_id % KEPT}"


def start_versions(spark: SparkSession, table: str, schema: str) -> None:
    """An empty table from before the first batch, unless the stream has run already."""
    spark.createDataFrame([], f"{schema}, batch_id long").write.mode("ignore").parquet(_folder(table, -1))


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite").parquet(_folder(table, batch_id))


def read_version(spark: SparkSession, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The version that a batch has written, by default the newest.

    Rows are only ever added to or changed in these tables, so a version
    without rows is the same as none.
    """
    columns = f"{schema}, batch_id long"
    if batch_id is None:
        # The oldest version may be replaced while this looks for the newest.
        versions = spark.read.schema(columns).option("ignoreMissingFiles", "true").parquet(table)
        batch_id = versions.agg(F.max("batch_id")).first()[0]
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(columns).parquet(_folder(table, batch_id)).where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")

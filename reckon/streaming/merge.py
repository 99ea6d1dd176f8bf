"""Purchases of the live feed, replaced by those of the final daily export.

The live feed brings a purchase within seconds; the daily shard that settles it
comes hours or days later.  Both streams flow into one purchase table, in which
a purchase stands once: provisional until its daily row is there.

The table is kept by the UTC day of the purchase, which both of its rows have in
common.  A micro-batch rewrites only the days that it brings purchases for, each
as a new version beside the old one, and then replaces the list of current
versions.  Readers go by that list, so they see every batch whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reckon.functions.timeparse import epoch_day
from reckon.operators.staging import stage_purchases
from reckon.streaming.versions import read_version, start_versions, write_version

PURCHASE = {
    "transaction_id": "string",
    "event_timestamp_utc": "timestamp",
    "event_date": "string",
    "ga4_revenue": "long",
    "revenue": "double",
    "session_source": "string",
    "session_medium": "string",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "provisional": "boolean",
}
_ROWS = ", ".join(f"{name} {kind}" for name, kind in PURCHASE.items()) + ", version long, day string, turn long"
_DAYS = "day string, version long"
#: Versions of a day that exist side by side; a reader may take as long as it takes to write that many.
KEPT = 4


def purchase_rows(events: DataFrame, provisional: bool) -> DataFrame:
    """Staged purchases with trimmed ids and revenue from either number slot of ``value``."""
    staged = stage_purchases(events, extra_params={"_double": ("value", "double_value")})
    return staged.withColumns(
        {
            "transaction_id": F.trim("transaction_id"),
            "revenue": F.coalesce(F.col("ga4_revenue").cast("double"), F.col("_double")),
            "provisional": F.lit(provisional),
        }
    ).select(*PURCHASE)


def one_per_purchase(rows: DataFrame) -> DataFrame:
    """One row for each id and time: a final one if there is any, else the one with the smallest values."""
    least = F.min(F.struct("provisional", *[name for name in PURCHASE if name != "provisional"])).alias("row")
    return rows.groupBy("transaction_id", "event_timestamp_utc").agg(least).select("row.*").select(*PURCHASE)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.coalesce(F.date_format(epoch_day("event_timestamp_utc"), "yyyyMMdd"), F.lit("unknown")))


def _stored(spark: SparkSession, table: str, days: DataFrame) -> DataFrame:
    """The purchases of the given versions of days."""
    rows = spark.read.schema(_ROWS).option("ignoreMissingFiles", "true").parquet(f"{table}/rows")
    wanted = days.withColumn("turn", F.col("version") % KEPT)
    return rows.join(F.broadcast(wanted), ["day", "turn", "version"], "left_semi").select(*PURCHASE)


def merge_sink(live: DataFrame, daily: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the purchases of the streams ``live`` and ``daily``, both raw events, in ``table``.

    A live row that comes after the daily one changes nothing, and the order
    of arrival never matters.  A batch that is replayed after a failure starts
    from the versions that its first attempt started from.
    """
    spark = live.sparkSession
    start_versions(spark, f"{table}/days", _DAYS)
    spark.createDataFrame([], _ROWS).write.mode("ignore").partitionBy("day", "turn").parquet(f"{table}/rows")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = _with_day(one_per_purchase(batch)).persist()
        before = read_version(session, f"{table}/days", _DAYS, batch_id - 1)
        touched = new.select("day").distinct().join(before, "day", "left")
        old = _stored(session, table, touched.where(F.col("version").isNotNull()))
        merged = _with_day(one_per_purchase(old.unionByName(new.drop("day"))))
        versions = touched.select("day", (F.coalesce("version", F.lit(-1)) + 1).alias("version"))
        placed = merged.join(F.broadcast(versions), "day").withColumn("turn", F.col("version") % KEPT)
        (
            placed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "turn").parquet(f"{table}/rows")
        )
        write_version(before.join(versions, "day", "left_anti").unionByName(versions), f"{table}/days", batch_id)
        new.unpersist()

    rows = purchase_rows(live, True).unionByName(purchase_rows(daily, False))
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The purchases as of the last finished batch."""
    return _stored(spark, table, read_version(spark, f"{table}/days", _DAYS))

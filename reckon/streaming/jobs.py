"""Streaming jobs over landing folders of Parquet files.

Each job reads files as they land (``readStream`` with a declared schema),
applies the same operators as the batch path, and writes to a file sink with
a checkpoint, so a stopped job resumes where it left off without losing or
repeating rows.  Event-time state is bounded by watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reckon import schemas
from reckon.functions.timeparse import epoch_day, iso_utc_seconds
from reckon.functions.numeric import percent
from reckon.operators.detect import dedupe_deliveries
from reckon.operators.reconcile import (
    EVENT_SIDE,
    FM01,
    FM03,
    FM05,
    ORDER_SIDE,
    VERIFIED,
    classify_integrity,
    tag_join_bucket,
)
from reckon.operators.routing import ROUTED_COLUMNS, route_by_consent
from reckon.operators.staging import stage_purchases
from reckon.streaming.versions import read_version, start_versions, write_version


def read_stream(spark: SparkSession, path: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` (optionally only those matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _sink(df: DataFrame, sink: str, checkpoint: str, partition_by=(), available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def purchase_stream(events: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Stage purchase events row by row into a checkpointed Parquet sink."""
    return _sink(stage_purchases(events), sink, checkpoint, **trigger)


# -- delivery dedup ---------------------------------------------------------------------------

#: Copies of a hit arrive at most this far apart; ids received earlier or later are not looked up.
COPY_SPREAD = "7 days"


WRITTEN_IDS = "event_id string, received_at timestamp, day date, batch_id long"


def _written_ids(batch: DataFrame, batch_id: int, ids_path: str, spread: str) -> DataFrame:
    """Ids of earlier batches that hits of this batch may repeat; only the days within ``spread`` of it are opened."""
    written = batch.sparkSession.read.schema(WRITTEN_IDS).parquet(ids_path).where(F.col("batch_id") < F.lit(batch_id))
    received = F.col("received_at")
    arrived = batch.agg(F.min(received).alias("first"), F.max(received).alias("last"), F.count_if(received.isNull()).alias("unknown")).first()
    if arrived["unknown"] or arrived["first"] is None:
        return written
    reach = F.expr(f"INTERVAL {spread}")
    first, last = F.lit(arrived["first"]) - reach, F.lit(arrived["last"]) + reach
    days = F.col("day").between(epoch_day(first), epoch_day(last)) & received.between(first, last)
    return written.where(days | F.col("day").isNull())


def _unseen(batch: DataFrame, batch_id: int, ids_path: str, spread: str) -> DataFrame:
    """The first copy of every id in the batch that no earlier batch has written; NULL ids all pass."""
    first = dedupe_deliveries(batch)
    seen = _written_ids(batch, batch_id, ids_path, spread).select(F.col("event_id").alias("_seen"))
    return first.join(seen, first["event_id"] == seen["_seen"], "left_anti")


def _first_copies_sink(deliveries: DataFrame, shape, folders: tuple[str, ...], sink: str, checkpoint: str, spread: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write the shaped first copies of each micro-batch below ``sink``, and their ids beside the checkpoint.

    Rows and ids lie in folders of their batch, which a replayed batch
    replaces.  A batch reads only ids of earlier batches, so a replay decides
    as the first attempt did.  Ids lie by day of arrival, so that a batch does
    not open the whole history.
    """
    ids_path = f"{checkpoint.rstrip('/')}-ids"
    spark = deliveries.sparkSession
    spark.createDataFrame([], WRITTEN_IDS).write.mode("ignore").partitionBy("day", "batch_id").parquet(ids_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _unseen(batch, batch_id, ids_path, spread)
        rows = shape(new).withColumn("batch_id", F.lit(batch_id))
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders, "batch_id").parquet(sink)
        )
        ids = new.where(F.col("event_id").isNotNull()).select(
            "event_id", "received_at", epoch_day("received_at").alias("day"), F.lit(batch_id).cast("long").alias("batch_id")
        )
        (
            ids.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id").parquet(ids_path)
        )
        batch.unpersist()

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=available_now).start()


def dedupe_sink(deliveries: DataFrame, sink: str, checkpoint: str, spread: str = COPY_SPREAD, **trigger) -> StreamingQuery:
    """Keep the first copy of each ``event_id`` on a live feed, in whatever order files land; NULL ids all pass.

    Within a micro-batch the earliest ``received_at`` wins, then the
    ``server`` copy; later copies of an id already written are dropped.  A late
    hit whose id is not found passes: nothing is dropped for being late.
    """
    return _first_copies_sink(deliveries, lambda hits: hits, (), sink, checkpoint, spread, **trigger)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    """The hits that ``dedupe_sink`` has written."""
    return spark.read.schema(schemas.DELIVERIES).parquet(sink).select(*schemas.DELIVERIES.fieldNames())


def route_stream(deliveries: DataFrame, sink: str, checkpoint: str, spread: str = COPY_SPREAD, **trigger) -> StreamingQuery:
    """Deduplicate live hits and route them by consent, one sink folder per destination."""
    shape = lambda hits: route_by_consent(hits).select(*ROUTED_COLUMNS)
    return _first_copies_sink(deliveries, shape, ("destination",), sink, checkpoint, spread, **trigger)


# -- live reconciliation ---------------------------------------------------------------------

def live_orders(orders: DataFrame) -> DataFrame:
    """Orders with a parsed creation time; rows whose time does not parse carry no event time."""
    return orders.withColumn("created_at_utc", iso_utc_seconds("created_at")).where(F.col("created_at_utc").isNotNull())


def reconcile_stream(purchases: DataFrame, orders: DataFrame, seconds: int = 300, delay: str = "10 minutes") -> DataFrame:
    """Watermarked full outer join of live purchases and orders within ±``seconds``, labelled.

    Matched pairs are emitted as soon as both sides have arrived; unmatched
    rows once the watermark has passed them.  The band is two strict
    inequalities on the event times, which Spark uses to evict join state.
    """
    e = purchases.select(*[F.col(a).alias(b) for a, b in EVENT_SIDE]).withWatermark("event_timestamp_utc", delay)
    o = orders.select(*[F.col(a).alias(b) for a, b in ORDER_SIDE]).withWatermark("shopify_created_at_utc", delay)
    lim = F.expr(f"INTERVAL {seconds + 1} SECONDS")
    cond = (
        (e["ga4_transaction_id"] == o["shopify_order_id"])
        & (o["shopify_created_at_utc"] > e["event_timestamp_utc"] - lim)
        & (o["shopify_created_at_utc"] < e["event_timestamp_utc"] + lim)
    )
    joined = e.join(o, cond, "full_outer")
    return classify_integrity(tag_join_bucket(joined))


STATUS_COUNTS = ("rows", "verified", "fm01", "fm03", "fm05")
DAILY_COUNTS = "day date, " + ", ".join(f"{c} long" for c in STATUS_COUNTS)


def leak_rate_sink(classified: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintain per-day status counts from a live reconciliation feed.

    Each micro-batch adds its counts to the totals of the batch before and
    writes them as a version of its own, one small file with a row per day.
    Neither its cost nor the number of files grows with the number of batches,
    a replayed batch writes the same version again, and readers see a version
    whole or not at all.
    """
    start_versions(classified.sparkSession, table, DAILY_COUNTS)

    def update(batch: DataFrame, batch_id: int) -> None:
        s = F.col("integrity_status")
        t = F.coalesce(F.col("ga4_event_timestamp_utc"), F.col("shopify_timestamp"))
        counts = (
            batch.where(t.isNotNull())
            .groupBy(epoch_day(t).alias("day"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(s == F.lit(VERIFIED)).alias("verified"),
                F.count_if(s == F.lit(FM01)).alias("fm01"),
                F.count_if(s == F.lit(FM03)).alias("fm03"),
                F.count_if(s == F.lit(FM05)).alias("fm05"),
            )
        )
        before = read_version(batch.sparkSession, table, DAILY_COUNTS, batch_id - 1)
        totals = before.unionByName(counts).groupBy("day").agg(*[F.sum(c).alias(c) for c in STATUS_COUNTS])
        write_version(totals, table, batch_id)

    writer = classified.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if trigger.get("processing_time"):
        writer = writer.trigger(processingTime=trigger["processing_time"])
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_leak_rate(spark: SparkSession, table: str) -> DataFrame:
    """Status counts and shares per day, as of the last micro-batch that ``leak_rate_sink`` finished."""
    return read_version(spark, table, DAILY_COUNTS).select(
        "day", *STATUS_COUNTS, *[percent(F.col(c), F.col("rows")).alias(f"{c}_pct") for c in STATUS_COUNTS[2:]]
    )


def reconcile_sink(classified: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    return _sink(classified, sink, checkpoint, **trigger)


STREAM_SCHEMAS = {"tracker_events": schemas.TRACKER_EVENTS, "shop_orders": schemas.SHOP_ORDERS, "deliveries": schemas.DELIVERIES}

"""Failure-mode detectors and deduplication.

Detectors are the branches of the reconciliation as stand-alone queries.
Deduplication keeps one row per id with ``min`` over an ordered struct: an
aggregate that Spark combines map-side before the shuffle, so an id repeated
across a third of the table still costs one row per task, unlike a window
``row_number`` that sorts every copy of the hot id in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.reconcile import REVERSED_STATUSES
from reckon.operators.staging import STAGED_COLUMNS

SUPPRESSED_COLUMNS = ("order_id", "total_price", "financial_status", "created_at", "source_name")


def _distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("_id")).where(F.col("_id").isNotNull()).distinct()


def find_suppressed_orders(purchases: DataFrame, orders: DataFrame, columns: Sequence[str] = SUPPRESSED_COLUMNS) -> DataFrame:
    """FM-01: orders with a non-NULL id that no staged purchase carries (any status)."""
    ids = _distinct_ids(purchases, "transaction_id")
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(ids, F.col("order_id") == ids["_id"], "left_anti")
        .select(*columns)
    )


def find_phantom_purchases(purchases: DataFrame, orders: DataFrame, reversed_statuses=REVERSED_STATUSES) -> DataFrame:
    """FM-03: purchase/order pairs whose order was voided, refunded or cancelled (k × m rows)."""
    rev = orders.where(F.col("financial_status").isin(*reversed_statuses)).select(
        F.col("order_id"), F.col("total_price"), F.col("financial_status")
    )
    p = purchases.alias("p")
    return p.join(rev.alias("o"), F.col("p.transaction_id") == F.col("o.order_id"), "inner").select(
        "p.transaction_id",
        "p.event_timestamp_utc",
        "p.ga4_revenue",
        "p.utm_source",
        "p.utm_medium",
        "p.utm_campaign",
        "o.total_price",
        "o.financial_status",
    )


def find_orphan_purchases(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged purchases whose id equals no non-NULL order id (the report's FM-05 label)."""
    ids = _distinct_ids(orders, "order_id")
    return purchases.join(ids, purchases["transaction_id"] == ids["_id"], "left_anti")


def find_duplicate_fires(purchases: DataFrame) -> DataFrame:
    """The register's FM-05: ids staged more than once, with fire count and first/last fire."""
    return (
        purchases.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("fire_count"),
            F.min("event_timestamp_utc").alias("first_fire"),
            F.max("event_timestamp_utc").alias("last_fire"),
        )
        .where(F.col("fire_count") > 1)
    )


def find_cross_domain_dropoff(purchases_with_referrer: DataFrame, domains: Sequence[str] = ("google.com",)) -> DataFrame:
    """FM-02: a ``(direct)`` session whose referrer contains a paid-channel domain.

    The input is staged purchases carrying ``page_referrer``.  The match is a
    plain case-sensitive substring, so ``notgoogle.com`` matches too.
    """
    ref = F.col("page_referrer")
    matched = F.lit(None).cast("string")
    for d in reversed(list(domains)):
        matched = F.when(ref.contains(F.lit(d)), F.lit(d)).otherwise(matched)
    return (
        purchases_with_referrer.withColumn("matched_domain", matched)
        .where((F.col("session_source") == F.lit("(direct)")) & F.col("matched_domain").isNotNull())
    )


def find_stripped_utm(purchases: DataFrame) -> DataFrame:
    """FM-04: ``utm_source`` is NULL or exactly ``(not set)``."""
    src = F.col("utm_source")
    return purchases.where(src.isNull() | (src == F.lit("(not set)")))


def _earliest_first(ts: str, rest: Sequence[str]):
    # Earliest time first with NULL times last, then remaining columns ascending with NULL first.
    return F.struct(F.col(ts).isNull().alias("_ts_null"), F.col(ts).alias("_ts"), *[F.col(c) for c in rest])


def dedupe_purchases(purchases: DataFrame, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    """One staged purchase per transaction id: the earliest fire (NULL time last);
    ties go to the smallest remaining column values in column order, NULL first."""
    rest = [c for c in columns if c not in ("transaction_id", "event_timestamp_utc")]
    kept = purchases.groupBy("transaction_id").agg(F.min(_earliest_first("event_timestamp_utc", rest)).alias("_k"))
    return kept.select(
        *[
            F.col("transaction_id") if c == "transaction_id"
            else F.col("_k._ts").alias(c) if c == "event_timestamp_utc"
            else F.col(f"_k.{c}").alias(c)
            for c in columns
        ]
    )


def dedupe_deliveries(deliveries: DataFrame, server: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL ``event_id``: earliest ``received_at``, then the ``server``
    copy, then the smallest remaining values.  NULL-id rows pass through unchanged.

    Browser and server copies may come as one table or as two (``server``).
    """
    if server is not None:
        deliveries = deliveries.unionByName(server)
    cols = deliveries.columns
    rest = [c for c in cols if c not in ("event_id", "received_at", "transport")]
    order = F.struct(
        F.col("received_at").isNull().alias("_t_null"),
        F.col("received_at").alias("_t"),
        (F.coalesce(F.col("transport"), F.lit("")) != F.lit("server")).alias("_not_server"),
        F.col("transport").alias("_transport"),
        *[F.col(c) for c in rest],
    )
    keyed = deliveries.where(F.col("event_id").isNotNull())
    kept = keyed.groupBy("event_id").agg(F.min(order).alias("_k"))
    rebuilt = kept.select(
        *[
            F.col("event_id") if c == "event_id"
            else F.col("_k._t").alias(c) if c == "received_at"
            else F.col("_k._transport").alias(c) if c == "transport"
            else F.col(f"_k.{c}").alias(c)
            for c in cols
        ]
    )
    return rebuilt.unionByName(deliveries.where(F.col("event_id").isNull()))

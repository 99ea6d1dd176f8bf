"""Ledger maintenance: later status changes, point-in-time reconstruction, ingest validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.numeric import percent
from reckon.functions.timeparse import iso_utc_seconds
from reckon.operators.reconcile import is_reversed

#: Financial statuses a raw order may carry, compared exactly.
KNOWN_STATUSES = (
    "paid",
    "pending",
    "authorized",
    "partially_paid",
    "partially_refunded",
    "refunded",
    "voided",
    "cancelled",
)


def latest_updates(updates: DataFrame, as_of=None) -> DataFrame:
    """The winning change per order: latest ``updated_at``, ties to the larger ``update_id``.

    Changes with a NULL status are ignored; with ``as_of`` only changes made
    at or before that instant count.  ``max_by`` is a partial aggregate, so an
    order changed many times is reduced map-side.
    """
    u = updates.where(F.col("financial_status").isNotNull())
    if as_of is not None:
        u = u.where(F.col("updated_at") <= (F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)))
    win = F.max_by(
        F.struct("financial_status", "total_price", "updated_at"),
        F.struct("updated_at", "update_id"),
    )
    return u.groupBy("order_id").agg(win.alias("_w")).select(
        F.col("order_id").alias("_uid"),
        F.col("_w.financial_status").alias("_status"),
        F.col("_w.total_price").alias("_price"),
        F.col("_w.updated_at").alias("last_updated_at"),
    )


def apply_updates(orders: DataFrame, updates: DataFrame, as_of=None, keep_original: bool = False) -> DataFrame:
    """Orders with the winning change applied: its status, and its price when non-NULL.

    One output row per ledger row (repeats stay); unknown orders are never
    inserted; applying the same changes again gives the same table.
    ``keep_original`` adds ``original_status`` (the status as exported).
    """
    win = latest_updates(updates, as_of)
    # Orders with a NULL id take no update; they bypass the join instead of
    # all hashing into one shuffle partition.
    keyed = orders.where(F.col("order_id").isNotNull())
    unkeyed = orders.where(F.col("order_id").isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in win.schema.fields]
    )
    joined = keyed.join(win, keyed["order_id"] == win["_uid"], "left").unionByName(unkeyed)
    hit = F.col("_uid").isNotNull()
    out = [
        F.col("order_id"),
        F.col("order_name"),
        F.col("property_id"),
        F.when(hit & F.col("_price").isNotNull(), F.col("_price")).otherwise(F.col("total_price")).alias("total_price"),
        F.col("currency"),
        F.when(hit, F.col("_status")).otherwise(F.col("financial_status")).alias("financial_status"),
        F.col("created_at"),
        F.col("source_name"),
        F.col("landing_site"),
        F.col("last_updated_at"),
    ]
    if keep_original:
        out.append(F.col("financial_status").alias("original_status"))
    return joined.select(*out)


def validate_orders(orders: DataFrame, known_statuses=KNOWN_STATUSES) -> DataFrame:
    """Check raw ledger rows; ``reason`` names the first rule a row breaks."""
    parsed = iso_utc_seconds("created_at")
    reason = (
        F.when(F.col("order_id").isNull() | F.col("order_id").rlike(r"^\s*$"), "missing_id")
        .when(parsed.isNull(), "bad_time")
        .when(F.col("total_price").isNull(), "missing_price")
        .when(F.col("total_price") < 0, "negative_price")
        .when(~F.coalesce(F.col("financial_status").isin(*known_statuses), F.lit(False)), "unknown_status")
    )
    return orders.select(
        "order_id",
        parsed.alias("created_at_utc"),
        "total_price",
        "financial_status",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def update_conflicts(updates: DataFrame) -> DataFrame:
    """Orders changed more than once at the same instant with different statuses.

    The upsert settles such ties by the larger ``update_id``; this lists them
    so the source of the conflicting changes can be fixed.  One row per
    (order, instant) with at least two distinct non-NULL statuses.
    """
    u = updates.where(F.col("financial_status").isNotNull())
    return (
        u.groupBy("order_id", "updated_at")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.array_sort(F.collect_set("financial_status")).alias("statuses"),
            F.max_by("financial_status", "update_id").alias("applied_status"),
            F.max("update_id").alias("applied_update_id"),
        )
        .where(F.size("statuses") > 1)
    )


DAY_MICROS = 86_400_000_000


def reversal_maturity(orders: DataFrame, updates: DataFrame, max_days: int = 30) -> DataFrame:
    """Per store and age of 1 to ``max_days`` days, the share of orders reversed by that age.

    An order starts at its earliest valid creation time; orders without one, or exported as reversed already, are
    left out.  At each age only orders count that are at least as old at the last update.  Orders are first counted
    by the ages at which they stop being observed and are reversed, so only those few counts are spread over all ages.
    """
    started = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("property_id", "order_id")
        .agg(F.unix_micros(F.min(iso_utc_seconds("created_at"))).alias("start"), F.bool_or(is_reversed()).alias("exported_reversed"))
        .where(F.col("start").isNotNull() & ~F.col("exported_reversed"))
    )
    reversals = (
        updates.where(is_reversed())
        .groupBy(F.col("order_id").alias("reversed_id"))
        .agg(F.unix_micros(F.min("updated_at")).alias("reversed_at"))
    )
    end = updates.agg(F.unix_micros(F.max("updated_at"))).scalar()
    observed_for = F.floor((end - F.col("start")) / F.lit(DAY_MICROS))
    reversed_after = F.ceil((F.col("reversed_at") - F.col("start")) / F.lit(DAY_MICROS))
    counted = (
        started.join(reversals, F.col("order_id") == F.col("reversed_id"), "left")
        .select(
            "property_id",
            F.when(observed_for > max_days, max_days).otherwise(observed_for).alias("last_age"),
            F.when(reversed_after < 1, 1).otherwise(reversed_after).alias("reversed_age"),
        )
        .groupBy("property_id", "last_age", "reversed_age")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    age = F.col("age_days")
    seen = F.when(F.col("last_age") >= age, F.col("orders")).otherwise(0)
    ages = counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("age_days"))
    return (
        ages.groupBy("property_id", "age_days")
        .agg(F.sum(seen).alias("observed"), F.sum(F.when(F.col("reversed_age") <= age, seen).otherwise(0)).alias("reversed"))
        .select("*", percent("reversed", "observed").alias("reversed_pct"))
    )

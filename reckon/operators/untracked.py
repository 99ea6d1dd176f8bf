"""Orders that no purchase event tracked: the channel they came through, and purchases that lost their order id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon import schemas
from reckon.functions.params import param
from reckon.functions.timeparse import iso_utc_seconds
from reckon.functions.urls import query_parameter
from reckon.operators.detect import find_suppressed_orders
from reckon.operators.reconcile import is_reversed

CHANNEL = ("source", "medium", "campaign")


def _usable(source) -> Column:
    return F.coalesce(~source.isin("", "(not set)"), F.lit(False))


def _nulls_last(*columns: str) -> Column:
    """A struct that orders by ``columns`` with NULL after every value."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def credit_suppressed_orders(purchases: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per untracked, unreversed order id with the channel of its earliest proxy hit that names a source.

    Orders without such a hit take the campaign parameters of their landing page.  ``evidence`` says which of the
    two served, and is NULL with the channel if neither names a source.  If an order id repeats, its row with the
    smallest price, currency and landing page counts.
    """
    details = ("total_price", "currency", "landing_site")
    lost = (
        find_suppressed_orders(purchases, orders, ("order_id", "financial_status", *details))
        .groupBy("order_id")
        .agg(F.bool_or(is_reversed()).alias("reversed"), F.min(_nulls_last(*details)).alias("first"))
        .where(~F.col("reversed"))
        .select("order_id", *[F.col(f"first.{c}") for c in details])
    )
    source = F.col("traffic_source")
    hits = (
        deliveries.where((F.col("event_name") == "purchase") & _usable(source["source"]))
        .select(
            param("event_params", "transaction_id").alias("hit_id"),
            F.struct(
                F.col("received_at").isNull().alias("undated"), "received_at", source["source"].alias("source"),
                source["medium"].alias("medium"), source["name"].alias("campaign"),
            ).alias("hit"),
        )
        .where(F.col("hit_id").isNotNull())
        .groupBy("hit_id")
        .agg(F.min("hit").alias("hit"))
    )
    landed = F.struct(*[query_parameter("landing_site", f"utm_{c}").alias(c) for c in CHANNEL])
    found = lost.join(hits, F.col("order_id") == F.col("hit_id"), "left").withColumn("landed", landed)
    by_proxy, by_page = F.col("hit").isNotNull(), _usable(F.col("landed.source"))
    return found.select(
        "order_id",
        "total_price",
        "currency",
        *[F.when(by_proxy, F.col(f"hit.{c}")).when(by_page, F.col(f"landed.{c}")).alias(c) for c in CHANNEL],
        F.when(by_proxy, "proxy").when(by_page, "landing_page").alias("evidence"),
    )


def _around(cell: Column) -> Column:
    return F.explode(F.array(cell - 1, cell, cell + 1))


def unidentified_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct purchases with revenue whose transaction id is missing or equals no order id."""
    whole, fraction = param("event_params", "value", "int_value"), param("event_params", "value", "double_value")
    revenue = F.when(whole.isNotNull(), whole.try_cast(schemas.MONEY)).otherwise(fraction.try_cast(schemas.MONEY))
    bought = events.where(F.col("event_name") == "purchase").select(
        param("event_params", "transaction_id").alias("transaction_id"),
        "property_id", "user_pseudo_id", "event_timestamp", revenue.alias("tracked_revenue"),
    ).where(F.col("tracked_revenue").isNotNull())
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    # Purchases without any id skip the join instead of meeting in one of its tasks.
    unknown = bought.where(F.col("transaction_id").isNotNull()).join(ids, F.col("transaction_id") == F.col("order_id"), "left_anti")
    return bought.where(F.col("transaction_id").isNull()).unionByName(unknown).drop("transaction_id").distinct()


def match_unidentified_purchases(
    events: DataFrame, purchases: DataFrame, orders: DataFrame, seconds: int = 300, tolerance: int = 1
) -> DataFrame:
    """Pairs of a purchase without a known order id and an untracked order that fit each other and nothing else.

    They fit when store, time (within ``seconds``) and amount (less than ``tolerance`` apart) agree.  Time and
    amount are cut into cells that are part of the join key, with each order copied to the neighbouring cells, so
    a busy store is spread over many tasks and a purchase meets only orders near it.
    """
    band = (seconds + 1) * 1_000_000
    bought = unidentified_purchases(events, orders).select(
        F.struct("property_id", "user_pseudo_id", "event_timestamp", "tracked_revenue").alias("purchase"),
        F.col("property_id").alias("store"),
        F.floor(F.col("event_timestamp") / F.lit(band)).alias("time_cell"),
        F.floor(F.col("tracked_revenue") / F.lit(tolerance)).alias("price_cell"),
    )
    lost = (
        find_suppressed_orders(purchases, orders, ("order_id", "property_id", "created_at", "total_price"))
        .select("order_id", F.col("property_id").alias("store"), F.unix_micros(iso_utc_seconds("created_at")).alias("created"), "total_price")
        .where(F.col("created").isNotNull() & F.col("total_price").isNotNull())
        .distinct()
        .select("*", _around(F.floor(F.col("created") / F.lit(band))).alias("time_cell"))
        .select("*", _around(F.floor(F.col("total_price") / F.lit(tolerance))).alias("price_cell"))
    )
    near = (F.abs(F.col("created") - F.col("purchase.event_timestamp")) < F.lit(band)) & (
        F.abs(F.col("total_price") - F.col("purchase.tracked_revenue")) < F.lit(tolerance)
    )
    fitting = bought.join(lost, ["store", "time_cell", "price_cell"]).where(near).select("purchase", "order_id")

    def only(one: str, other: str) -> DataFrame:
        """The rows of ``fitting`` whose ``one`` fits a single ``other``."""
        ends = fitting.groupBy(one).agg(F.min(other).alias(other), F.max(other).alias("last"))
        return ends.where(F.col(other).eqNullSafe(F.col("last"))).select(one, other)

    return only("purchase", "order_id").join(only("order_id", "purchase").select("order_id"), "order_id").select("order_id", "purchase.*")

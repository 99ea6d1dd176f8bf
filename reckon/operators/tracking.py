"""Where tracking loses orders, when losses rise, and what to correct at the advertising platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.numeric import percent
from reckon.functions.params import param
from reckon.functions.timeparse import epoch_day
from reckon.operators.reconcile import REVERSED_STATUSES
from reckon.operators.staging import parse_order_time

FLAGS = ("ordered", "browser_copy", "server_copy", "in_analytics")


def trace_orders(orders: DataFrame, deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per order id: which copies reached the proxy, whether analytics has it, and where it was lost.

    ``lost_at`` is ``collection`` if no copy reached the proxy, ``export`` if one did but analytics has none,
    else NULL.  The three inputs are tagged and meet in one aggregation, which combines repeats before its shuffle.
    """

    def sightings(rows: DataFrame, order_id, **seen) -> DataFrame:
        return rows.select(order_id.alias("order_id"), *[F.coalesce(seen.get(f, F.lit(False)), F.lit(False)).alias(f) for f in FLAGS])

    hits = deliveries.where(F.col("event_name") == "purchase")
    transport = F.col("transport")
    seen = (
        sightings(orders, F.col("order_id"), ordered=F.lit(True))
        .unionAll(sightings(hits, param("event_params", "transaction_id"), browser_copy=transport == "browser", server_copy=transport == "server"))
        .unionAll(sightings(purchases, F.col("transaction_id"), in_analytics=F.lit(True)))
    )
    traced = seen.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*[F.bool_or(f).alias(f) for f in FLAGS])
    reached = F.col("browser_copy") | F.col("server_copy")
    lost_at = F.when(~F.col("in_analytics"), F.when(reached, "export").otherwise("collection"))
    return traced.where("ordered").select("order_id", *FLAGS[1:], lost_at.alias("lost_at"))


def suppression_drift(purchases: DataFrame, orders: DataFrame, window: int = 7) -> DataFrame:
    """Untracked orders per property and day against the pooled share of the ``window`` days before.

    ``alert`` is true when the day's share lies more than three standard errors above that share; never without
    orders in those days.  Orders without an id or a valid creation time are left out.
    """
    tracked = purchases.select(F.col("transaction_id").alias("tracked_id")).where(F.col("tracked_id").isNotNull()).distinct()
    dated = parse_order_time(orders).where(F.col("order_id").isNotNull() & F.col("created_at_utc").isNotNull())
    daily = (
        dated.select("order_id", "property_id", epoch_day("created_at_utc").alias("day"))
        .join(tracked, F.col("order_id") == F.col("tracked_id"), "left")
        .groupBy("property_id", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("tracked_id").isNull()).alias("suppressed"))
    )
    before = Window.partitionBy("property_id").orderBy(F.unix_date("day")).rangeBetween(-window, -1)
    compared = daily.select(
        "*", F.sum("orders").over(before).alias("base_orders"), F.sum("suppressed").over(before).alias("base_suppressed")
    )
    share = F.col("suppressed") / F.col("orders")
    base = F.col("base_suppressed") / F.col("base_orders")
    high = share > base + 3 * F.sqrt(base * (1 - base) / F.col("orders"))
    return compared.select(
        "property_id",
        "day",
        "orders",
        "suppressed",
        percent("suppressed", "orders").alias("suppressed_pct"),
        percent("base_suppressed", "base_orders").alias("baseline_pct"),
        F.coalesce(high, F.lit(False)).alias("alert"),
    )


def conversion_adjustments(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Corrections for purchases sent to advertising: ``retract`` reversed orders, ``restate`` differing totals.

    ``routed`` holds one row per hit and destination, ``ledger`` the orders with their latest status.  If an
    order id occurs repeatedly, one reversed row retracts, and the smallest price counts.
    """
    sent = routed.where(
        (F.col("destination") == "advertising") & (F.col("event_name") == "purchase") & F.col("event_id").isNotNull()
    ).select(
        "event_id",
        param("event_params", "transaction_id").alias("transaction_id"),
        param("event_params", "value", "double_value").alias("sent_value"),
    )
    reversed_order = F.coalesce(F.col("financial_status").isin(*REVERSED_STATUSES), F.lit(False))
    settled = ledger.groupBy("order_id").agg(F.bool_or(reversed_order).alias("reversed"), F.min("total_price").alias("price"))
    differs = F.col("price").isNotNull() & (F.col("sent_value").isNull() | (F.col("sent_value") != F.col("price").cast("double")))
    action = F.when(F.col("reversed"), "retract").when(differs, "restate")
    new_value = F.when(F.col("reversed"), F.lit(0)).otherwise(F.col("price")).cast("decimal(18,2)")
    return (
        sent.join(settled, F.col("transaction_id") == F.col("order_id"))
        .select("event_id", "transaction_id", action.alias("action"), "sent_value", new_value.alias("new_value"))
        .where(F.col("action").isNotNull())
    )

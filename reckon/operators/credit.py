"""Ledger revenue credited to the channels that buyers came through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.params import param
from reckon.operators.history import running
from reckon.operators.reconcile import is_reversed

CHANNEL = ("source", "medium", "campaign")
CREDITS = ("first_touch_revenue", "last_touch_revenue", "shared_revenue")
UNTOUCHED = ("direct", "none", "not set")


def verified_orders(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tracked orders that have a price and no reversal, once each, with their buyer and the time of purchase.

    ``purchases`` are staged with ``user_pseudo_id`` and ``event_timestamp``; of repeated fires the earliest counts,
    of repeated orders the smallest price.
    """
    bought = (
        purchases.groupBy("transaction_id")
        .agg(F.min(F.struct("event_timestamp", "user_pseudo_id")).alias("first"))
        .select("transaction_id", F.col("first.user_pseudo_id").alias("visitor"), F.col("first.event_timestamp").alias("at"))
    )
    priced = F.when(F.col("total_price").isNotNull(), F.struct("total_price", "currency"))
    settled = (
        ledger.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(priced).alias("paid"), F.bool_or(is_reversed()).alias("reversed"))
        .where(F.col("paid").isNotNull() & ~F.col("reversed"))
    )
    return bought.join(settled, F.col("transaction_id") == F.col("order_id")).select(
        "order_id", "visitor", "at", F.col("paid.total_price").alias("price"), F.col("paid.currency").alias("currency")
    )


def channel_touches(events: DataFrame) -> DataFrame:
    """Distinct visits of known visitors that name a campaign source: visitor, time and channel."""
    source, medium, campaign = (param("event_params", f"utm_{c}") for c in CHANNEL)
    channel = F.struct(
        source.alias("source"), F.coalesce(medium, F.lit(UNTOUCHED[1])).alias("medium"), F.coalesce(campaign, F.lit(UNTOUCHED[2])).alias("campaign")
    )
    visits = events.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("visitor"), F.col("event_timestamp").alias("at"), channel.alias("channel")
    )
    return visits.where(~F.col("channel.source").isin("", "(not set)")).distinct()


def with_touch_summary(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """``orders`` with the number of touches up to the purchase, and the first and the last channel of them."""
    instants = touches.groupBy("visitor", "at").agg(F.count(F.lit(1)).alias("n"), F.min("channel").alias("channel"))
    seen = instants.select("visitor", "at", "n", F.struct("at", "channel").alias("touch"))
    bought = orders.select("visitor", "at", F.struct(*orders.columns).alias("order"))
    summary = {"touches": ("sum", "n"), "first": ("min", "touch"), "last": ("max", "touch")}
    placed = running(bought.unionByName(seen, allowMissingColumns=True), ["visitor"], "at", summary).where(F.col("order").isNotNull())
    direct = F.struct(*[F.lit(text).alias(c) for text, c in zip(UNTOUCHED, CHANNEL)])
    return placed.select(
        "order.*", "touches", *[F.coalesce(F.col(f"{end}.channel"), direct).alias(end) for end in ("first", "last")]
    )


def credit_channels(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Revenue per channel and currency by first touch, last touch and equal shares, and the orders each touched.

    ``orders`` come from :func:`with_touch_summary`.  No order is paired with its touches: the shares that a touch
    earns are a running sum over its visitor's later orders, and a channel touched the orders that follow its
    first touch.
    """
    money = "decimal(28,2)"

    def credit(rows: DataFrame, channel: str, **amounts) -> DataFrame:
        kinds = {"orders": "bigint", CREDITS[0]: money, CREDITS[1]: money, CREDITS[2]: "double"}
        return rows.select(f"{channel}.*", "currency", *[amounts.get(k, F.lit(0)).cast(t).alias(k) for k, t in kinds.items()])

    price = F.col("price")
    untouched = orders.where(F.col("touches") == 0)
    shares = orders.where(F.col("touches") > 0).select(
        "visitor", "currency", "at", F.lit(1).alias("bought"), (price.cast("double") / F.col("touches")).alias("share")
    )
    # A touch can earn in each currency its visitor has paid in; visitors who bought nothing drop out here.
    earning = touches.join(shares.select("visitor", "currency").distinct(), "visitor")
    later = {"followed": ("sum", "bought"), "earned": ("sum", "share")}
    timeline = shares.unionByName(earning, allowMissingColumns=True)
    earned = (
        running(timeline, ["visitor", "currency"], "at", later, backwards=True)
        .where(F.col("channel").isNotNull())
        .groupBy("visitor", "currency", "channel")
        .agg(F.max("followed").alias("followed"), F.sum("earned").alias("earned"))
        .where(F.col("followed") > 0)
    )
    credits = (
        credit(orders, "first", first_touch_revenue=price)
        .unionByName(credit(orders, "last", last_touch_revenue=price))
        .unionByName(credit(untouched, "first", orders=F.lit(1), shared_revenue=price))
        .unionByName(credit(earned, "channel", orders=F.col("followed"), shared_revenue=F.col("earned")))
    )
    totals = credits.groupBy(*CHANNEL, "currency").agg(F.sum("orders").alias("orders"), *[F.sum(c).alias(c) for c in CREDITS])
    return totals.select(*CHANNEL, "currency", "orders", *[F.col(c).cast(money).alias(c) for c in CREDITS[:2]], CREDITS[2])


def unbalanced_currencies(credited: DataFrame, orders: DataFrame) -> DataFrame:
    """Currencies in which a credited column does not add up to the revenue of the orders (a table without rows if all do)."""
    due = orders.groupBy("currency").agg(F.sum("price").alias("due"))
    sums = credited.groupBy("currency").agg(*[F.sum(c).alias(c) for c in CREDITS])
    exact = (F.col(CREDITS[0]) == F.col("due")) & (F.col(CREDITS[1]) == F.col("due"))
    total = F.col("due").cast("double")
    close = F.abs(F.col(CREDITS[2]) - total) <= 0.005 + 1e-9 * F.abs(total)
    return due.join(sums, due["currency"].eqNullSafe(sums["currency"]), "full").where(~F.coalesce(exact & close, F.lit(False)))

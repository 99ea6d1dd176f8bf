"""Reconciliation of staged purchases against the order ledger, and row labels.

The full outer join of purchases to orders is assembled from two joins that
Spark can run with a hot transaction id:

* purchases with their orders, a left join whose skewed side AQE can split;
* orders without a purchase, an anti-join against the distinct purchase ids,
  which are partially aggregated before their shuffle.

A single full outer sort-merge join cannot have its skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.timeparse import whole_seconds_between

# Integrity labels, first matching rule wins; the dash in each label is U+2014.
FM01 = "FM-01: Tracker Suppressed — Shopify Only"
FM03 = "FM-03: Phantom Purchase — Voided/Refunded"
FM05 = "FM-05: Sensor Ghost — GA4 Only"
VERIFIED = "Verified Match"

#: Order statuses that reverse a purchase.
REVERSED_STATUSES = ("voided", "refunded", "cancelled")


def is_reversed(status: str = "financial_status") -> Column:
    """Whether an order status reverses a purchase; never NULL."""
    return F.coalesce(F.col(status).isin(*REVERSED_STATUSES), F.lit(False))


EVENT_SIDE = (
    ("transaction_id", "ga4_transaction_id"),
    ("event_timestamp_utc", "event_timestamp_utc"),
    ("ga4_revenue", "ga4_revenue"),
    ("session_source", "session_source"),
    ("session_medium", "session_medium"),
    ("utm_source", "utm_source"),
    ("utm_medium", "utm_medium"),
    ("utm_campaign", "utm_campaign"),
)
ORDER_SIDE = (
    ("order_id", "shopify_order_id"),
    ("created_at_utc", "shopify_created_at_utc"),
    ("total_price", "shopify_total_price"),
    ("financial_status", "financial_status"),
)

JOINED_COLUMNS = (
    "ga4_transaction_id",
    "shopify_order_id",
    "event_timestamp_utc",
    "shopify_created_at_utc",
    "ga4_revenue",
    "shopify_total_price",
    "session_source",
    "session_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "financial_status",
)

CLASSIFIED_COLUMNS = (
    "ga4_transaction_id",
    "shopify_order_id",
    "ga4_event_timestamp_utc",
    "shopify_timestamp",
    "ga4_revenue",
    "shopify_revenue",
    "revenue_delta",
    "financial_status",
    "join_bucket",
    "session_source",
    "session_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "integrity_status",
)


#: Columns a purchase or order table may lack; they are NULL in the join when absent.
OPTIONAL = {
    "session_source": "string", "session_medium": "string", "utm_source": "string", "utm_medium": "string",
    "utm_campaign": "string", "ga4_revenue": "bigint", "event_timestamp_utc": "timestamp",
    "created_at_utc": "timestamp", "total_price": "decimal(18,2)", "financial_status": "string",
}


def _side(df: DataFrame, mapping, carry: Sequence[str], prefix: str) -> DataFrame:
    cols = [
        (F.col(src) if src in df.columns else F.lit(None).cast(OPTIONAL[src])).alias(dst) for src, dst in mapping
    ]
    cols += [F.col(c).alias(prefix + c) for c in carry]
    return df.select(*cols)


def _nulls(like: DataFrame) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields]


def _outer_match(events: DataFrame, orders: DataFrame, seconds: int | None) -> DataFrame:
    """Full outer match of renamed event and order rows on the id, optionally within ±``seconds``.

    Every event with its orders, or none, comes from a left join.  The orders
    without an event come from an anti-join against reduced events.
    """
    if seconds is not None:
        return _outer_match_within(events, orders, seconds)
    key = F.col("e.ga4_transaction_id") == F.col("o.shopify_order_id")
    with_events = events.alias("e").join(orders.alias("o"), key, "left").select("e.*", "o.*")
    ids = events.where(F.col("ga4_transaction_id").isNotNull()).select("ga4_transaction_id").distinct()
    orders_only = orders.alias("o").join(ids.alias("e"), key, "left_anti")
    return with_events.unionByName(orders_only.select(*_nulls(events), *[F.col(c) for c in orders.columns]))


def _period(time: str, seconds: int) -> Column:
    """Number of the period, slightly longer than the band, that a time lies in."""
    return F.floor(F.unix_micros(F.col(time)) / F.lit((seconds + 1) * 1_000_000))


def _near(period: Column) -> Column:
    """The periods whose times can lie in one band with a time of ``period``, one row each."""
    return F.explode_outer(F.when(period.isNotNull(), F.array(period - 1, period, period + 1)))


def _outer_match_within(events: DataFrame, orders: DataFrame, seconds: int) -> DataFrame:
    """The full outer match of pairs at most ``seconds`` apart.

    Both joins have the time period in their key, so an id that fires all the
    time is spread over its periods, and an event meets only orders near it.
    Each order stands in three periods, of which an event has one.  For the
    orders without an event, the earliest and latest event of every id and
    period stand in three: some period's latest event must not be too early
    and its earliest not too late.
    """
    same = (F.col("e.ga4_transaction_id") == F.col("o.shopify_order_id")) & (F.col("e._period") == F.col("o._period"))
    placed = events.withColumn("_period", _period("event_timestamp_utc", seconds))
    copied = orders.where(F.col("shopify_created_at_utc").isNotNull()).withColumn("_period", _near(_period("shopify_created_at_utc", seconds)))
    with_events = placed.alias("e").join(copied.alias("o"), same & within_seconds(seconds), "left")

    time, created = F.col("event_timestamp_utc"), F.col("o.shopify_created_at_utc")
    reduced = (
        placed.where(F.col("ga4_transaction_id").isNotNull() & time.isNotNull())
        .groupBy("ga4_transaction_id", F.col("_period").alias("_own"))
        .agg(F.min(time).alias("_earliest"), F.max(time).alias("_latest"))
        .withColumn("_period", _near(F.col("_own")))
    )
    limit = F.expr(f"INTERVAL {seconds + 1} SECONDS")
    met = same & (F.col("e._latest") > created - limit) & (F.col("e._earliest") < created + limit)
    orders_only = orders.withColumn("_period", _period("shopify_created_at_utc", seconds)).alias("o").join(reduced.alias("e"), met, "left_anti")
    return with_events.select("e.*", "o.*").drop("_period").unionByName(
        orders_only.select(*_nulls(events), *[F.col(c) for c in orders.columns])
    )


def tag_join_bucket(joined: DataFrame) -> DataFrame:
    """``both``, ``ga4_only``, ``shopify_only`` or ``neither`` by which keys are non-NULL."""
    g = F.col("ga4_transaction_id").isNotNull()
    s = F.col("shopify_order_id").isNotNull()
    bucket = (
        F.when(g & s, "both").when(g, "ga4_only").when(s, "shopify_only").otherwise("neither")
    )
    return joined.withColumn("join_bucket", bucket)


def _order_map(ledger: DataFrame):
    if "has_ga4_match" in ledger.columns:
        return ORDER_SIDE + (("has_ga4_match", "has_ga4_match"),)
    return ORDER_SIDE


def _joined_columns(joined: DataFrame) -> list[str]:
    # Joined columns, the ledger's match flag when present, the bucket, then carried columns.
    flag = ["has_ga4_match"] if "has_ga4_match" in joined.columns else []
    carried = [c for c in joined.columns if c not in JOINED_COLUMNS and c not in ("has_ga4_match", "join_bucket")]
    return [*JOINED_COLUMNS, *flag, "join_bucket", *carried]


def reconcile(
    purchases: DataFrame,
    ledger: DataFrame,
    event_carry: Sequence[str] = (),
    order_carry: Sequence[str] = (),
) -> DataFrame:
    """Full outer join of staged purchases to ledger orders on exact id text.

    k events and m orders of one id give k × m rows; NULL ids never match.
    ``has_ga4_match`` is kept when the ledger carries it.  ``event_carry`` and
    ``order_carry`` pass more columns through, prefixed ``event_`` and ``order_``.
    """
    events = _side(purchases, EVENT_SIDE, event_carry, "event_")
    orders = _side(ledger, _order_map(ledger), order_carry, "order_")
    joined = tag_join_bucket(_outer_match(events, orders, None))
    return joined.select(*_joined_columns(joined))


def within_seconds(seconds: int = 300) -> Column:
    """Pair condition: both times non-NULL and at most ``seconds`` whole seconds apart."""
    ev, od = F.col("e.event_timestamp_utc"), F.col("o.shopify_created_at_utc")
    # |whole seconds| <= s  <=>  the two instants are strictly less than s + 1 seconds apart.
    lim = F.expr(f"INTERVAL {seconds + 1} SECONDS")
    return (od > ev - lim) & (od < ev + lim)


def reconcile_within(
    purchases: DataFrame,
    ledger: DataFrame,
    seconds: int = 300,
    mode: str = "flag",
    event_carry: Sequence[str] = (),
    order_carry: Sequence[str] = (),
) -> DataFrame:
    """Reconcile with a ±``seconds`` tolerance on the event and order times.

    ``flag`` keeps the plain id join and adds ``within_tolerance`` to ``both``
    rows; ``match`` puts the band into the join, so a pair too far apart
    becomes an unmatched event row and an unmatched order row.
    """
    if mode == "flag":
        joined = reconcile(purchases, ledger, event_carry, order_carry)
        elapsed = F.abs(whole_seconds_between("event_timestamp_utc", "shopify_created_at_utc"))
        flag = F.when(F.col("join_bucket") == "both", elapsed <= F.lit(seconds))
        return joined.withColumn("within_tolerance", flag)
    if mode != "match":
        raise ValueError("mode must be 'flag' or 'match'")
    events = _side(purchases, EVENT_SIDE, event_carry, "event_")
    orders = _side(ledger, _order_map(ledger), order_carry, "order_")
    joined = tag_join_bucket(_outer_match(events, orders, seconds))
    return joined.select(*_joined_columns(joined))


def revenue_delta() -> Column:
    """Order price minus event revenue, NULL as 0 on each side, 2 decimals."""
    price = F.coalesce(F.col("shopify_total_price"), F.lit(0).cast("decimal(18,2)"))
    revenue = F.coalesce(F.col("ga4_revenue"), F.lit(0)).cast("decimal(20,0)")
    return F.round(price - revenue, 2).cast("double")


def with_revenue_delta(joined: DataFrame) -> DataFrame:
    """``joined`` with ``revenue_delta`` (order price minus event revenue, NULL as 0, 2 decimals)."""
    return joined.withColumn("revenue_delta", revenue_delta())


def integrity_status(reversed_statuses=REVERSED_STATUSES) -> Column:
    bucket = F.col("join_bucket")
    return (
        F.when(bucket == "shopify_only", F.lit(FM01))
        .when((bucket == "both") & F.col("financial_status").isin(*reversed_statuses), F.lit(FM03))
        .when(bucket == "ga4_only", F.lit(FM05))
        .otherwise(F.lit(VERIFIED))
    )


def classify_integrity(joined: DataFrame, reversed_statuses=REVERSED_STATUSES) -> DataFrame:
    """The row-level report: renames, ``revenue_delta`` and ``integrity_status``."""
    extra = [c for c in joined.columns if c not in JOINED_COLUMNS and c not in ("join_bucket", "has_ga4_match")]
    match_flag = [F.col("has_ga4_match")] if "has_ga4_match" in joined.columns else []
    return joined.select(
        "ga4_transaction_id",
        "shopify_order_id",
        F.col("event_timestamp_utc").alias("ga4_event_timestamp_utc"),
        F.col("shopify_created_at_utc").alias("shopify_timestamp"),
        "ga4_revenue",
        F.col("shopify_total_price").alias("shopify_revenue"),
        revenue_delta().alias("revenue_delta"),
        "financial_status",
        *match_flag,
        "join_bucket",
        "session_source",
        "session_medium",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        integrity_status(reversed_statuses).alias("integrity_status"),
        *extra,
    )

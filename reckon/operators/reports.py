"""Reports over reconciled rows: channel health, shares, gates, balances and findings.

Every report is an aggregation with Spark's partial (map-side) aggregation;
rates are computed exactly from integer sums (see :mod:`reckon.functions.numeric`).
Where two inputs feed one row (event and order counts), the inputs are
tagged and unioned into one aggregation instead of being cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.numeric import percent, ratio
from reckon.functions.timeparse import epoch_day, seconds_between, whole_days_between
from reckon.functions.urls import url_host
from reckon.operators.dims import small_dimension
from reckon.operators.reconcile import FM01, FM03, FM05, REVERSED_STATUSES, VERIFIED

#: Channel defaults for NULL campaign tags: source, medium, campaign.
CHANNEL_DEFAULTS = (("utm_source", "source", "direct"), ("utm_medium", "medium", "none"), ("utm_campaign", "campaign", "not set"))

HEALTH_MEASURES = (
    "ga4_reported_conversions",
    "ga4_reported_revenue",
    "true_conversions",
    "phantom_revenue_leak",
    "over_attribution_error_pct",
)


def channel_keys() -> list[Column]:
    """``source``, ``medium``, ``campaign`` from the UTM tags, with defaults for NULL."""
    return [F.coalesce(F.col(src), F.lit(default)).alias(name) for src, name, default in CHANNEL_DEFAULTS]


def default_channels(df: DataFrame) -> DataFrame:
    return df.select("*", *channel_keys())


def _health_aggregates() -> list[Column]:
    status = F.col("integrity_status")
    revenue = F.col("ga4_revenue")
    return [
        F.count(revenue).alias("ga4_reported_conversions"),
        F.sum(revenue).alias("_revenue"),
        F.count_if(status == F.lit(VERIFIED)).alias("true_conversions"),
        F.sum(F.when(status == F.lit(FM03), F.coalesce(revenue, F.lit(0))).otherwise(F.lit(0))).alias("_leak"),
    ]


def _health_measures() -> list[Column]:
    return [
        "ga4_reported_conversions",
        F.col("_revenue").cast("double").alias("ga4_reported_revenue"),
        "true_conversions",
        F.col("_leak").cast("double").alias("phantom_revenue_leak"),
        percent("_leak", "_revenue").alias("over_attribution_error_pct"),
    ]


def channel_attribution_health(classified: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per channel (and ``extra_keys``), revenue reported by events versus revenue
    of orders later reversed; groups with no positive revenue are dropped.

    Rows labelled FM-01 have no event and are excluded.  Sorted by leak
    descending, then the keys.
    """
    rows = classified.where(F.col("integrity_status") != F.lit(FM01))
    keys = [F.col(k) for k in extra_keys] + channel_keys()
    names = list(extra_keys) + ["source", "medium", "campaign"]
    grouped = rows.groupBy(*keys).agg(*_health_aggregates()).where(F.col("_revenue") > 0)
    return grouped.select(*names, *_health_measures()).orderBy(
        F.col("phantom_revenue_leak").desc(), *[F.col(n).asc() for n in names]
    )


def over_attribution_total(classified: DataFrame) -> DataFrame:
    """The five channel measures over all non-FM-01 rows, with no grouping or filter."""
    rows = classified.where(F.col("integrity_status") != F.lit(FM01))
    return rows.agg(*_health_aggregates()).select(*_health_measures())


def integrity_summary(classified: DataFrame) -> DataFrame:
    """Rows per integrity status and each status's share of all rows."""
    counts = classified.groupBy("integrity_status").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated rows, one per status (at most four).
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select("integrity_status", "rows", percent(F.col("rows"), total).alias("share_pct"))


def _gate(events: Column, orders: Column, threshold: float) -> list[Column]:
    diff = F.abs(events - orders)
    # Unrounded comparison in integers: 100 * |e - o| > threshold * o.
    num, den = _threshold_fraction(threshold)
    over = (diff * F.lit(100 * den)) > (orders * F.lit(num))
    alert = F.when(orders == 0, events > 0).otherwise(over)
    return [
        events.alias("events"),
        orders.alias("orders"),
        percent(diff, orders).alias("divergence_pct"),
        alert.alias("alert"),
        (~alert).alias("publishable"),
    ]


def _threshold_fraction(threshold: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(threshold))
    return f.numerator, f.denominator


def divergence_gate(purchases: DataFrame, orders: DataFrame, threshold: float = 2) -> DataFrame:
    """One row: staged-event and order-id counts, their divergence, and whether KPIs may be published.

    Alerts when the divergence is strictly above ``threshold`` percent, or when
    there are events but no orders.
    """
    tagged = purchases.select(F.lit(True).alias("_event")).unionByName(
        orders.where(F.col("order_id").isNotNull()).select(F.lit(False).alias("_event"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_event")).alias("_e"), F.count_if(~F.col("_event")).alias("_o")
    )
    return counts.select(*_gate(F.col("_e"), F.col("_o"), threshold))


def divergence_gate_daily(purchases: DataFrame, orders: DataFrame, threshold: float = 2) -> DataFrame:
    """The divergence gate per UTC day of event time and of parsed order time."""
    tagged = purchases.select(epoch_day("event_timestamp_utc").alias("day"), F.lit(True).alias("_event")).unionByName(
        orders.where(F.col("order_id").isNotNull() & F.col("created_at_utc").isNotNull()).select(
            epoch_day("created_at_utc").alias("day"), F.lit(False).alias("_event")
        )
    )
    counts = tagged.groupBy("day").agg(
        F.count_if(F.col("_event")).alias("_e"), F.count_if(~F.col("_event")).alias("_o")
    )
    return counts.select("day", *_gate(F.col("_e"), F.col("_o"), threshold))


def record_balance(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Conservation check: orders in = verified + reversed + lost (+ residual from fan-out)."""
    status, bucket = F.col("integrity_status"), F.col("join_bucket")
    kind = (
        F.when((bucket == "both") & (status == F.lit(VERIFIED)), "out")
        .when(status == F.lit(FM03), "accumulated")
        .when(bucket.isin("shopify_only", "neither"), "lost")
    )
    tagged = ledger.select(F.lit("in").alias("_kind")).unionByName(classified.select(kind.alias("_kind")))
    k = F.col("_kind")
    totals = tagged.agg(
        F.count_if(k == "in").alias("records_in"),
        F.count_if(k == "out").alias("records_out"),
        F.count_if(k == "accumulated").alias("accumulated"),
        F.count_if(k == "lost").alias("lost"),
    )
    return totals.withColumn(
        "residual", F.col("records_in") - F.col("records_out") - F.col("accumulated") - F.col("lost")
    )


def _status_counts(prefix_cols: Sequence[str], with_verified: bool = True) -> list[Column]:
    s = F.col("integrity_status")
    cols = [F.count(F.lit(1)).alias("rows")]
    if with_verified:
        cols.append(F.count_if(s == F.lit(VERIFIED)).alias("verified"))
    cols += [
        F.count_if(s == F.lit(FM01)).alias("fm01"),
        F.count_if(s == F.lit(FM03)).alias("fm03"),
        F.count_if(s == F.lit(FM05)).alias("fm05"),
    ]
    return cols


def _status_shares() -> list[Column]:
    return [percent(F.col(c), F.col("rows")).alias(f"{c}_pct") for c in ("fm01", "fm03", "fm05")]


def row_time() -> Column:
    """Event time of a reconciled row, else its order time."""
    return F.coalesce(F.col("ga4_event_timestamp_utc"), F.col("shopify_timestamp"))


def leak_rate_by_period(classified: DataFrame, period: str = "1 day", cutover=None) -> DataFrame:
    """Status counts and shares per UTC day of the row time (event time, else order time).

    ``period`` other than one day groups by the start of fixed windows of that
    length (``period_start``); ``cutover`` (an instant) groups rows into
    ``before`` and ``after`` it instead (``period``).
    """
    rows = classified.where(row_time().isNotNull())
    if cutover is not None:
        at = F.lit(cutover).cast("timestamp") if isinstance(cutover, str) else F.lit(cutover)
        key, name = F.when(row_time() < at, "before").otherwise("after"), "period"
    elif period == "1 day":
        key, name = epoch_day(row_time()), "day"
    else:
        key, name = F.window(row_time(), period).start, "period_start"
    agg = rows.withColumn(name, key).groupBy(name).agg(*_status_counts([name]))
    return agg.select(name, "rows", "verified", "fm01", "fm03", "fm05", *_status_shares())


def leak_rate_cutover(classified: DataFrame, properties: DataFrame) -> DataFrame:
    """Status shares before and after each property's move to server-side collection.

    ``classified`` carries ``order_property_id`` and ``event_property_id``.
    """
    cut = small_dimension(properties.select("property_id", "server_side_cutover"), "property_id")
    rows = classified.select(
        F.coalesce(F.col("order_property_id"), F.col("event_property_id")).alias("property_id"),
        row_time().alias("_t"),
        "integrity_status",
    ).where(F.col("_t").isNotNull() & F.col("property_id").isNotNull())
    rows = rows.join(cut, "property_id", "inner").where(F.col("server_side_cutover").isNotNull())
    rows = rows.withColumn("period", F.when(F.col("_t") < F.col("server_side_cutover"), "before").otherwise("after"))
    agg = rows.groupBy("property_id", "period").agg(*_status_counts([], with_verified=False))
    return agg.select("property_id", "period", "rows", "fm01", "fm03", "fm05", *_status_shares())


def revenue_mismatch_pairs(classified: DataFrame) -> DataFrame:
    """Verified event/order pairs whose tracked revenue differs from the order total."""
    rows = classified.where(
        (F.col("integrity_status") == F.lit(VERIFIED))
        & (F.col("join_bucket") == "both")
        & F.col("ga4_revenue").isNotNull()
        & F.col("shopify_revenue").isNotNull()
        & (F.col("revenue_delta") != 0)
    )
    exact_delta = F.col("shopify_revenue") - F.col("ga4_revenue").cast("decimal(20,0)")
    return rows.select(
        "ga4_transaction_id",
        "ga4_event_timestamp_utc",
        "ga4_revenue",
        "shopify_revenue",
        "revenue_delta",
        "financial_status",
        percent(exact_delta, F.col("shopify_revenue"), num_scale=2, den_scale=2).alias("mismatch_pct"),
    )


#: Percentiles reported by :func:`match_latency_quantiles`.
LATENCY_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def match_latency_quantiles(joined: DataFrame, quantiles=LATENCY_QUANTILES, accuracy: int = 10_000, window_seconds: int = 300) -> DataFrame:
    """Approximate percentiles of order-creation delay after the purchase event.

    ``percentile_approx`` keeps a bounded sketch per task (rank error at most
    1/``accuracy`` of the rows), so no task sorts all latencies.
    """
    rows = joined.where(
        (F.col("join_bucket") == "both")
        & F.col("event_timestamp_utc").isNotNull()
        & F.col("shopify_created_at_utc").isNotNull()
    ).select(seconds_between("event_timestamp_utc", "shopify_created_at_utc").alias("latency"))
    qs = [float(q) for q in quantiles]
    agg = rows.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.abs(F.col("latency")) < F.lit(window_seconds + 1)).alias("_within"),
        F.percentile_approx("latency", qs, accuracy).alias("_values"),
    )
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return agg.select(
        F.inline(zipped),
        "pairs",
        ratio(F.col("_within"), F.col("pairs"), digits=4).alias("share_within_300"),
    ).select(F.col("q"), "pairs", F.col("v").cast("double").alias("latency_s"), "share_within_300")


def dropoff_by_referrer_host(dropoffs: DataFrame) -> DataFrame:
    """FM-02 drop-offs and their revenue per referrer host and UTC day."""
    return (
        dropoffs.select(
            url_host("page_referrer").alias("referrer_host"),
            epoch_day("event_timestamp_utc").alias("day"),
            "ga4_revenue",
        )
        .groupBy("referrer_host", "day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("ga4_revenue").alias("revenue"))
    )


def duplicate_fire_revenue(purchases: DataFrame, kept: DataFrame) -> DataFrame:
    """Per channel, the fires beyond the kept one per transaction id and the revenue they repeat.

    ``kept`` is the deduplicated purchases (one row per id).  Counts are
    aggregated per (id, channel) first, so a hot id costs one row per channel.
    """
    per = (
        purchases.select("transaction_id", *channel_keys(), "ga4_revenue")
        .groupBy("transaction_id", "source", "medium", "campaign")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("ga4_revenue", F.lit(0))).alias("_rev"))
    )
    k = kept.select(
        F.col("transaction_id").alias("_kid"),
        *[c.alias("_k" + n) for c, n in zip(channel_keys(), ("source", "medium", "campaign"))],
        F.coalesce(F.col("ga4_revenue"), F.lit(0)).alias("_krev"),
    )
    joined = per.join(k, per["transaction_id"] == k["_kid"], "left")
    is_kept = (
        (F.col("source") == F.col("_ksource"))
        & (F.col("medium") == F.col("_kmedium"))
        & (F.col("campaign") == F.col("_kcampaign"))
    )
    extra_n = F.col("_n") - F.when(is_kept, 1).otherwise(0)
    extra_rev = F.col("_rev") - F.when(is_kept, F.col("_krev")).otherwise(0)
    return (
        joined.select("transaction_id", "source", "medium", "campaign", extra_n.alias("_en"), extra_rev.alias("_er"))
        .where(F.col("_en") > 0)
        .groupBy("source", "medium", "campaign")
        .agg(
            F.sum("_en").alias("extra_fires"),
            F.sum("_er").alias("duplicated_revenue"),
            F.count(F.lit(1)).alias("ids_affected"),
        )
    )


def untracked_revenue_by_property(suppressed: DataFrame) -> DataFrame:
    """Orders no purchase event tracked, and their value, per property, UTC day and currency."""
    return (
        suppressed.select("property_id", epoch_day("created_at_utc").alias("day"), "currency", "total_price")
        .groupBy("property_id", "day", "currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("untracked_value"))
    )


def rank_failure_modes(findings: DataFrame, register: DataFrame) -> DataFrame:
    """Risk priority (severity × probability) of each registered mode with its observed findings.

    ``findings`` has (``mode_id``, ``findings``) rows.  The register is a small
    dimension; the rank window runs over its rows only.
    """
    counts = findings.groupBy("mode_id").agg(F.sum("findings").alias("_found"))
    counts = small_dimension(counts, "mode_id")
    modes = register.select("mode_id", "title", "severity", "probability").join(counts, "mode_id", "left")
    rpn = (F.col("severity") * F.col("probability")).cast("int")
    order = Window.orderBy(F.col("rpn").desc(), F.col("mode_id").asc())
    return modes.select(
        "mode_id", "title", "severity", "probability", rpn.alias("rpn"),
        F.coalesce(F.col("_found"), F.lit(0)).cast("long").alias("findings"),
    ).withColumn("rank", F.row_number().over(order).cast("int"))


def late_reversals(classified_updated: DataFrame) -> DataFrame:
    """Rows verified against the exported ledger whose order a later update reversed.

    ``classified_updated`` is the reconciliation over the updated ledger,
    carrying the exported status (``order_original_status``) and the winning
    update time (``order_last_updated_at``).
    """
    original = F.col("order_original_status")
    exported_verified = (F.col("join_bucket") == "both") & ~F.coalesce(original.isin(*REVERSED_STATUSES), F.lit(False))
    now_reversed = F.col("financial_status").isin(*REVERSED_STATUSES)
    rows = classified_updated.where(exported_verified & now_reversed)
    return rows.select(
        "ga4_transaction_id",
        "ga4_event_timestamp_utc",
        "ga4_revenue",
        original.alias("original_status"),
        F.col("financial_status").alias("new_status"),
        F.col("order_last_updated_at").alias("reversed_at"),
        whole_days_between("ga4_event_timestamp_utc", "order_last_updated_at").alias("days_after"),
    )

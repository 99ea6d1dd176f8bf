"""Named queries over a table folder (``<folder>/<table>.parquet``).

Each function takes a Spark session and the folder holding the input tables
and returns the query's result as a DataFrame.  Functions that materialise
tables write them below the session's ``spark.checkpoint.dir``: steps of a run into a
fresh :class:`reckon.session.Workspace`, results that each run replaces into
:class:`reckon.session.PublishedTables`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators import attribution, consent, credit, detect, faults, ledger as ledger_ops, reports, routing, staging, tracking, untracked
from reckon.operators.reconcile import classify_integrity, reconcile, reconcile_within
from reckon.plans import jobs
from reckon.session import PublishedTables, Workspace, checkpointed, use_utc
from reckon.sources import tables

REFERRER = {"page_referrer": ("page_referrer", "string_value")}

#: Allow-lists used by the payload-shaping query.
SHAPE_PARAMS = ("transaction_id", "value", "currency")
SHAPE_USER_PROPERTIES = ("tier",)

#: Instant for the point-in-time ledger.
LEDGER_AS_OF = "2025-03-31 23:59:59"


def _t(folder: str, name: str) -> str:
    return tables.table_path(folder, name)


def _events(spark, folder) -> DataFrame:
    return tables.read_table(spark, folder, "tracker_events")


def _orders(spark, folder) -> DataFrame:
    return tables.read_table(spark, folder, "shop_orders")


def _staged(spark, folder, **kw) -> DataFrame:
    return staging.stage_purchases(_events(spark, folder), **kw)


def _staged_table(spark, folder, job: str, **kw) -> DataFrame:
    """Staged purchases written once to the shared folder and read back.

    The reconciliation reads the staged side three times (pairs, unmatched
    events, distinct ids); reading a narrow written table instead of
    re-flattening the raw event log each time keeps the scan of the event log
    to one pass and cuts the lineage.
    """
    return Workspace(spark, job).write(_staged(spark, folder, **kw), "staged_purchases")


def _ledger(orders: DataFrame) -> DataFrame:
    return tables.ledger_from_orders(orders)


def _classified(spark, folder, job: str) -> DataFrame:
    return classify_integrity(reconcile(_staged_table(spark, folder, job), _ledger(_orders(spark, folder))))


def _seed(spark, folder) -> DataFrame:
    return staging.clean_seed(tables.read_table(spark, folder, "purchase_seed"))


# -- batch reconciliation -------------------------------------------------------------

def channel_reconciliation_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-channel revenue reported by purchase events against revenue of orders later reversed (writes staged and joined tables, publishes views)."""
    use_utc(spark)
    ws = PublishedTables(spark, "channel_reconciliation")
    return jobs.channel_reconciliation(spark, _t(folder, "tracker_events"), _t(folder, "shop_orders"), ws)


def stage_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per purchase event: transaction id, integer revenue, event time, session fields, campaign tags."""
    use_utc(spark)
    return _staged(spark, folder)


def extract_params(spark: SparkSession, folder: str) -> DataFrame:
    """Named parameter-bag keys as typed columns, with a count of requested keys that repeat within an event."""
    use_utc(spark)
    return staging.extract_params(_events(spark, folder), strict=False)


def clean_purchase_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The text purchase seed with ids trimmed and revenue and times parsed leniently."""
    use_utc(spark)
    return _seed(spark, folder)


def parse_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order creation text parsed under the whole-second ISO 8601 rule ending in Z."""
    use_utc(spark)
    return staging.parse_order_time(_orders(spark, folder)).select("order_id", "created_at", "created_at_utc")


def event_time_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Event microseconds as UTC and as wall time of the property's time zone."""
    use_utc(spark)
    return staging.normalize_event_time(_events(spark, folder), tables.read_table(spark, folder, "web_properties"))


def assign_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic purchase event id used to merge browser and server copies."""
    use_utc(spark)
    return staging.assign_event_id(_staged(spark, folder))


def page_context(spark: SparkSession, folder: str) -> DataFrame:
    """Page URL, host, path and referrer host of every tracked event."""
    use_utc(spark)
    return staging.page_context(_events(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events and purchases per shard and days of lateness."""
    use_utc(spark)
    return staging.late_event_report(_events(spark, folder))


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of staged purchases to ledger orders with the side each row came from."""
    use_utc(spark)
    return reconcile(_staged_table(spark, folder, "reconcile_orders"), _ledger(_orders(spark, folder)))


def classify_integrity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every reconciled row labelled with its failure mode or as verified, with the revenue difference."""
    use_utc(spark)
    return _classified(spark, folder, "classify_integrity")


def reconcile_within_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation with a flag for matched pairs whose times lie within ±300 seconds."""
    use_utc(spark)
    return reconcile_within(_staged_table(spark, folder, "reconcile_within_flag"), _ledger(_orders(spark, folder)), 300, "flag")


def reconcile_within_match(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation with the ±300-second band inside the join."""
    use_utc(spark)
    return reconcile_within(_staged_table(spark, folder, "reconcile_within_match"), _ledger(_orders(spark, folder)), 300, "match")


# -- detectors ---------------------------------------------------------------------------

def find_suppressed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no purchase event tracked (FM-01)."""
    use_utc(spark)
    return detect.find_suppressed_orders(_staged(spark, folder), _orders(spark, folder))


def find_phantom_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked purchases of orders later voided, refunded or cancelled (FM-03)."""
    use_utc(spark)
    return detect.find_phantom_purchases(_staged(spark, folder), _orders(spark, folder))


def find_orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked purchases whose id has no order."""
    use_utc(spark)
    return detect.find_orphan_purchases(_staged(spark, folder), _orders(spark, folder))


def find_duplicate_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids whose purchase event fired more than once (FM-05 of the register)."""
    use_utc(spark)
    return detect.find_duplicate_fires(_staged(spark, folder))


def find_cross_domain_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Direct-session purchases whose referrer names a paid-channel domain (FM-02)."""
    use_utc(spark)
    return detect.find_cross_domain_dropoff(_staged(spark, folder, extra_params=REFERRER))


def find_stripped_utm(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose campaign source tag is missing or '(not set)' (FM-04)."""
    use_utc(spark)
    return detect.find_stripped_utm(_staged(spark, folder))


def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One staged purchase per transaction id, the earliest fire."""
    use_utc(spark)
    return detect.dedupe_purchases(_staged(spark, folder))


def dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One proxy hit per event id: the earliest copy, then the server copy."""
    use_utc(spark)
    return detect.dedupe_deliveries(tables.read_table(spark, folder, "deliveries"))


# -- reports and controls -------------------------------------------------------------------

def integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled rows per integrity status and their share."""
    use_utc(spark)
    return reports.integrity_summary(_classified(spark, folder, "integrity_summary"))


def over_attribution_total(spark: SparkSession, folder: str) -> DataFrame:
    """Phantom revenue and over-attribution rate over all channels."""
    use_utc(spark)
    return reports.over_attribution_total(_classified(spark, folder, "over_attribution_total"))


def divergence_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The 2% gate on purchase-event versus order-id counts."""
    use_utc(spark)
    return reports.divergence_gate(_staged(spark, folder), _orders(spark, folder))


def divergence_gate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The 2% count gate per UTC day."""
    use_utc(spark)
    return reports.divergence_gate_daily(_staged(spark, folder), _ledger_with_id(_orders(spark, folder)))


def _ledger_with_id(orders: DataFrame) -> DataFrame:
    return staging.parse_order_time(orders)


def record_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The conservation check of ledger orders against verified, reversed and lost rows."""
    use_utc(spark)
    return reports.record_balance(_orders(spark, folder), _classified(spark, folder, "record_balance"))


def leak_rate_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity status shares per UTC day."""
    use_utc(spark)
    return reports.leak_rate_by_period(_classified(spark, folder, "leak_rate_by_period"))


def leak_rate_cutover(spark: SparkSession, folder: str) -> DataFrame:
    """Status shares before and after each property's move to server-side collection."""
    use_utc(spark)
    staged = _staged_table(spark, folder, "leak_rate_cutover", keep=("property_id",))
    orders = _orders(spark, folder)
    ledger = staging.parse_order_time(orders).select(
        "order_id", "total_price", "financial_status", "created_at_utc", "property_id"
    )
    classified = classify_integrity(reconcile(staged, ledger, event_carry=("property_id",), order_carry=("property_id",)))
    return reports.leak_rate_cutover(classified, tables.read_table(spark, folder, "web_properties"))


def channel_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report per event date."""
    use_utc(spark)
    staged = _staged_table(spark, folder, "channel_health_daily")
    classified = classify_integrity(reconcile(staged, _ledger(_orders(spark, folder)), event_carry=("event_date",)))
    return reports.channel_attribution_health(classified.withColumnRenamed("event_event_date", "event_date"), ["event_date"])


def channel_health_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report after keeping one purchase per transaction id."""
    use_utc(spark)
    deduped = detect.dedupe_purchases(_staged_table(spark, folder, "channel_health_deduped"))
    return reports.channel_attribution_health(classify_integrity(reconcile(deduped, _ledger(_orders(spark, folder)))))


def channel_health_within_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report with the ±300-second band inside the join."""
    use_utc(spark)
    joined = reconcile_within(_staged_table(spark, folder, "channel_health_within_tolerance"), _ledger(_orders(spark, folder)), 300, "match")
    return reports.channel_attribution_health(classify_integrity(joined))


def _updated_orders(spark, folder, as_of=None, keep_original=False) -> DataFrame:
    return ledger_ops.apply_updates(
        _orders(spark, folder), tables.read_table(spark, folder, "order_updates"), as_of, keep_original
    )


def channel_health_restated(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report against the ledger after later refunds and voids."""
    use_utc(spark)
    ledger = _ledger(_updated_orders(spark, folder))
    return reports.channel_attribution_health(classify_integrity(reconcile(_staged_table(spark, folder, "channel_health_restated"), ledger)))


def channel_health_by_property(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report per web property."""
    use_utc(spark)
    staged = _staged_table(spark, folder, "channel_health_by_property", keep=("property_id",))
    classified = classify_integrity(reconcile(staged, _ledger(_orders(spark, folder)), event_carry=("property_id",)))
    return reports.channel_attribution_health(classified.withColumnRenamed("event_property_id", "property_id"), ["property_id"])


def currency_normalized_channel_health(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report with revenue converted to US dollars at the rate of the purchase day."""
    use_utc(spark)
    currency = {"currency": ("currency", "string_value")}
    staged = _staged_table(spark, folder, "currency_normalized_channel_health", extra_params=currency)
    classified = classify_integrity(reconcile(staged, _ledger(_orders(spark, folder)), event_carry=("currency",)))
    return attribution.channel_health_in_usd(classified, tables.read_table(spark, folder, "exchange_rates"))


def stripped_channel_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without campaign tags credited to the visitor's latest earlier channel, written as a table."""
    use_utc(spark)
    repaired = attribution.recover_stripped_channels(_events(spark, folder))
    return Workspace(spark, "stripped_channel_recovery").write(repaired, "repaired_purchases")


def verified_revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger revenue of verified orders by channel: first touch, last touch and equal shares.

    Fails if the credited revenue of a currency differs from that of its orders.
    """
    use_utc(spark)
    ws = Workspace(spark, "verified_revenue_attribution")
    staged = _staged(spark, folder, keep=("user_pseudo_id", "event_timestamp"))
    touches = ws.write(credit.channel_touches(_events(spark, folder)), "touches")
    orders = ws.write(credit.with_touch_summary(credit.verified_orders(staged, _updated_orders(spark, folder)), touches), "orders")
    credited = ws.write(credit.credit_channels(orders, touches), "credited")
    wrong = credit.unbalanced_currencies(credited, orders).first()
    if wrong is not None:
        raise ValueError(f"credited revenue differs from the orders' revenue: {wrong}")
    return credited


def suppressed_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Untracked orders with the channel known from their proxy hit or landing page, written as a table."""
    use_utc(spark)
    deliveries = tables.read_table(spark, folder, "deliveries")
    credited = untracked.credit_suppressed_orders(_staged(spark, folder), _orders(spark, folder), deliveries)
    return PublishedTables(spark, "suppressed_order_attribution").write(credited, "credited_orders")


def unidentified_purchase_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without a known order id paired with the untracked order that alone fits store, time and amount."""
    use_utc(spark)
    return untracked.match_unidentified_purchases(_events(spark, folder), _staged(spark, folder), _orders(spark, folder))


def revenue_mismatch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Verified pairs whose tracked revenue differs from the order total."""
    use_utc(spark)
    return reports.revenue_mismatch_pairs(_classified(spark, folder, "revenue_mismatch_pairs"))


def match_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of order creation delay after the purchase event."""
    use_utc(spark)
    return reports.match_latency_quantiles(reconcile(_staged_table(spark, folder, "match_latency_quantiles"), _ledger(_orders(spark, folder))))


def dropoff_by_referrer_host(spark: SparkSession, folder: str) -> DataFrame:
    """FM-02 drop-offs and their revenue per referrer host and day."""
    use_utc(spark)
    return reports.dropoff_by_referrer_host(detect.find_cross_domain_dropoff(_staged(spark, folder, extra_params=REFERRER)))


def late_reversal_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases verified against the exported ledger whose order a later update reversed."""
    use_utc(spark)
    updated = _updated_orders(spark, folder, keep_original=True)
    ledger = staging.parse_order_time(updated).select(
        "order_id", "total_price", "financial_status", "created_at_utc", "original_status", "last_updated_at"
    )
    joined = reconcile(_staged_table(spark, folder, "late_reversal_findings"), ledger, order_carry=("original_status", "last_updated_at"))
    return reports.late_reversals(classify_integrity(joined))


def duplicate_fire_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Extra purchase fires per channel and the revenue they double-count."""
    use_utc(spark)
    staged = _staged_table(spark, folder, "duplicate_fire_revenue")
    return reports.duplicate_fire_revenue(staged, detect.dedupe_purchases(staged))


def untracked_revenue_by_property(spark: SparkSession, folder: str) -> DataFrame:
    """Untracked orders and their value per property, day and currency."""
    use_utc(spark)
    orders = staging.parse_order_time(_orders(spark, folder))
    cols = ("order_id", "property_id", "currency", "total_price", "created_at_utc")
    suppressed = detect.find_suppressed_orders(_staged(spark, folder), orders, columns=cols)
    return reports.untracked_revenue_by_property(suppressed)


def fmea_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The five failure-mode detectors, their written findings, and modes ranked by risk priority."""
    use_utc(spark)
    ws = Workspace(spark, "fmea_detection")
    return jobs.fmea_detection(spark, _t(folder, "tracker_events"), _t(folder, "shop_orders"), _t(folder, "failure_modes"), ws)


def gated_kpi_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the channel report only when the count gate passes; otherwise record an alert."""
    use_utc(spark)
    ws = Workspace(spark, "gated_kpi_publication")
    return jobs.gated_publication(spark, _t(folder, "tracker_events"), _t(folder, "shop_orders"), ws)


def incremental_shard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every shard of the event table, one date per run, into an empty staged table."""
    use_utc(spark)
    ws = Workspace(spark, "incremental_shard_refresh")
    staged_path = ws.path("staged_purchases")
    # Stored by date, so that refreshing a shard reads that shard alone.
    events_path = ws.path("events")
    # Rows of a date meet in few tasks first, so a date has few files; large dates are split.
    _events(spark, folder).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(events_path)
    stored = tables.scan_events(spark, events_path)
    dates = sorted(r["event_date"] for r in stored.select("event_date").distinct().collect())
    spark.createDataFrame([], schemas.STAGED_PURCHASES).write.partitionBy("event_date").parquet(staged_path)
    # Each run replaces its own partition folder, so the per-date runs can proceed concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda d: jobs.refresh_shards(spark, events_path, staged_path, d, d), dates))
    return jobs.read_staged(spark, staged_path)


def order_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ledger rows split into valid rows and quarantined rows with the first rule they break."""
    use_utc(spark)
    return jobs.order_ingest(spark, _t(folder, "shop_orders"), Workspace(spark, "order_ingest"))


def ledger_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with each order's latest status change applied, written as a new table."""
    use_utc(spark)
    return jobs.ledger_upsert(spark, _t(folder, "shop_orders"), _t(folder, "order_updates"), PublishedTables(spark, "ledger_upsert"))


def ledger_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status and price as known at the end of the reporting month."""
    use_utc(spark)
    return _updated_orders(spark, folder, as_of=F.to_timestamp(F.lit(LEDGER_AS_OF + "Z"), "yyyy-MM-dd HH:mm:ssX"))


def reversal_maturity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's orders that is reversed within 1 to 30 days."""
    use_utc(spark)
    return ledger_ops.reversal_maturity(_orders(spark, folder), tables.read_table(spark, folder, "order_updates"))


# -- fault injection ------------------------------------------------------------------------

def _seed_keyed(spark, folder):
    return faults.keyed(_seed(spark, folder), materialize=True)


def impute_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible order prices for purchases without positive revenue."""
    use_utc(spark)
    df, key = _seed_keyed(spark, folder)
    return faults.impute_revenue(df, key).select("transaction_id", "ga4_revenue", "event_date", "event_timestamp_utc", "total_price")


def inject_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one in twenty seed purchases marked voided or refunded, reproducibly."""
    use_utc(spark)
    df, key = _seed_keyed(spark, folder)
    return faults.inject_reversals(df, key).select("transaction_id", "ga4_revenue", "event_date", "event_timestamp_utc", "financial_status")


def jitter_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Order times as purchase times plus a reproducible 0-299 second delay."""
    use_utc(spark)
    df, key = _seed_keyed(spark, folder)
    return faults.jitter_timestamps(df, key).select("transaction_id", "ga4_revenue", "event_date", "event_timestamp_utc", "created_at_utc")


def derive_matched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One matched ledger order per cleaned seed purchase."""
    use_utc(spark)
    return faults.derive_matched_orders(_seed(spark, folder))


def inject_untracked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Untracked paid orders making up 15% of the derived ledger."""
    use_utc(spark)
    return faults.inject_untracked_orders(spark, faults.derive_matched_orders(_seed(spark, folder)))


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The derived ledger in a reproducible random order, with positions."""
    use_utc(spark)
    ledger = checkpointed(faults.build_ledger(spark, _seed(spark, folder), with_key=True), "ledger")
    return faults.shuffle_rows(ledger, key_cols=[faults.ROW_KEY])


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and fault rates of the ledger derived from the seed."""
    use_utc(spark)
    return faults.ledger_summary(faults.build_ledger(spark, _seed(spark, folder)))


def fault_recovery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detectors scored against a ledger with known injected faults."""
    use_utc(spark)
    return jobs.fault_recovery(spark, _t(folder, "tracker_events"))


# -- delivery --------------------------------------------------------------------------------

def _deduped_deliveries(spark, folder) -> DataFrame:
    return detect.dedupe_deliveries(tables.read_table(spark, folder, "deliveries"))


def route_by_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Route deduplicated hits and write one folder per destination; returns the rows read back."""
    use_utc(spark)
    ws = Workspace(spark, "route_by_consent")
    routed = routing.route_by_consent(_deduped_deliveries(spark, folder)).drop("_anonymised")
    path = ws.path("routed")
    routed.write.partitionBy("destination").parquet(path)
    back = spark.read.schema(routed.schema).parquet(path)
    return back.select(*routing.ROUTED_COLUMNS)


def consent_routing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Routed hits and anonymised hits per property, day and destination."""
    use_utc(spark)
    return routing.consent_routing_summary(routing.route_by_consent(_deduped_deliveries(spark, folder)))


def consent_enforced_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events without the user ids that lacked full consent, written as a table partitioned by date."""
    use_utc(spark)
    scrubbed = consent.enforce_consent(_events(spark, folder), tables.read_table(spark, folder, "deliveries"))
    return PublishedTables(spark, "consent_enforced_events").write(scrubbed, "events", partition_by=("event_date",))


def browser_block_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of purchases that reached the proxy only through the server copy."""
    use_utc(spark)
    return routing.browser_block_rate(tables.read_table(spark, folder, "deliveries"))


def order_tracking_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every order id followed through the proxy and the analytics export, with the place that lost it."""
    use_utc(spark)
    deliveries = tables.read_table(spark, folder, "deliveries")
    return tracking.trace_orders(_orders(spark, folder), deliveries, _staged(spark, folder))


def conversion_adjustment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections for advertising conversions whose order was reversed or has another total, written as a table."""
    use_utc(spark)
    routed = routing.route_by_consent(_deduped_deliveries(spark, folder))
    adjustments = tracking.conversion_adjustments(routed, _updated_orders(spark, folder))
    return PublishedTables(spark, "conversion_adjustments").write(adjustments, "adjustments")


def shape_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Hits with allow-listed parameters and user properties and the IP redacted."""
    use_utc(spark)
    return routing.shape_payload(
        tables.read_table(spark, folder, "deliveries"), SHAPE_PARAMS, SHAPE_USER_PROPERTIES, redact_ip=True
    )


# -- streaming ------------------------------------------------------------------------------

def _stream(spark, folder, name, max_files=None):
    from reckon.streaming import read_stream

    # A stream takes a single file only as a match of a pattern; this one matches the table's path alone,
    # whether it is a file or a folder of part files.
    path = _t(folder, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schemas.TABLES[name], max_files_per_trigger=max_files)


def live_purchase_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the event table as a file stream into a checkpointed sink; returns the sink read back."""
    from reckon.streaming import purchase_stream, run_to_completion

    use_utc(spark)
    ws = Workspace(spark, "live_purchase_staging")
    run_to_completion(purchase_stream(_stream(spark, folder, "tracker_events"), ws.path("staged"), ws.path("checkpoint")))
    return spark.read.schema(schemas.STAGED_PURCHASES).parquet(ws.path("staged"))


def live_delivery_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated proxy hits on the live feed; returns the checkpointed sink read back."""
    from reckon.streaming import run_to_completion
    from reckon.streaming.jobs import dedupe_sink, read_deduped

    use_utc(spark)
    ws = Workspace(spark, "live_delivery_dedupe")
    run_to_completion(dedupe_sink(_stream(spark, folder, "deliveries"), ws.path("deduped"), ws.path("checkpoint")))
    return read_deduped(spark, ws.path("deduped"))


def live_delivery_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and route live hits into one folder per destination; returns the folders read back."""
    from reckon.streaming import route_stream, run_to_completion

    use_utc(spark)
    ws = Workspace(spark, "live_delivery_routing")
    run_to_completion(route_stream(_stream(spark, folder, "deliveries"), ws.path("routed"), ws.path("checkpoint")))
    routed = spark.read.parquet(ws.path("routed"))
    return routed.select(*routing.ROUTED_COLUMNS)


def intraday_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of the live feed, each replaced by its row in the final daily shards once that has come."""
    from reckon.streaming import run_to_completion
    from reckon.streaming.merge import merge_sink, read_merged

    use_utc(spark)
    ws = Workspace(spark, "intraday_daily_merge")
    live, daily = _stream(spark, folder, "deliveries"), _stream(spark, folder, "tracker_events")
    run_to_completion(merge_sink(live, daily, ws.path("purchases"), ws.path("checkpoint")))
    return read_merged(spark, ws.path("purchases"))


# -- data-quality monitors --------------------------------------------------------------------

def suppression_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of untracked orders per property, with an alert when it rises above the week before."""
    use_utc(spark)
    return tracking.suppression_drift(_staged(spark, folder), _orders(spark, folder))


def order_update_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders changed twice at the same instant with different statuses."""
    use_utc(spark)
    return ledger_ops.update_conflicts(tables.read_table(spark, folder, "order_updates"))


def repeated_param_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Events per shard whose parameter bag repeats a key."""
    use_utc(spark)
    return staging.repeated_param_keys(_events(spark, folder))

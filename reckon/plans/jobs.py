"""Batch jobs that read, materialise and publish, as a data team schedules them.

Each job takes input paths and a place for the tables it writes: a
:class:`reckon.session.Workspace` of this run, or :class:`reckon.session.PublishedTables`,
whose tables each run replaces.  Written tables are read back before the next step, which
cuts the lineage (a lost executor recomputes from the stored table, not from
the raw events) and lets several reports share one stored join.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators import detect, faults, ledger as ledger_ops, reports
from reckon.operators.reconcile import classify_integrity, reconcile
from reckon.operators.staging import STAGED_COLUMNS, clean_seed, stage_purchases
from reckon.session import PublishedTables, Workspace, checkpointed
from reckon.sources import tables


def channel_reconciliation(
    spark: SparkSession,
    events_path: str,
    orders_path: str,
    ws: Workspace | PublishedTables,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Stage purchases, reconcile with the ledger, label rows and report per channel.

    Writes ``staged_purchases`` and ``reconciled`` (each replacing its
    previous version), publishes the row-level and channel reports as
    temporary views, and returns the channel report.
    """
    events = tables.scan_events(spark, events_path, start, end)
    staged = ws.write(stage_purchases(events), "staged_purchases")
    ledger = tables.read_ledger(spark, orders_path)
    joined = ws.write(reconcile(staged, ledger), "reconciled")
    classified = classify_integrity(joined)
    health = reports.channel_attribution_health(classified)
    tables.register_views(classified, health)
    return health


def gated_publication(spark: SparkSession, events_path: str, orders_path: str, ws: Workspace, threshold: float = 2) -> DataFrame:
    """Publish the channel report only when event and order counts agree within ``threshold`` percent.

    Writes ``channel_report`` when publishable, otherwise an ``alerts`` row.
    Returns the gate row with the number of published report rows.
    """
    events = tables.scan_events(spark, events_path)
    staged = ws.write(stage_purchases(events), "staged_purchases")
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(orders_path)
    gate = ws.write(reports.divergence_gate(staged, orders, threshold), "gate")
    row = gate.first()
    if row["publishable"]:
        ledger = tables.ledger_from_orders(orders)
        classified = classify_integrity(reconcile(staged, ledger))
        report = ws.write(reports.channel_attribution_health(classified), "channel_report")
        published = report.count()
    else:
        ws.write(gate.withColumn("raised_at", F.current_timestamp()), "alerts")
        published = 0
    return gate.withColumn("channel_rows", F.lit(published).cast("long"))


def fmea_detection(spark: SparkSession, events_path: str, orders_path: str, register_path: str, ws: Workspace,
                   domains=("google.com",)) -> DataFrame:
    """Run the five failure-mode detectors, write each finding set, rank modes by risk priority."""
    events = tables.scan_events(spark, events_path)
    staged = ws.write(
        stage_purchases(events, extra_params={"page_referrer": ("page_referrer", "string_value")}),
        "staged_purchases",
    )
    plain = staged.select(*STAGED_COLUMNS)
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(orders_path)
    findings = {
        "FM-01": detect.find_suppressed_orders(plain, orders),
        "FM-02": detect.find_cross_domain_dropoff(staged, domains),
        "FM-03": detect.find_phantom_purchases(plain, orders),
        "FM-04": detect.find_stripped_utm(plain),
        "FM-05": detect.find_duplicate_fires(plain),
    }
    # The five finding sets are independent jobs; write them concurrently.
    with ThreadPoolExecutor(max_workers=len(findings)) as pool:
        written = dict(zip(findings, pool.map(
            lambda item: ws.write(item[1], "findings_" + item[0].replace("-", "").lower()), findings.items()
        )))
    counts = None
    for mode, df in written.items():
        c = df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(mode).alias("mode_id"), "findings")
        counts = c if counts is None else counts.unionByName(c)
    register = spark.read.schema(schemas.FAILURE_MODES).parquet(register_path)
    return reports.rank_failure_modes(counts, register)


def _dates(start: str, end: str) -> list[str]:
    a = dt.datetime.strptime(start, "%Y%m%d").date()
    b = dt.datetime.strptime(end, "%Y%m%d").date()
    return [(a + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def refresh_shards(spark: SparkSession, events_path: str, staged_path: str, start: str, end: str) -> None:
    """Re-stage purchases of shards ``start..end`` and replace only those partitions.

    The staged table is partitioned by ``event_date``.  Dates in range that
    now have purchases are replaced by a dynamic partition overwrite; dates in
    range without purchases are overwritten with an empty partition.
    """
    staged = stage_purchases(tables.scan_events(spark, events_path, start, end))
    if start == end:
        # One shard: overwrite its partition folder directly, empty or not, in one job.
        staged.drop("event_date").write.mode("overwrite").parquet(f"{staged_path}/event_date={start}")
        return
    present = {r["event_date"] for r in staged.select("event_date").distinct().collect()}
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(staged_path)
    )
    empty = spark.createDataFrame([], schemas.STAGED_PURCHASES).drop("event_date")
    for d in _dates(start, end):
        if d not in present:
            empty.write.mode("overwrite").parquet(f"{staged_path}/event_date={d}")


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    return spark.read.schema(schemas.STAGED_PURCHASES).parquet(staged_path).select(*STAGED_COLUMNS)


def order_ingest(spark: SparkSession, orders_path: str, ws: Workspace) -> DataFrame:
    """Validate raw ledger rows: clean rows to ``ledger``, failing rows to ``quarantine``."""
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(orders_path)
    checked = ledger_ops.validate_orders(orders)
    good = ws.write(checked.where(F.col("valid")), "ledger")
    bad = ws.write(checked.where(~F.col("valid")), "quarantine")
    return good.unionByName(bad)


def ledger_upsert(spark: SparkSession, orders_path: str, updates_path: str, ws: Workspace | PublishedTables) -> DataFrame:
    """Merge later status changes into the ledger and write it, replacing the previous version."""
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(orders_path)
    updates = spark.read.schema(schemas.ORDER_UPDATES).parquet(updates_path)
    return ws.write(ledger_ops.apply_updates(orders, updates), "ledger")


def setpoint_ledger(spark: SparkSession, seed_csv_path: str, ws: Workspace,
                    suppress_rate: float = faults.SUPPRESS_RATE, reverse_rate: float = faults.REVERSE_RATE,
                    seed: int = faults.SEED) -> DataFrame:
    """Derive a ledger with injected faults from a headed seed CSV.

    Writes the ledger as headed CSV (``ledger_csv``) and its
    ``ledger_summary`` table; returns the ledger read back from the CSV.
    """
    cleaned = clean_seed(tables.read_seed_csv(spark, seed_csv_path))
    ledger = ws.write(faults.build_ledger(spark, cleaned, None, suppress_rate, reverse_rate, seed, with_key=True), "ledger")
    csv_path = ws.path("ledger_csv")
    tables.write_ledger_csv(ledger.drop(faults.ROW_KEY), csv_path, mode="overwrite")
    written = tables.read_ledger(spark, csv_path, fmt="csv")
    ws.write(faults.ledger_summary(written), "ledger_summary")
    return written


def fault_recovery(spark: SparkSession, events_path: str, seed: int = faults.SEED) -> DataFrame:
    """Build a faulted ledger from deduplicated purchases and count what the detectors recover."""
    deduped = checkpointed(detect.dedupe_purchases(stage_purchases(tables.scan_events(spark, events_path))), "deduped_purchases")
    n = deduped.count()
    # The reconciliation reads the ledger in three branches; store it once.
    ledger = checkpointed(faults.build_ledger(spark, deduped, ["transaction_id"], seed=seed), "ledger")
    classified = classify_integrity(reconcile(deduped, ledger))
    s = F.col("integrity_status")
    from reckon.operators.reconcile import FM01, FM03, FM05, VERIFIED

    counts = classified.agg(
        F.count_if(s == F.lit(FM03)).alias("detected_fm03"),
        F.count_if(s == F.lit(FM01)).alias("detected_fm01"),
        F.count_if(s == F.lit(FM05)).alias("detected_fm05"),
        F.count_if(s == F.lit(VERIFIED)).alias("verified"),
    )
    return counts.select(
        F.lit(n).cast("long").alias("purchases"),
        F.lit(int(faults.Fraction(str(faults.REVERSE_RATE)) * n)).cast("long").alias("injected_reversals"),
        "detected_fm03",
        F.lit(faults.untracked_count(n)).cast("long").alias("injected_untracked"),
        "detected_fm01",
        "detected_fm05",
        "verified",
    )

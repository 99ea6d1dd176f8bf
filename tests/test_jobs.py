"""The scheduled jobs write, publish and replace what they promise."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators.staging import stage_purchases
from reckon.plans import jobs
from reckon.session import PublishedTables, Workspace
from reckon.sources.tables import read_seed_csv, table_path, write_seed_csv
from tests.compare import norm


def _bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_channel_job_writes_tables_and_views(spark, small_dir):
    ws = Workspace(spark, "test_channel_job")
    report = jobs.channel_reconciliation(spark, table_path(small_dir, "tracker_events"), table_path(small_dir, "shop_orders"), ws)
    rows = report.collect()
    assert rows
    assert spark.read.parquet(ws.path("staged_purchases")).count() > 0
    assert spark.read.parquet(ws.path("reconciled")).count() >= spark.read.parquet(ws.path("staged_purchases")).count()
    assert spark.table("channel_attribution_health").count() == len(rows)
    assert "integrity_status" in spark.table("reconciled_orders").columns


def test_shard_range_restricts_the_scan(spark, small_dir):
    ws = Workspace(spark, "test_channel_range")
    events = table_path(small_dir, "tracker_events")
    jobs.channel_reconciliation(spark, events, table_path(small_dir, "shop_orders"), ws, "20250305", "20250310")
    dates = {r.event_date for r in spark.read.parquet(ws.path("staged_purchases")).select("event_date").distinct().collect()}
    assert dates and all("20250305" <= d <= "20250310" for d in dates)


def test_gate_withholds_the_report_on_divergence(spark, small_dir):
    ws = Workspace(spark, "test_gate")
    events, orders = table_path(small_dir, "tracker_events"), table_path(small_dir, "shop_orders")
    strict = jobs.gated_publication(spark, events, orders, ws, threshold=0).first()
    if strict.events != strict.orders:
        assert strict.alert and strict.channel_rows == 0
        assert spark.read.parquet(ws.path("alerts")).count() == 1
    lenient = jobs.gated_publication(spark, events, orders, Workspace(spark, "test_gate2"), threshold=1000).first()
    assert lenient.publishable and lenient.channel_rows > 0


def test_shard_refresh_replaces_only_its_range(spark, small_dir, tmp_path):
    events = table_path(small_dir, "tracker_events")
    staged = str(tmp_path / "staged")
    spark.createDataFrame([], schemas.STAGED_PURCHASES).write.partitionBy("event_date").parquet(staged)
    jobs.refresh_shards(spark, events, staged, "20250301", "20250331")
    full = stage_purchases(spark.read.schema(schemas.TRACKER_EVENTS).parquet(events))
    expected_in_march = full.where(F.col("event_date").between("20250301", "20250331"))
    assert _bag(jobs.read_staged(spark, staged)) == _bag(expected_in_march)
    # A made-up stale row in a date that has no purchases is cleared by refreshing that date.
    stale = spark.createDataFrame([("X", 1, "20250302", None, None, None, None, None, None)], schemas.STAGED_PURCHASES)
    stale.drop("event_date").write.mode("append").parquet(os.path.join(staged, "event_date=20250302"))
    has_purchases = expected_in_march.where(F.col("event_date") == "20250302").count() > 0
    jobs.refresh_shards(spark, events, staged, "20250302", "20250302")
    after = jobs.read_staged(spark, staged)
    assert after.where(F.col("transaction_id") == "X").count() == 0
    assert (after.where(F.col("event_date") == "20250302").count() > 0) == has_purchases
    # Rerunning a range gives the same table.
    jobs.refresh_shards(spark, events, staged, "20250305", "20250307")
    assert _bag(jobs.read_staged(spark, staged)) == _bag(expected_in_march)


def test_upsert_is_idempotent(spark, odd_dir):
    from reckon.operators.ledger import apply_updates

    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(table_path(odd_dir, "shop_orders"))
    updates = spark.read.schema(schemas.ORDER_UPDATES).parquet(table_path(odd_dir, "order_updates"))
    once = apply_updates(orders, updates)
    twice = apply_updates(once.drop("last_updated_at"), updates)
    assert _bag(once) == _bag(twice)
    assert once.count() == orders.count()


def test_ingest_splits_every_row(spark, odd_dir):
    ws = Workspace(spark, "test_ingest")
    out = jobs.order_ingest(spark, table_path(odd_dir, "shop_orders"), ws)
    good = spark.read.parquet(ws.path("ledger")).count()
    bad = spark.read.parquet(ws.path("quarantine")).count()
    assert good + bad == out.count() == spark.read.parquet(table_path(odd_dir, "shop_orders")).count()


def test_csv_round_trips_keep_microseconds_and_padding(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from reckon.sources.tables import read_ledger, read_seed_csv, write_ledger_csv, write_seed_csv

    # Made-up ledger rows with sub-second times and a NULL time.
    ledger = spark.createDataFrame(
        [
            ("A1", Decimal("12.50"), "paid", dt.datetime(2025, 3, 1, 10, 0, 0, 123456), True),
            ("GHOST_0000", Decimal("15.00"), "paid", None, False),
        ],
        schemas.LEDGER,
    )
    path = str(tmp_path / "ledger_csv")
    write_ledger_csv(ledger, path)
    assert _bag(read_ledger(spark, path, fmt="csv")) == _bag(ledger)

    # Made-up seed rows: padded and multi-line ids, blank and missing values, padded header names.
    seed = spark.createDataFrame(
        [("\tT1 ", " 75 ", "20250301", "2025-03-01 10:00:00.5+00:00"), ("T2\n", "", "20250301", None), (" ", None, "20250301", "junk")],
        "` transaction_id ` string, ` ga4_revenue` string, `event_date ` string, event_timestamp_utc string",
    )
    seed_path = str(tmp_path / "seed_csv")
    write_seed_csv(seed, seed_path)
    back = read_seed_csv(spark, seed_path)
    assert back.columns == ["transaction_id", "ga4_revenue", "event_date", "event_timestamp_utc"]
    got = {r.transaction_id for r in back.collect()}
    assert {"\tT1 ", "T2\n", " "} <= got


def test_published_tables_have_one_current_version(spark, tmp_path):
    """A second run replaces the table for all who look it up, and leaves earlier readers their version."""
    first = PublishedTables(spark, "test_published", str(tmp_path))
    with pytest.raises(LookupError):
        first.read("report")
    first.write(spark.range(5).toDF("n"), "report")
    opened = first.read("report")
    second = PublishedTables(spark, "test_published", str(tmp_path))
    replaced = second.write(first.read("report").where("n > 2"), "report")
    assert sorted(r.n for r in replaced.collect()) == [3, 4]
    assert sorted(r.n for r in first.read("report").collect()) == [3, 4]
    assert opened.count() == 5 and len(first.superseded("report")) == 1


def test_failed_run_leaves_the_published_table(spark, tmp_path):
    published = PublishedTables(spark, "test_failed", str(tmp_path))
    published.write(spark.range(3).toDF("n"), "report")
    with pytest.raises(Exception, match="made to fail"):
        published.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("n")), "report")
    assert published.read("report").count() == 3


def test_scheduled_reports_replace_their_tables(spark, small_dir, tmp_path):
    from reckon.plans import queries

    for query, job, name in (
        (queries.channel_reconciliation_batch, "channel_reconciliation", "reconciled"),
        (queries.ledger_status_upsert, "ledger_upsert", "ledger"),
        (queries.conversion_adjustment_feed, "conversion_adjustments", "adjustments"),
    ):
        published = PublishedTables(spark, job)
        query(spark, small_dir)
        before, versions = _bag(published.read(name)), len(published.superseded(name))
        query(spark, small_dir)
        assert _bag(published.read(name)) == before and len(published.superseded(name)) == versions + 1


def test_seed_file_can_be_shared_by_tasks(spark, tmp_path):
    path = str(tmp_path / "seed")
    rows = spark.range(5000).selectExpr("string(id) as transaction_id", "repeat('7', 50) as ga4_revenue").coalesce(1)
    write_seed_csv(rows, path)
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        shared, whole = read_seed_csv(spark, path, multiline=False), read_seed_csv(spark, path)
        assert shared.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert _bag(shared) == _bag(whole) == _bag(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)

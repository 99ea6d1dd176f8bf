"""The hand-built case pins labels, channel measures, detectors and the balance."""

import pytest
from pyspark.sql import functions as F

from reckon.operators import detect, reports
from reckon.operators.reconcile import FM01, FM03, FM05, VERIFIED, classify_integrity, reconcile, reconcile_within
from reckon.operators.staging import stage_purchases
from tests import golden


@pytest.fixture(scope="module")
def staged(spark):
    return stage_purchases(golden.events_df(spark))


@pytest.fixture(scope="module")
def classified(spark, staged):
    return classify_integrity(reconcile(staged, golden.ledger_df(spark)))


def test_labels(classified):
    got = sorted((r.ga4_transaction_id or r.shopify_order_id or "-", r.integrity_status, r.revenue_delta) for r in classified.collect())
    assert got == sorted([
        ("T1", VERIFIED, 0.0), ("T2", FM03, 0.0), ("T3", VERIFIED, 75.5), ("T4", FM05, -80.0),
        ("T5", VERIFIED, 0.0), ("T5", VERIFIED, 0.0), ("T6", VERIFIED, 5.0), ("T7", FM03, 0.0),
        ("T8", VERIFIED, 60.0), ("G1", FM01, 15.25), ("G2", FM01, 10.0), ("-", VERIFIED, 5.0),
    ])


def test_channel_report(classified):
    rows = [tuple(r) for r in reports.channel_attribution_health(classified).collect()]
    assert rows == [
        ("google", "cpc", "brand", 3, 180.0, 1, 80.0, 44.44),
        ("(not set)", "(not set)", "(not set)", 2, 80.0, 2, 0.0, 0.0),
        ("direct", "none", "not set", 2, 100.0, 3, 0.0, 0.0),
    ]


def test_detectors(spark, staged):
    ledger = golden.ledger_df(spark)
    assert detect.find_stripped_utm(staged).count() == 5
    fires = detect.find_duplicate_fires(staged).collect()
    assert [(r.transaction_id, r.fire_count) for r in fires] == [("T5", 2)]
    gate = reports.divergence_gate(staged, ledger).first()
    assert (gate.events, gate.orders, gate.alert, gate.publishable) == (9, 9, False, True)


def test_record_balance_exposes_fan_out(spark, classified):
    row = reports.record_balance(golden.ledger_df(spark), classified).first()
    assert (row.records_in, row.records_out, row.accumulated, row.lost, row.residual) == (10, 6, 2, 3, -1)


def test_tolerance_edges(spark, staged):
    flagged = reconcile_within(staged, golden.ledger_df(spark), 300, "flag")
    flags = {r.ga4_transaction_id: r.within_tolerance for r in flagged.where(F.col("ga4_transaction_id").isin("T1", "T6")).collect()}
    assert flags == {"T1": True, "T6": False}
    matched = reconcile_within(staged, golden.ledger_df(spark), 300, "match")
    t6 = sorted(r.join_bucket for r in matched.collect() if "T6" in (r.ga4_transaction_id, r.shopify_order_id))
    assert t6 == ["ga4_only", "shopify_only"]


def test_dedupe_keeps_earliest_fire_and_is_idempotent(staged):
    once = detect.dedupe_purchases(staged)
    t5 = once.where(F.col("transaction_id") == "T5").collect()
    assert len(t5) == 1 and t5[0].event_timestamp_utc.second == 0
    twice = detect.dedupe_purchases(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_over_attribution_total(classified):
    row = reports.over_attribution_total(classified).first()
    assert (row.ga4_reported_conversions, row.ga4_reported_revenue, row.true_conversions, row.phantom_revenue_leak) == (7, 360.0, 7, 80.0)
    assert row.over_attribution_error_pct == 22.22


def test_leak_rates_by_hour_and_cutover(classified):
    import datetime as dt

    hourly = {r.period_start.hour: r.rows for r in reports.leak_rate_by_period(classified, period="1 hour").collect()}
    assert hourly == {10: 7, 11: 2, 12: 3}
    split = {r.period: (r.rows, r.fm01) for r in reports.leak_rate_by_period(classified, cutover=dt.datetime(2021, 1, 5, 11, 30)).collect()}
    assert split == {"before": (9, 0), "after": (3, 2)}


def test_event_time_shift(spark):
    from reckon.operators.staging import shift_event_time

    df = golden.events_df(spark).limit(1)
    fixed = shift_event_time(df, offset_hours=4).first().event_timestamp_utc
    zoned = shift_event_time(df, zone="America/Toronto").first().event_timestamp_utc
    plain = shift_event_time(df).first().event_timestamp_utc
    assert (fixed - plain).total_seconds() == 4 * 3600
    assert (zoned - plain).total_seconds() == 5 * 3600

"""Odd inputs: NULL and empty bags, repeated keys, padded ids, bad text, empty tables, gate edges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators import reports
from reckon.operators.staging import clean_seed, extract_params, stage_purchases


def _ev(params, name="purchase", ts=1_700_000_000_000_000):
    return ("20231114", ts, name, params, "u", None, 1, None, None)


def test_parameter_bag_edges(spark):
    rows = [
        _ev(None),
        _ev([]),
        # A key repeated within one event: the first entry wins.
        _ev([("transaction_id", ("A", None, None)), ("value", (None, 5, None)), ("value", (None, 7, None))]),
        _ev([("transaction_id", ("  B ", None, None)), ("value", (None, None, 9.5))]),
        _ev([("transaction_id", ("", None, None))]),
        _ev([("transaction_id", ("C", None, None))], name="Purchase"),
        _ev([("transaction_id", (None, 3, None))]),
    ]
    staged = stage_purchases(spark.createDataFrame(rows, schemas.TRACKER_EVENTS)).collect()
    assert sorted((r.transaction_id, r.ga4_revenue) for r in staged) == [("", None), ("  B ", None), ("A", 5)]
    assert all(r.session_source is None for r in staged)


def test_strict_extraction_fails_on_repeated_key(spark):
    repeated = spark.createDataFrame(
        [_ev([("value", (None, 1, None)), ("value", (None, 2, None))]), _ev(None)], schemas.TRACKER_EVENTS
    )
    lenient = extract_params(repeated).collect()
    assert sorted(r.repeated_keys for r in lenient) == [0, 1]
    with pytest.raises(PySparkException):
        extract_params(repeated, strict=True).collect()
    clean = spark.createDataFrame([_ev([("value", (None, 1, None))])], schemas.TRACKER_EVENTS)
    assert extract_params(clean, strict=True).count() == 1


def test_seed_cleaning(spark):
    # Made-up seed rows with the kinds of damage a text export carries.
    rows = [
        ("\tT1 ", "75", "20250301", "2025-03-01 10:00:00.123456+00:00"),
        ("T2", " 75 ", "20250301", "2025-03-01T10:00:00Z"),
        ("T3", "abc", "20250301", "junk"),
        ("T4", "NaN", "20250301", "2025-02-30 10:00:00"),
        ("T5", "-12", "20250301", "2025-03-01 10:00:00.5"),
        ("T6", "0", "20250301", ""),
        ("   ", "49.5", "20250301", "2025-03-01 10:00:00"),
        ("", "1", "20250301", "2025-03-01 10:00:00"),
        (None, "1", "20250301", "2025-03-01 10:00:00"),
        ("T7", "Infinity", "20250301", "2025-03-01 10:00:00+01:00"),
    ]
    out = {r.transaction_id: r for r in clean_seed(spark.createDataFrame(rows, schemas.PURCHASE_SEED)).collect()}
    assert set(out) == {"T1", "T2", "T3", "T4", "T5", "T6", "", "T7"}
    assert out["T1"].ga4_revenue == 75.0 and out["T1"].event_timestamp_utc == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert out["T2"].ga4_revenue == 75.0 and out["T2"].event_timestamp_utc == dt.datetime(2025, 3, 1, 10)
    assert out["T3"].ga4_revenue is None and out["T3"].event_timestamp_utc is None
    assert out["T4"].ga4_revenue is None and out["T4"].event_timestamp_utc is None
    assert out["T5"].ga4_revenue == -12.0 and out["T5"].event_timestamp_utc == dt.datetime(2025, 3, 1, 10, 0, 0, 500000)
    assert out["T6"].ga4_revenue == 0.0 and out["T6"].event_timestamp_utc is None
    assert out[""].ga4_revenue == 49.5
    assert out["T7"].ga4_revenue is None and out["T7"].event_timestamp_utc is None


def _orders(spark, n):
    rows = [(f"O{i}", f"#{i}", 1, Decimal("1.00"), "USD", "paid", "2025-03-01T00:00:00Z", "web", None) for i in range(n)]
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def _purchases(spark, n):
    rows = [(f"O{i}", 1, "20250301", dt.datetime(2025, 3, 1), None, None, None, None, None) for i in range(n)]
    return spark.createDataFrame(rows, schemas.STAGED_PURCHASES)


@pytest.mark.parametrize("events,orders,alert,pct", [(102, 100, False, 2.0), (103, 100, True, 3.0), (98, 100, False, 2.0),
                                                     (0, 0, False, None), (1, 0, True, None), (0, 3, True, 100.0)])
def test_divergence_gate_edges(spark, events, orders, alert, pct):
    row = reports.divergence_gate(_purchases(spark, events), _orders(spark, orders)).first()
    assert (row.events, row.orders, row.alert, row.publishable, row.divergence_pct) == (events, orders, alert, not alert, pct)


def test_reports_on_empty_input(spark):
    from reckon.operators.reconcile import classify_integrity, reconcile
    from reckon.sources.tables import ledger_from_orders

    classified = classify_integrity(reconcile(_purchases(spark, 0), ledger_from_orders(_orders(spark, 0))))
    assert reports.channel_attribution_health(classified).count() == 0
    assert reports.integrity_summary(classified).count() == 0
    total = reports.over_attribution_total(classified).first()
    assert total.ga4_reported_conversions == 0 and total.ga4_reported_revenue is None and total.over_attribution_error_pct is None


def test_local_wall_time_across_daylight_saving(spark):
    from reckon.functions.timeparse import from_micros, wall_time_in_zone

    def micros(s):
        return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    rows = [
        (micros("2025-03-09T02:30:00"), "America/Toronto"),  # skipped hour: offset before the change
        (micros("2025-11-02T01:30:00"), "America/Toronto"),  # repeated hour: the earlier instant
        (micros("2025-03-30T01:30:00"), "Europe/London"),
        (micros("2025-03-09T12:00:00"), "America/Toronto"),
    ]
    df = spark.createDataFrame(rows, "us long, tz string")
    got = [r.t for r in df.select(wall_time_in_zone(from_micros("us"), F.col("tz")).alias("t")).collect()]
    assert got == [
        dt.datetime(2025, 3, 9, 7, 30),
        dt.datetime(2025, 11, 2, 5, 30),
        dt.datetime(2025, 3, 30, 1, 30),
        dt.datetime(2025, 3, 9, 16, 0),
    ]

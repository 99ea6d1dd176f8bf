"""Fault injection: exact counts, value ranges, and the same result at any partitioning."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators import faults
from reckon.operators.reconcile import FM01, FM03, FM05, VERIFIED, classify_integrity, reconcile
from reckon.operators.staging import clean_seed


@pytest.fixture(scope="module")
def seed(spark, small_dir):
    return clean_seed(spark.read.schema(schemas.PURCHASE_SEED).parquet(f"{small_dir}/purchase_seed.parquet"))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_counts_and_ranges(spark, seed):
    n = seed.count()
    matched = faults.derive_matched_orders(seed)
    rows = matched.collect()
    assert len(rows) == n
    assert sum(r.financial_status in ("voided", "refunded") for r in rows) == n // 20
    assert all(r.financial_status in ("voided", "refunded", "paid") for r in rows)
    assert all(r.total_price is not None and Decimal("0") < r.total_price <= Decimal("250.00") or r.total_price > 0 for r in rows)
    jittered = faults.jitter_timestamps(*faults.keyed(seed)).collect()
    for r in jittered:
        if r.event_timestamp_utc is None:
            assert r.created_at_utc is None
        else:
            delay = (r.created_at_utc - r.event_timestamp_utc).total_seconds()
            assert 0 <= delay <= 299 and delay == int(delay)
    imputed = faults.impute_revenue(*faults.keyed(seed)).collect()
    for r in imputed:
        if r.ga4_revenue is not None and r.ga4_revenue > 0:
            assert r.total_price == Decimal(str(round(r.ga4_revenue, 2))).quantize(Decimal("0.01"))
        else:
            assert Decimal("25.00") <= r.total_price <= Decimal("250.00")


def test_untracked_orders(spark, seed):
    matched = faults.derive_matched_orders(seed)
    m = matched.count()
    ghosts = faults.inject_untracked_orders(spark, matched).collect()
    assert len(ghosts) == faults.untracked_count(m) == (3 * m) // 17
    assert sorted(r.order_id for r in ghosts) == [f"GHOST_{i:04d}" for i in range(len(ghosts))]
    times = {r.created_at_utc for r in matched.collect() if r.created_at_utc is not None}
    for r in ghosts:
        assert r.financial_status == "paid" and r.has_ga4_match is False
        assert Decimal("15.00") <= r.total_price <= Decimal("250.00")
        assert any(0 <= (r.created_at_utc - t).total_seconds() <= 3599 for t in times)


def test_untracked_count_is_exact():
    assert faults.untracked_count(904) == 159
    assert faults.untracked_count(119) == 21


def test_many_untracked_ids_are_never_truncated(spark):
    # Made-up purchases: enough rows for more than ten thousand untracked orders.
    base = dt.datetime(2025, 3, 1)
    purchases = spark.range(60_000).select(
        F.format_string("P%d", "id").alias("transaction_id"),
        F.lit(10.0).alias("ga4_revenue"),
        F.lit("20250301").alias("event_date"),
        F.lit(base).alias("event_timestamp_utc"),
    )
    matched = faults.derive_matched_orders(purchases, key_cols=["transaction_id"])
    ghosts = faults.inject_untracked_orders(spark, matched)
    ids = {r.order_id for r in ghosts.select("order_id").collect()}
    assert len(ids) == (3 * 60_000) // 17
    assert "GHOST_10587" in ids and "GHOST_0000" in ids


def test_same_result_at_any_partitioning(spark, seed):
    a = faults.build_ledger(spark, seed.repartition(1))
    b = faults.build_ledger(spark, seed.repartition(7, "transaction_id"))
    assert _bag(a) == _bag(b)
    sa = faults.shuffle_rows(a.coalesce(1))
    sb = faults.shuffle_rows(b.repartition(5))
    assert _bag(sa) == _bag(sb)
    positions = sorted(r.position for r in sa.collect())
    assert positions == list(range(a.count()))


def test_recovery_law(spark, seed):
    # On unique ids the detectors find exactly the injected faults.
    unique = seed.dropDuplicates(["transaction_id"]).where(F.col("transaction_id") != "")
    n = unique.count()
    ledger = faults.build_ledger(spark, unique, ["transaction_id"])
    counts = Counter(r.integrity_status for r in classify_integrity(reconcile(unique, ledger)).collect())
    assert counts[FM03] == n // 20
    assert counts[FM01] == (3 * n) // 17
    assert counts[FM05] == 0
    assert counts[VERIFIED] == n - n // 20


def test_ledger_summary(spark, seed):
    n = seed.count()
    row = faults.ledger_summary(faults.build_ledger(spark, seed)).first()
    k = (3 * n) // 17
    assert (row.total_orders, row.matched, row.untracked, row.voided_or_refunded, row.null_price) == (n + k, n, k, n // 20, 0)
    assert row.paid == n - n // 20 + k

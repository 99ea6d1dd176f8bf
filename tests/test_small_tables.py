"""Queries over four small tables with answers worked out by hand; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from reckon import schemas
from reckon.plans.catalog import BATCH_QUERIES
from tests.test_attribution_and_tracking import START, _event
from tests.test_credit_and_consent import _rows

MINUTE = 60_000_000
DAY = dt.date(2021, 1, 5)
TEN = dt.datetime(2021, 1, 5, 10)
REVERSED_AT = dt.datetime(2021, 1, 7, 9)
BRAND = dict(value=100, utm_source="google", utm_medium="cpc", utm_campaign="brand", page_referrer="https://www.google.com/search?q=1")


def _order(order_id, price, status="paid", created="2021-01-05T10:00:30Z", currency="EUR"):
    return dict(order_id=order_id, property_id=1, total_price=price and Decimal(price), currency=currency, financial_status=status, created_at=created)


def _hit(event_id, name, transport, ad, analytics):
    return dict(event_id=event_id, event_name=name, transport=transport, ad_storage=ad, analytics_storage=analytics,
                property_id=1, received_at=TEN, event_timestamp=START)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    late = ("20210107", *_event(START, "purchase", "b", transaction_id="T2", value=50)[1:])
    events = [
        _event(START, "purchase", "a", transaction_id="T1", page_location="https://me@shop.example:80/cart/?x#y", **BRAND),
        _event(START + MINUTE, "purchase", "a", transaction_id="T1", **BRAND),
        late,
        _event(START, "page_view", "b", page_location="android-app://com.shop"),
        _event(START, "purchase", "c", transaction_id="T3", page_referrer="google.com"),
    ]
    tables = {
        "tracker_events": spark.createDataFrame(events, schemas.TRACKER_EVENTS),
        "shop_orders": _rows(
            spark, schemas.SHOP_ORDERS, _order("T1", "90.00"), _order("T2", "50.00"), _order("T3", "-5.00", "Paid"), _order("L1", "20.00"),
            _order("L1", "20.00"), _order("L2", None, created="junk"), _order("L3", "1.00", " paid", currency="USD"), _order(" ", "2.00"), _order("T4", None)),
        "order_updates": _rows(
            spark, schemas.ORDER_UPDATES,
            dict(update_id=1, order_id="T1", financial_status="refunded", updated_at=REVERSED_AT),
            dict(update_id=2, order_id="T2", financial_status="paid", total_price=Decimal("55.00"), updated_at=REVERSED_AT),
            dict(update_id=3, order_id="L1", financial_status="voided", updated_at=dt.datetime(2025, 4, 1))),
        "deliveries": _rows(
            spark, schemas.DELIVERIES, _hit("1", "purchase", "server", "granted", "granted"), _hit("1", "purchase", "browser", "granted", "granted"),
            _hit("2", "purchase", "server", "granted", "denied"), _hit("3", "page_view", "browser", "denied", None), _hit(None, "purchase", "server", None, None)),
    }
    path = tmp_path_factory.mktemp("tables")
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


EXPECTED = {
    "order_ingest_validation": (("order_id", "valid", "reason"), [
        ("T1", True, None), ("T2", True, None), ("T3", False, "negative_price"), ("L1", True, None), ("L1", True, None), ("L2", False, "bad_time"),
        ("L3", False, "unknown_status"), (" ", False, "missing_id"), ("T4", False, "missing_price")]),
    "parse_order_time": (("order_id", "created_at_utc"), [
        (i, TEN + dt.timedelta(seconds=30)) for i in ("T1", "T2", "T3", "L1", "L1", "L3", " ", "T4")] + [("L2", None)]),
    "ledger_as_of": (("order_id", "financial_status", "total_price", "last_updated_at"), [
        ("T1", "refunded", Decimal("90.00"), REVERSED_AT), ("T2", "paid", Decimal("55.00"), REVERSED_AT), ("T3", "Paid", Decimal("-5.00"), None),
        ("L1", "paid", Decimal("20.00"), None), ("L1", "paid", Decimal("20.00"), None), ("L2", "paid", None, None),
        ("L3", " paid", Decimal("1.00"), None), (" ", "paid", Decimal("2.00"), None), ("T4", "paid", None, None)]),
    "late_reversal_findings": (None, [
        ("T1", TEN, 100, "paid", "refunded", REVERSED_AT, 1), ("T1", TEN + dt.timedelta(minutes=1), 100, "paid", "refunded", REVERSED_AT, 1)]),
    "assign_event_id": (("event_id",), [
        (f"purchase_T1_{START}",), (f"purchase_T1_{START + MINUTE}",), (f"purchase_T2_{START}",), (f"purchase_T3_{START}",)]),
    "page_context": (("page_host", "page_path", "referrer_host"), [
        ("shop.example", "/cart/", "www.google.com"), (None, None, "www.google.com"), (None, None, None), ("com.shop", "", None), (None, None, None)]),
    "late_event_report": (None, [("20210105", 0, 4, 3), ("20210107", 2, 1, 1)]),
    "find_cross_domain_dropoff": (("transaction_id", "matched_domain"), [("T1", "google.com"), ("T1", "google.com"), ("T3", "google.com")]),
    "dropoff_by_referrer_host": (None, [("www.google.com", DAY, 2, 200), (None, DAY, 1, None)]),
    "revenue_mismatch_pairs": (("ga4_transaction_id", "revenue_delta", "mismatch_pct"), [("T1", -10.0, -11.11), ("T1", -10.0, -11.11)]),
    "duplicate_fire_revenue": (None, [("google", "cpc", "brand", 1, 100, 1)]),
    "untracked_revenue_by_property": (None, [
        (1, DAY, "EUR", 4, Decimal("42.00")), (1, None, "EUR", 1, None), (1, DAY, "USD", 1, Decimal("1.00"))]),
    "consent_routing_summary": (None, [(1, DAY, "analytics", 4, 3), (1, DAY, "advertising", 2, 1)]),
    "browser_block_rate": (None, [(1, DAY, 2, 1, 0, 50.0)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_small_tables(spark, folder, name):
    columns, expected = EXPECTED[name]
    found = BATCH_QUERIES[name](spark, folder)
    rows = (found.select(*columns) if columns else found).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))

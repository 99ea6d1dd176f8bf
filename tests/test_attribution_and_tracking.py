"""Hand-written rows with their expected answers; all ids, amounts and times are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators import attribution, routing, tracking
from reckon.operators.reconcile import FM01, FM03, VERIFIED

HOUR = 3_600_000_000
START = 1_609_840_800_000_000  # 2021-01-05 10:00 UTC


def _bag(**values):
    slots = {str: lambda v: (v, None, None), int: lambda v: (None, v, None), float: lambda v: (None, None, v)}
    return [(key, slots[type(v)](v)) for key, v in values.items()]


def _event(at, name, visitor, **values):
    return ("20210105", at, name, _bag(**values), visitor, None, 1, ("(direct)", "(none)", "(direct)"), "desktop")


def test_stripped_purchases_take_the_latest_earlier_touch(spark):
    events = spark.createDataFrame([
        _event(START, "page_view", "a", utm_source="google", utm_medium="cpc"),
        _event(START + HOUR, "page_view", "a", utm_source="mail", utm_medium="z"),
        _event(START + HOUR, "page_view", "a", utm_source="mail"),
        _event(START + HOUR, "purchase", "a", transaction_id="same instant"),
        _event(START + HOUR + 1, "purchase", "a", transaction_id="same hour", utm_source="(not set)", utm_medium="m"),
        _event(START + 9 * HOUR, "purchase", "a", transaction_id="hours later"),
        _event(START + 9 * HOUR, "purchase", "a", transaction_id="hours later"),
        _event(START + 9 * HOUR, "purchase", "a", transaction_id="tagged", utm_source="shop"),
        _event(START + 9 * HOUR, "purchase", "a", transaction_id="empty tag", utm_source=""),
        _event(START + 9 * HOUR, "purchase", "b", transaction_id="other visitor", utm_medium="kept"),
    ], schemas.TRACKER_EVENTS)
    repaired = attribution.recover_stripped_channels(events)
    rows = repaired.select("transaction_id", "utm_source", "utm_medium", F.unix_micros("recovered_from")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        ("empty tag", "", None, None),
        ("hours later", "mail", None, START + HOUR),
        ("hours later", "mail", None, START + HOUR),
        ("other visitor", None, "kept", None),
        ("same hour", "mail", None, START + HOUR),
        ("same instant", "google", "cpc", START),
        ("tagged", "shop", None, None),
    ]


def test_revenue_is_converted_at_the_rate_of_the_day(spark):
    noon = dt.datetime(2021, 1, 5, 12)
    classified = spark.createDataFrame(
        [
            (100, "EUR", noon, VERIFIED, "google"),
            (50, "EUR", noon + dt.timedelta(days=3), FM03, "google"),
            (10, "EUR", noon - dt.timedelta(days=9), VERIFIED, "google"),
            (7, "XXX", noon, VERIFIED, "mail"),
            (None, None, None, VERIFIED, "none"),
            (None, None, None, FM01, "google"),
        ],
        "ga4_revenue long, event_currency string, ga4_event_timestamp_utc timestamp, integrity_status string, utm_source string",
    ).selectExpr("*", "'m' as utm_medium", "'c' as utm_campaign")
    day = dt.date(2021, 1, 4)
    rates = spark.createDataFrame(
        [("EUR", day, Decimal("1.1")), ("EUR", day, Decimal("1.2")), ("EUR", day + dt.timedelta(days=4), Decimal("1.5"))],
        schemas.EXCHANGE_RATES,
    )
    rows = attribution.channel_health_in_usd(classified, rates).orderBy("source").collect()
    assert [tuple(r) for r in rows] == [
        ("google", "m", "c", 3, 195.0, 2, 75.0, 38.46, 1),
        ("mail", "m", "c", 1, 0.0, 1, 0.0, None, 1),
    ]


def _hits(spark, rows):
    """Proxy hits from (event_id, transport, ad consent, analytics consent, bag)."""
    typed = spark.createDataFrame(
        [(e, t, ad, an, "purchase", bag, 7, "192.0.2.1") for e, t, ad, an, bag in rows],
        schemas.StructType([
            f for name in ("event_id", "transport", "ad_storage", "analytics_storage", "event_name", "event_params", "user_id", "ip")
            for f in schemas.DELIVERIES.fields if f.name == name
        ]),
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DELIVERIES.fields if f.name not in typed.columns]
    return typed.select("*", *missing)


def test_orders_are_traced_to_the_place_that_lost_them(spark):
    orders = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), (" ",), (None,)], "order_id string")
    hits = _hits(spark, [
        ("1", "browser", None, None, _bag(transaction_id="A")),
        (None, "server", None, None, _bag(transaction_id="B")),
        ("3", "server", None, None, _bag(transaction_id="not ordered")),
    ])
    purchases = spark.createDataFrame([("A",), ("A",)], "transaction_id string")
    rows = tracking.trace_orders(orders, hits, purchases).orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [
        (" ", False, False, False, "collection"),
        ("A", True, False, True, None),
        ("B", False, True, False, "export"),
        ("C", False, False, False, "collection"),
    ]


def test_only_consented_conversions_are_adjusted(spark):
    hits = _hits(spark, [
        ("1", "server", "granted", "denied", _bag(transaction_id="A", value=10.0)),
        ("2", "server", "granted", "granted", _bag(transaction_id="B", value=10.0)),
        ("3", "server", "granted", "granted", _bag(transaction_id="C", value=20.0)),
        ("4", "server", "granted", "granted", _bag(transaction_id="C")),
        ("5", "server", "Granted", "granted", _bag(transaction_id="A", value=10.0)),
        ("6", "server", None, "granted", _bag(transaction_id="A", value=10.0)),
        ("7", "server", "granted", "granted", _bag(transaction_id="no order", value=10.0)),
    ])
    routed = routing.route_by_consent(hits)
    assert {r.event_id for r in routed.where("destination = 'advertising'").collect()} == {"1", "2", "3", "4", "7"}
    assert {r.event_id for r in routed.where("destination = 'analytics'").collect()} == set("1234567")
    assert {r.event_id for r in routed.where("user_id is not null or ip is not null").collect()} == {"2", "3", "4", "7"}
    ledger = spark.createDataFrame(
        [("A", "paid", Decimal("10.00")), ("A", "refunded", None), ("B", None, Decimal("10.00")), ("C", "paid", Decimal("19.50")), ("C", "paid", None)],
        "order_id string, financial_status string, total_price decimal(18,2)",
    )
    rows = tracking.conversion_adjustments(routed, ledger).orderBy("event_id").collect()
    assert [tuple(r) for r in rows] == [
        ("1", "A", "retract", 10.0, Decimal("0.00")),
        ("3", "C", "restate", 20.0, Decimal("19.50")),
        ("4", "C", "restate", None, Decimal("19.50")),
    ]


def test_drift_alerts_on_a_rise_above_the_week_before(spark):
    def day(number, tracked, lost):
        created = f"2021-01-{number:02d}T12:00:00Z"
        return [(1, "seen", created)] * tracked + [(1, "lost", created)] * lost

    rows = day(1, 9, 1) + day(2, 8, 2) + day(5, 2, 8) + day(20, 0, 5) + [(1, "lost", "not a time"), (1, None, "2021-01-05T12:00:00Z")]
    orders = spark.createDataFrame(rows, "property_id long, order_id string, created_at string")
    found = tracking.suppression_drift(spark.createDataFrame([("seen",)], "transaction_id string"), orders).orderBy("day").collect()
    assert [(r.day.day, r.orders, r.suppressed, r.suppressed_pct, r.baseline_pct, r.alert) for r in found] == [
        (1, 10, 1, 10.0, None, False),
        (2, 10, 2, 20.0, 10.0, False),
        (5, 10, 8, 80.0, 15.0, True),
        (20, 5, 5, 100.0, None, False),
    ]

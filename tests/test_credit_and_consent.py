"""Hand-written rows with their expected answers; all ids, amounts, addresses and times are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reckon import schemas
from reckon.functions.urls import query_parameter
from reckon.operators import consent, credit, history, ledger, untracked
from reckon.operators.staging import stage_purchases
from reckon.session import PublishedTables
from tests.test_attribution_and_tracking import HOUR, START, _bag, _event


def _rows(spark, schema, *rows):
    """Rows given by column name; columns left out are NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _orders(spark, *rows):
    return _rows(spark, schemas.SHOP_ORDERS, *rows)


def _purchase(at, visitor="v", store=1, **values):
    return dict(event_date="20210105", event_timestamp=at, event_name="purchase", event_params=_bag(**values),
                user_pseudo_id=visitor, property_id=store)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_equal_a_plain_search(spark, backwards):
    data = [(k, at, n) for k in ("a", "b", None) for n, at in enumerate([-HOUR - 1, -1, 0, 0, 5, HOUR, 3 * HOUR, 3 * HOUR + 1, 90 * HOUR])]
    rows = spark.createDataFrame(data, "key string, at long, n long").where("key is not null")
    wanted = {"total": ("sum", "n"), "most": ("max", "n"), "least": ("min", "n")}
    expected = []
    for key, at, n in data:
        near = [m for k, t, m in data if k == key and (t >= at if backwards else t <= at)]
        if key:
            expected.append((key, at, n, sum(near), max(near), min(near)))
    assert sorted(map(tuple, history.running(rows, ["key"], "at", wanted, backwards).collect())) == sorted(expected)


def test_consent_in_force_decides_on_the_user_id(spark):
    hit = lambda user, at, ad, analytics="granted": dict(user_id=user, event_timestamp=at, ad_storage=ad, analytics_storage=analytics)
    hits = _rows(spark, schemas.DELIVERIES,
                 hit(1, 10, "granted"), hit(1, 20, "denied"), hit(1, 30 + 5 * HOUR, "granted"),
                 hit(2, 10, "granted"), hit(2, 10, "granted", None), hit(3, 10, "Granted"), hit(None, 1, "granted"))
    cases = [(1, 9), (1, 10), (1, 19), (1, 20), (1, 4 * HOUR), (1, 9 * HOUR), (1, 9 * HOUR), (2, 11), (3, 11), (4, 11), (None, 11)]
    events = _rows(spark, schemas.TRACKER_EVENTS, *[dict(event_date="20210105", user_id=u, event_timestamp=at) for u, at in cases])
    scrubbed = consent.enforce_consent(events, hits)
    got = scrubbed.select("event_timestamp", "user_id", "scrubbed").collect()
    expected = [(9, None, True), (10, 1, False), (19, 1, False), (20, None, True), (4 * HOUR, None, True), (9 * HOUR, 1, False),
                (9 * HOUR, 1, False), (11, None, True), (11, None, True), (11, None, True), (11, None, False)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    again = consent.enforce_consent(scrubbed, hits)
    assert again.columns == scrubbed.columns and again.where("scrubbed").count() == 0
    assert again.where("user_id is not null").count() == 4


def test_partitioned_tables_are_published_with_their_columns_in_order(spark, tmp_path):
    rows = spark.createDataFrame([("20210105", 1), ("20210106", 2), (None, 3)], "day string, n long")
    published = PublishedTables(spark, "days", str(tmp_path))
    assert sorted(map(str, map(tuple, published.write(rows, "t", partition_by=("day",)).collect()))) == sorted(
        ["('20210105', 1)", "('20210106', 2)", "(None, 3)"])


@pytest.mark.parametrize("url, value", [
    ("https://shop.example/?a=1&utm_source=two+words%21&utm_source=later#x", "two words!"),
    ("/p?utm_source=caf%C3%A9", "café"),
    ("/p?utm_source=%EF%BF%BD", "�"),
    ("/p?utm_source=cut%F0%9F%98", None),
    ("/p?utm_source=latin%E9", None),
    ("/p?utm_source=100%", None),
    ("/p?utm_source=%+1", None),
    ("/p?utm_source=", ""),
    ("/p?utm_source=a=b", "a=b"),
    ("/p?my_utm_source=a", None),
    ("/p#?", None),
    ("/p", None),
    (None, None),
])
def test_query_parameters(spark, url, value):
    row = spark.createDataFrame([(url,)], "url string").select(query_parameter("url", "utm_source").alias("v")).first()
    assert row.v == value


def test_untracked_orders_take_the_channel_of_hit_or_page(spark):
    page = "https://shop.example/?utm_source=page&utm_medium=m"
    order = lambda order_id, price=None, **more: dict(order_id=order_id, total_price=price and Decimal(price), currency="EUR", **more)
    orders = _orders(spark, order("proxy", "5.00", landing_site=page), order("page", None), order("page", "3.00", landing_site=page),
                     order("none", landing_site="/?utm_source=(not+set)&utm_medium=m"), order("tracked"),
                     order("undone"), order("undone", financial_status="voided"), order(None, "1.00"))
    hit = lambda order_id, second, *channel: dict(
        event_name="purchase", received_at=dt.datetime(2021, 1, 5, 10, 0, second), event_params=_bag(transaction_id=order_id), traffic_source=channel)
    hits = _rows(spark, schemas.DELIVERIES, hit("proxy", 1, "(not set)", "x", "x"), hit("proxy", 2, "mail", "b", "c"),
                 hit("proxy", 2, "mail", None, "z"), hit("proxy", 3, "ads", "a", "a"), hit("none", 1, "", "x", "x"))
    purchases = spark.createDataFrame([("tracked",)], "transaction_id string")
    got = untracked.credit_suppressed_orders(purchases, orders, hits).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [
        ("none", None, "EUR", None, None, None, None),
        ("page", Decimal("3.00"), "EUR", "page", "m", None, "landing_page"),
        ("proxy", Decimal("5.00"), "EUR", "mail", None, "z", "proxy"),
    ]


def test_only_unambiguous_purchases_are_matched(spark):
    second = 1_000_000
    order = lambda order_id, minute, price, store=1: dict(
        order_id=order_id, property_id=store, created_at=f"2021-01-05T10:{minute:02d}:00Z", total_price=Decimal(price))
    orders = _orders(spark, order("fits", 0, "10.99"), order("fits", 0, "10.99"), order("two purchases", 20, "5.00"),
                     order("one of two", 40, "7.00"), order("two of two", 41, "7.50"), order("elsewhere", 0, "99.00", 2), order("known", 0, "50.00"))
    events = _rows(spark, schemas.TRACKER_EVENTS,
                   _purchase(START + 300 * second + 999_999, value=10), _purchase(START + 300 * second + 999_999, value=10),
                   _purchase(START - 301 * second, value=10), _purchase(START, value=12), _purchase(START, value=9),
                   _purchase(START + 1200 * second, value=5.5, transaction_id="damaged"), _purchase(START + 1201 * second, value=4.01),
                   _purchase(START + 2400 * second, value=7), _purchase(START, value=99), _purchase(START), _purchase(START, value=float("inf")),
                   _purchase(START, value=50, transaction_id="known"))
    got = untracked.match_unidentified_purchases(events, stage_purchases(events), orders).collect()
    assert [tuple(r) for r in got] == [("fits", 1, "v", START + 300 * second + 999_999, Decimal("10.00"))]


def test_revenue_goes_to_first_last_and_all_touches(spark):
    events = spark.createDataFrame([
        _event(START, "page_view", "a", utm_source="mail"),
        _event(START, "page_view", "a", utm_source="mail", utm_medium="none"),
        _event(START + 3 * HOUR, "page_view", "a", utm_source="ads", utm_medium="cpc", utm_campaign="x"),
        _event(START + 3 * HOUR, "purchase", "a", transaction_id="1", utm_source="shop"),
        _event(START + 9 * HOUR, "page_view", "a", utm_source="mail"),
        _event(START + 9 * HOUR, "purchase", "a", transaction_id="2"),
        _event(START + 10 * HOUR, "page_view", "a", utm_source="too late"),
        _event(START, "purchase", "b", transaction_id="3", utm_source="(not set)"),
        _event(START, "purchase", "b", transaction_id="undone"),
        _event(START, "purchase", "b", transaction_id="no price"),
    ], schemas.TRACKER_EVENTS)
    order = lambda order_id, price, **more: dict(order_id=order_id, total_price=price and Decimal(price), currency="EUR", **more)
    orders = _orders(spark, order("1", "30.00"), order("1", "90.00"), order("1", None), order("2", "40.00"), order("3", "7.00"),
                     order("undone", "8.00"), order("undone", "8.00", financial_status="refunded"), order("no price", None), order("not tracked", "9.00"))
    touches = credit.channel_touches(events)
    bought = credit.with_touch_summary(credit.verified_orders(stage_purchases(events, keep=("user_pseudo_id", "event_timestamp")), orders), touches)
    credited = credit.credit_channels(bought, touches)
    got = {tuple(r)[:3]: tuple(r)[4:] for r in credited.collect()}
    none = Decimal("0.00")
    assert got == {
        ("mail", "none", "not set"): (2, Decimal("70.00"), Decimal("40.00"), pytest.approx(10 + 20)),
        ("ads", "cpc", "x"): (2, none, Decimal("30.00"), pytest.approx(10 + 10)),
        ("shop", "none", "not set"): (2, none, none, pytest.approx(10 + 10)),
        ("direct", "none", "not set"): (1, Decimal("7.00"), Decimal("7.00"), 7.0),
    }
    assert credit.unbalanced_currencies(credited, bought).count() == 0
    assert credit.unbalanced_currencies(credited.where("source <> 'ads'"), bought).count() == 1


def test_reversals_mature_with_age(spark):
    order = lambda order_id, day, **more: dict(order_id=order_id, property_id=1, created_at=f"2021-01-{day:02d}T00:00:00Z", **more)
    orders = _orders(spark, order("a", 1), order("a", 2), order("b", 1), order("c", 9), order("gone", 1, financial_status="voided"),
                     dict(order_id="undated", property_id=1, created_at="junk"), order(None, 1))
    update = lambda order_id, status, *at: dict(order_id=order_id, financial_status=status, updated_at=dt.datetime(2021, 1, *at))
    updates = _rows(spark, schemas.ORDER_UPDATES, update("a", "refunded", 3), update("a", "paid", 4), update("a", "voided", 5),
                    update("b", "cancelled", 3, 0, 0, 1), update("c", "Refunded", 10), update("other", "voided", 11))
    got = {r.age_days: (r.observed, r.reversed, r.reversed_pct) for r in ledger.reversal_maturity(orders, updates).collect()}
    assert len(got) == 30
    assert [got[d] for d in (1, 2, 3, 10, 11)] == [(3, 0, 0.0), (3, 1, 33.33), (2, 2, 100.0), (2, 2, 100.0), (0, 0, None)]
    assert {r.observed for r in ledger.reversal_maturity(orders, updates.limit(0)).collect()} == {0}

"""A small hand-built case: nine purchase events and ten orders on one day.

All ids, amounts and times are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from reckon import schemas

G = ("google", "cpc", "brand")
N = ("newsletter", "email", "weekly")
X = ("(not set)", "(not set)", "(not set)")
NONE = (None, None, None)


def _micros(h, m, s=0.0):
    t = dt.datetime(2021, 1, 5, h, m, int(s), int(round((s % 1) * 1e6)), tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def _event(tid, revenue, h, m, s, channel):
    params = [("transaction_id", (tid, None, None))]
    if revenue is not None:
        params.append(("value", (None, revenue, None)))
    for key, val in zip(("utm_source", "utm_medium", "utm_campaign"), channel):
        if val is not None:
            params.append((key, (val, None, None)))
    return ("20210105", _micros(h, m, s), "purchase", params, "u1", None, 1, ("(direct)", "(none)", "(direct)"), "desktop")


EVENTS = [
    _event("T1", 100, 10, 0, 0, G),
    _event("T2", 50, 10, 10, 0, G),
    _event("T3", None, 10, 20, 0, NONE),
    _event("T4", 80, 10, 30, 0, NONE),
    _event("T5", 40, 10, 40, 0, X),
    _event("T5", 40, 10, 40, 30, X),
    _event("T6", 20, 10, 50, 0, NONE),
    _event("T7", 30, 11, 0, 0, G),
    _event("T8", None, 11, 10, 0, N),
]


def _ts(h, m, s=0.0):
    return dt.datetime(2021, 1, 5, h, m, int(s), int(round((s % 1) * 1e6)))


LEDGER = [
    ("T1", Decimal("100.00"), "paid", _ts(10, 5, 0.9), True),
    ("T2", Decimal("50.00"), "refunded", _ts(10, 11), True),
    ("T3", Decimal("75.50"), "paid", _ts(10, 21), True),
    ("T5", Decimal("40.00"), "paid", _ts(10, 41), True),
    ("T6", Decimal("25.00"), "pending", _ts(10, 55, 1.0), True),
    ("T7", Decimal("30.00"), "cancelled", _ts(11, 1), True),
    ("T8", Decimal("60.00"), "paid", _ts(11, 11), True),
    ("G1", Decimal("15.25"), "paid", _ts(12, 0), False),
    ("G2", Decimal("10.00"), "voided", _ts(12, 10), False),
    (None, Decimal("5.00"), "paid", _ts(12, 20), False),
]


def events_df(spark):
    return spark.createDataFrame(EVENTS, schemas.TRACKER_EVENTS)


def ledger_df(spark):
    return spark.createDataFrame(LEDGER, schemas.LEDGER)

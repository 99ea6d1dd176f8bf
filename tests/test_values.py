"""Values at the edges of what a number, a time or a price can hold."""

import datetime as dt

from pyspark.sql import functions as F

from reckon.functions.numeric import lenient_number
from reckon.functions.timeparse import iso_utc_seconds, lenient_utc_timestamp
from reckon.operators.faults import impute_revenue
from reckon.sources.tables import read_ledger, write_ledger_csv


def test_infinite_numbers_are_null(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("12.5",)], "text string")
    assert [r[0] for r in rows.select(lenient_number("text")).collect()] == [None, None, 12.5]


def test_times_with_a_line_break_behind_them_are_null(spark):
    rows = spark.createDataFrame([("2025-03-01T10:00:00Z\n",), ("2025-03-01 10:00:00+00:00\n",)], "text string")
    parsed = rows.select(iso_utc_seconds("text"), lenient_utc_timestamp("text")).collect()
    assert all(value is None for row in parsed for value in row)


def test_revenue_that_no_price_holds_gets_a_drawn_one(spark):
    rows = spark.createDataFrame([(1, 1e20), (2, float("inf")), (3, 12.345), (4, float("nan"))], "id long, ga4_revenue double")
    prices = {r["id"]: r["total_price"] for r in impute_revenue(rows, ["id"]).collect()}
    assert str(prices[3]) in ("12.35", "12.34")
    assert all(25 <= prices[i] <= 250 for i in (1, 2, 4))


def test_an_empty_order_id_survives_the_ledger_csv(spark, tmp_path):
    time = dt.datetime(2025, 3, 1, 10)
    rows = spark.createDataFrame(
        [("", time), (None, time), ("7", None)], "order_id string, created_at_utc timestamp"
    ).select(
        "order_id", F.lit(None).cast("decimal(18,2)").alias("total_price"), F.lit("paid").alias("financial_status"), "created_at_utc"
    )
    path = str(tmp_path / "ledger")
    from reckon import schemas

    whole = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields])
    write_ledger_csv(whole, path)
    back = read_ledger(spark, path, fmt="csv")
    assert sorted((r["order_id"] is None, r["order_id"] or "", r["total_price"]) for r in back.collect()) == [
        (False, "", None), (False, "7", None), (True, "", None),
    ]

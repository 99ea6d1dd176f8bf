"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from reckon import schemas
from reckon.operators.detect import dedupe_deliveries
from reckon.operators.staging import stage_purchases
from reckon.streaming import read_stream, run_to_completion
from reckon.streaming.jobs import dedupe_sink, purchase_stream, read_deduped, route_stream
from tests.compare import norm


def _bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _land_in_two_parts(spark, src, staging, schema, split_col, by_time=False):
    df = spark.read.schema(schema).parquet(src)
    if by_time:
        cut = df.agg(F.percentile_approx(split_col, 0.5)).first()[0]
        parts = df.withColumn("_part", F.when(F.col(split_col) < F.lit(cut), 0).otherwise(1))
    else:
        parts = df.withColumn("_part", F.pmod(F.xxhash64(split_col), F.lit(2)))
    for p in (0, 1):
        parts.where(F.col("_part") == p).drop("_part").coalesce(2).write.parquet(os.path.join(staging, f"part{p}"))


def _land(staging, part, landing):
    # Files land flat in the watched folder.
    for name in os.listdir(staging / part):
        if name.endswith(".parquet"):
            os.rename(staging / part / name, landing / f"{part}-{name}")


def test_purchase_staging_resumes(spark, small_dir, tmp_path):
    src = os.path.join(small_dir, "tracker_events.parquet")
    staging = tmp_path / "staging"
    _land_in_two_parts(spark, src, str(staging), schemas.TRACKER_EVENTS, "event_date")
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land(staging, "part0", landing)
    run_to_completion(purchase_stream(read_stream(spark, str(landing), schemas.TRACKER_EVENTS), sink, ckpt))
    first = spark.read.parquet(sink).count()
    _land(staging, "part1", landing)
    run_to_completion(purchase_stream(read_stream(spark, str(landing), schemas.TRACKER_EVENTS), sink, ckpt))
    # A third run with nothing new adds nothing.
    run_to_completion(purchase_stream(read_stream(spark, str(landing), schemas.TRACKER_EVENTS), sink, ckpt))
    expected = stage_purchases(spark.read.schema(schemas.TRACKER_EVENTS).parquet(src))
    got = spark.read.schema(schemas.STAGED_PURCHASES).parquet(sink)
    assert 0 < first < got.count()
    assert _bag(got) == _bag(expected)


def test_delivery_dedupe_resumes(spark, odd_dir, tmp_path):
    src = os.path.join(odd_dir, "deliveries.parquet")
    staging = tmp_path / "staging"
    # Hits land in arrival order: the first part holds the earlier half.
    _land_in_two_parts(spark, src, str(staging), schemas.DELIVERIES, "received_at", by_time=True)
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for part in ("part0", "part1"):
        _land(staging, part, landing)
        run_to_completion(dedupe_sink(read_stream(spark, str(landing), schemas.DELIVERIES), sink, ckpt))
    got = read_deduped(spark, sink)
    expected = dedupe_deliveries(spark.read.schema(schemas.DELIVERIES).parquet(src))
    assert _bag(got) == _bag(expected)


def test_delivery_dedupe_opens_only_the_days_it_can_reach(spark, tmp_path):
    landing, sink, ckpt = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    hits = spark.createDataFrame(
        [("old", "2021-01-05 10:00:00"), ("new", "2021-03-05 23:00:00"), ("new", "2021-03-06 01:00:00"), ("undated", None)],
        "event_id string, at string",
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DELIVERIES.fields if f.name not in ("event_id", "received_at")]
    hits = hits.select("event_id", F.to_timestamp("at").alias("received_at"), *missing).select(*schemas.DELIVERIES.fieldNames())
    for condition in ("at_day = 5 or received_at is null", "received_at > '2021-03-06'"):
        hits.withColumn("at_day", F.dayofmonth("received_at")).where(condition).drop("at_day").write.mode("append").parquet(str(landing))
        run_to_completion(dedupe_sink(read_stream(spark, str(landing), schemas.DELIVERIES), sink, ckpt))
        # Made up for the test: files of a day far away that no batch could read.
        far = list((tmp_path / "ckpt-ids" / "day=2021-01-05").rglob("*.parquet"))
        assert far
        for part in far:
            part.write_bytes(b"not a table")
            part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    assert sorted(r.event_id for r in read_deduped(spark, sink).collect()) == ["new", "old", "undated"]


def test_hits_landing_out_of_order_are_never_lost(spark, odd_dir, tmp_path):
    src = os.path.join(odd_dir, "deliveries.parquet")
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    # Parts are cut by id and not by time, so the second run brings hits older than all of the first.
    _land_in_two_parts(spark, src, str(staging), schemas.DELIVERIES, "event_id")
    landing.mkdir()
    for part in ("part0", "part1"):
        _land(staging, part, landing)
        for job, out in ((dedupe_sink, "hits"), (route_stream, "routed")):
            hits = read_stream(spark, str(landing), schemas.DELIVERIES)
            run_to_completion(job(hits, str(tmp_path / out), str(tmp_path / f"{out}-checkpoint")))
    expected = dedupe_deliveries(spark.read.schema(schemas.DELIVERIES).parquet(src))
    got = read_deduped(spark, str(tmp_path / "hits"))
    assert _bag(got) == _bag(expected)
    analytics = spark.read.parquet(str(tmp_path / "routed")).where("destination = 'analytics'")
    assert analytics.count() == expected.count()


def test_live_queries_read_tables_of_several_files(spark, small_dir, tmp_path):
    from reckon.plans import queries

    for name in ("tracker_events", "deliveries"):
        spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for query in (queries.live_purchase_staging, queries.live_delivery_dedupe, queries.live_delivery_routing):
        assert query(spark, str(tmp_path)).count() == query(spark, small_dir).count() > 0


def test_live_reconcile_resumes(spark, small_dir, tmp_path):
    import datetime as dt

    from reckon.operators.reconcile import classify_integrity, reconcile_within
    from reckon.sources.tables import ledger_from_orders
    from reckon.streaming import reconcile_stream
    from reckon.streaming.jobs import live_orders, reconcile_sink

    events = spark.read.schema(schemas.TRACKER_EVENTS).parquet(os.path.join(small_dir, "tracker_events.parquet"))
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(os.path.join(small_dir, "shop_orders.parquet"))
    cut_us = int(dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    ev_dir, od_dir = tmp_path / "events", tmp_path / "orders"
    from reckon.functions.timeparse import iso_utc_seconds

    order_time = F.unix_micros(iso_utc_seconds("created_at"))
    # Made-up far-future rows, landed last, move the watermark past every real row.
    sentinel_event = spark.createDataFrame(
        [("21000101", 4102444800000000, "purchase", [("transaction_id", ("sentinel-e", None, None))], "s", None, 0, None, None)],
        schemas.TRACKER_EVENTS,
    )
    sentinel_order = spark.createDataFrame(
        [("sentinel-o", "#s", 0, None, "USD", "paid", "2100-01-01T00:00:00Z", "web", None)], schemas.SHOP_ORDERS
    )
    events.where(F.col("event_timestamp") < cut_us).write.parquet(str(ev_dir / "part=1"))
    orders.where(F.coalesce(order_time, F.lit(0)) < cut_us).write.parquet(str(od_dir / "part=1"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        ev = read_stream(spark, str(ev_dir), schemas.TRACKER_EVENTS)
        od = read_stream(spark, str(od_dir), schemas.SHOP_ORDERS)
        run_to_completion(reconcile_sink(reconcile_stream(stage_purchases(ev), live_orders(od)), sink, ckpt))

    run()
    events.where(F.col("event_timestamp") >= cut_us).unionByName(sentinel_event).write.parquet(str(ev_dir / "part=2"))
    orders.where(F.coalesce(order_time, F.lit(0)) >= cut_us).unionByName(sentinel_order).write.parquet(str(od_dir / "part=2"))
    run()
    got = spark.read.parquet(sink).where(
        ~F.coalesce(F.col("ga4_transaction_id").startswith("sentinel"), F.lit(False))
        & ~F.coalesce(F.col("shopify_order_id").startswith("sentinel"), F.lit(False))
    )
    ledger = ledger_from_orders(orders).where(F.col("created_at_utc").isNotNull())
    expected = classify_integrity(reconcile_within(stage_purchases(events), ledger, 300, "match"))
    assert _bag(got.select(*expected.columns)) == _bag(expected)


def test_live_leak_rate_resumes_without_double_counting(spark, small_dir, tmp_path):
    import datetime as dt

    from reckon.operators.reconcile import classify_integrity, reconcile_within
    from reckon.sources.tables import ledger_from_orders
    from reckon.streaming import reconcile_stream
    from reckon.operators.reports import leak_rate_by_period
    from reckon.streaming.jobs import leak_rate_sink, live_orders, read_daily_leak_rate

    events = spark.read.schema(schemas.TRACKER_EVENTS).parquet(os.path.join(small_dir, "tracker_events.parquet"))
    orders = spark.read.schema(schemas.SHOP_ORDERS).parquet(os.path.join(small_dir, "shop_orders.parquet"))
    cut_us = int(dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    ev_dir, od_dir = tmp_path / "events", tmp_path / "orders"
    from reckon.functions.timeparse import iso_utc_seconds

    order_time = F.unix_micros(iso_utc_seconds("created_at"))
    # Made-up far-future rows, landed last, move the watermark past every real row.
    sentinel_event = spark.createDataFrame(
        [("21000101", 4102444800000000, "purchase", [("transaction_id", ("sentinel-e", None, None))], "s", None, 0, None, None)],
        schemas.TRACKER_EVENTS,
    )
    sentinel_order = spark.createDataFrame(
        [("sentinel-o", "#s", 0, None, "USD", "paid", "2100-01-01T00:00:00Z", "web", None)], schemas.SHOP_ORDERS
    )
    events.where(F.col("event_timestamp") < cut_us).write.parquet(str(ev_dir / "part=1"))
    orders.where(F.coalesce(order_time, F.lit(0)) < cut_us).write.parquet(str(od_dir / "part=1"))
    table, ckpt = str(tmp_path / "leak_rate"), str(tmp_path / "ckpt")

    def run():
        ev = read_stream(spark, str(ev_dir), schemas.TRACKER_EVENTS)
        od = read_stream(spark, str(od_dir), schemas.SHOP_ORDERS)
        live = reconcile_stream(stage_purchases(ev), live_orders(od)).where(
            ~F.coalesce(F.col("ga4_transaction_id").startswith("sentinel"), F.lit(False))
            & ~F.coalesce(F.col("shopify_order_id").startswith("sentinel"), F.lit(False))
        )
        run_to_completion(leak_rate_sink(live, table, ckpt))

    run()
    events.where(F.col("event_timestamp") >= cut_us).unionByName(sentinel_event).write.parquet(str(ev_dir / "part=2"))
    orders.where(F.coalesce(order_time, F.lit(0)) >= cut_us).unionByName(sentinel_order).write.parquet(str(od_dir / "part=2"))
    run()
    ledger = ledger_from_orders(orders).where(F.col("created_at_utc").isNotNull())
    expected = leak_rate_by_period(classify_integrity(reconcile_within(stage_purchases(events), ledger, 300, "match")))
    got = read_daily_leak_rate(spark, table)
    assert _bag(got.select(*expected.columns)) == _bag(expected)


# -- live purchases replaced by final ones ----------------------------------------------------

_TAGS = "struct<source:string,medium:string,name:string>"
_BAG = "array<struct<key:string,value:struct<string_value:string,int_value:bigint,double_value:double>>>"
_EVENT = f"event_date string, event_timestamp long, event_name string, event_params {_BAG}, traffic_source {_TAGS}"


def _purchase(order, micros, amount, date, source="made up"):
    """A made-up purchase event."""
    return date, micros, "purchase", [("transaction_id", (order, None, None)), ("value", (None, None, amount))], (source, None, None)


def test_final_purchases_replace_live_ones(spark, tmp_path):
    """Whatever arrives first, and across restarts, a purchase counts once and its final row wins."""
    from reckon.streaming.merge import merge_sink, read_merged

    day = 86_400_000_000
    arrivals = [
        # The live feed is first with A and B; a retry brings B again, one second apart is another purchase.
        ("live", [_purchase(" A ", 5, 10.0, "19700101"), _purchase("B", day, 20.0, "19700102"), _purchase("B", day, 20.0, "19700102")]),
        ("live", [_purchase("B", day + 1_000_000, 21.0, "19700102")]),
        # The final shard brings A with another amount, and C before the live feed does.
        ("daily", [_purchase("A", 5, 11.0, "19700102"), _purchase("C", 7, 30.0, "19700101"), _purchase(None, 8, 1.0, "19700101")]),
        ("live", [_purchase("C", 7, 99.0, "19700101"), _purchase("A", 5, 10.0, "19700101")]),
        ("live", []),
        ("daily", [_purchase("B", day, 22.0, "19700102", "b"), _purchase("B", day, 22.0, "19700102", "a")]),
    ]
    for name in ("live", "daily"):
        (tmp_path / name).mkdir()
    seen = []
    for number, (name, rows) in enumerate(arrivals):
        spark.createDataFrame(rows, _EVENT).coalesce(1).write.parquet(str(tmp_path / name / f"part{number}"))
        live, daily = (spark.readStream.schema(_EVENT).parquet(str(tmp_path / feed / "part*")) for feed in ("live", "daily"))
        run_to_completion(merge_sink(live, daily, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
        found = read_merged(spark, str(tmp_path / "table")).collect()
        seen.append(sorted((r.transaction_id, r.revenue, r.provisional) for r in found))
    assert seen[0] == [("A", 10.0, True), ("B", 20.0, True)]
    assert seen[1] == [("A", 10.0, True), ("B", 20.0, True), ("B", 21.0, True)]
    assert seen[2] == [("A", 11.0, False), ("B", 20.0, True), ("B", 21.0, True), ("C", 30.0, False)]
    assert seen[3] == seen[4] == seen[2]
    assert seen[5] == [("A", 11.0, False), ("B", 21.0, True), ("B", 22.0, False), ("C", 30.0, False)]
    assert {r.session_source for r in found if r.revenue == 22.0} == {"a"}


def test_versions_take_turns(spark, tmp_path):
    from reckon.streaming.versions import KEPT, read_version, start_versions, write_version

    table = str(tmp_path / "table")
    start_versions(spark, table, "n long")
    assert read_version(spark, table, "n long").collect() == []
    for batch in range(KEPT + 3):
        write_version(read_version(spark, table, "n long", batch - 1).union(spark.range(batch, batch + 1)), table, batch)
    assert sorted(r.n for r in read_version(spark, table, "n long").collect()) == list(range(KEPT + 3))
    assert len(os.listdir(table)) == KEPT

"""Laws of the reconciliation that hold on any input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reckon.operators import detect, reports
from reckon.operators.reconcile import FM01, FM03, FM05, classify_integrity, reconcile
from reckon.plans import queries
from reckon.sources.tables import ledger_from_orders, read_table


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    staged = queries._staged(spark, odd_dir)
    orders = read_table(spark, odd_dir, "shop_orders")
    return staged, orders


def test_fan_out_is_the_product_of_counts(inputs):
    staged, orders = inputs
    joined = reconcile(staged, ledger_from_orders(orders))
    events = Counter(r.transaction_id for r in staged.collect())
    ledger = Counter(r.order_id for r in orders.collect() if r.order_id is not None)
    got = Counter(
        r.ga4_transaction_id if r.ga4_transaction_id is not None else r.shopify_order_id
        for r in joined.collect()
        if r.ga4_transaction_id is not None or r.shopify_order_id is not None
    )
    for key in set(events) | set(ledger):
        k, m = events.get(key, 0), ledger.get(key, 0)
        assert got[key] == (k * m if k and m else k + m), key


def test_detectors_agree_with_labels(inputs):
    staged, orders = inputs
    labels = Counter(r.integrity_status for r in classify_integrity(reconcile(staged, ledger_from_orders(orders))).collect())
    assert detect.find_phantom_purchases(staged, orders).count() == labels[FM03]
    assert detect.find_suppressed_orders(staged, orders).count() == labels[FM01]
    assert detect.find_orphan_purchases(staged, orders).count() == labels[FM05]


def test_results_do_not_depend_on_partitioning(spark, inputs):
    staged, orders = inputs
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    bags = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            classified = classify_integrity(reconcile(staged.repartition(int(n)), ledger_from_orders(orders)))
            bags.append(Counter(tuple(r) for r in reports.channel_attribution_health(classified).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert bags[0] == bags[1]


def test_latency_quantiles_are_within_the_rank_bound(spark, small_dir):
    result = queries.match_latency_quantiles(spark, small_dir).collect()
    joined = queries.reconcile_orders(spark, small_dir)
    rows = joined.where((F.col("join_bucket") == "both") & F.col("event_timestamp_utc").isNotNull() & F.col("shopify_created_at_utc").isNotNull()).collect()
    lat = sorted((r.shopify_created_at_utc - r.event_timestamp_utc).total_seconds() for r in rows)
    n = len(lat)
    within = sum(abs(x) < 301 for x in lat)
    for r in result:
        assert r.pairs == n
        assert r.share_within_300 == round(within / n + 1e-12, 4)
        lo = sum(x < r.latency_s for x in lat)
        hi = sum(x <= r.latency_s for x in lat)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_hot_id_is_split_and_gives_the_rows_of_a_full_outer_join(spark, inputs):
    # Made-up fires: one transaction id on most of the rows.
    staged, orders = inputs
    ledger = ledger_from_orders(orders)
    hot_id = ledger.where("order_id is not null").agg({"order_id": "min"}).first()[0]
    fires = spark.range(60_000).select(F.lit(hot_id).alias("transaction_id"), F.col("id").alias("ga4_revenue"))
    many = staged.unionByName(fires, allowMissingColumns=True)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = reconcile(many.repartition(8), ledger)
        got = Counter(r["join_bucket"] for r in joined.select("join_bucket", "ga4_revenue").collect())
        joined.write.format("noop").mode("overwrite").save()
        rows = joined.select("join_bucket", "ga4_revenue")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    outer = many.join(ledger, many["transaction_id"] == ledger["order_id"], "full_outer")
    expected = Counter(
        "both" if r[0] and r[1] else "ga4_only" if r[0] else "shopify_only" if r[1] else "neither"
        for r in outer.select(F.col("transaction_id").isNotNull(), F.col("order_id").isNotNull()).collect()
    )
    assert got == expected


def test_band_join_spreads_one_id_over_its_periods(spark):
    """An id on most rows is shared by many tasks, and pairs at the edges of the band and of periods are all found."""
    import datetime as dt

    from reckon.operators.reconcile import reconcile_within

    start = dt.datetime(2025, 3, 1)
    at = lambda seconds: None if seconds is None else start + dt.timedelta(seconds=seconds)
    # Made-up times: one id every 97 s, some in fractions of a second, and rows without id or time.
    events = [("hot", at(97 * i)) for i in range(300)] + [("cold", at(10)), ("cold", None), (None, at(5)), ("alone", at(0))]
    orders = [("hot", at(1000.9 * i)) for i in range(30)] + [("cold", at(310.9)), ("cold", at(311)), ("cold", None), (None, at(5)), ("hot", at(-301))]
    purchases = spark.createDataFrame(
        [(i, t, None, None, None, None, None, None) for i, t in events],
        "transaction_id string, event_timestamp_utc timestamp, ga4_revenue long, session_source string, session_medium string, "
        "utm_source string, utm_medium string, utm_campaign string",
    )
    ledger = spark.createDataFrame(
        [(i, t, None, None) for i, t in orders], "order_id string, created_at_utc timestamp, total_price decimal(18,2), financial_status string"
    )
    joined = reconcile_within(purchases, ledger, 300, mode="match")
    near = lambda e, o: None not in (*e, *o) and e[0] == o[0] and abs((e[1] - o[1]).total_seconds()) < 301
    expected = [(*e, *o) for e in events for o in orders if near(e, o)]
    expected += [(*e, None, None) for e in events if not any(near(e, o) for o in orders)]
    expected += [(None, None, *o) for o in orders if not any(near(e, o) for e in events)]
    columns = ("ga4_transaction_id", "event_timestamp_utc", "shopify_order_id", "shopify_created_at_utc")
    assert sorted(map(str, (tuple(r) for r in joined.select(*columns).collect()))) == sorted(map(str, expected))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = reconcile_within(purchases, ledger, 300, mode="match").where("join_bucket = 'both' and ga4_transaction_id = 'hot'")
        sizes = [r["count"] for r in matched.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) >= 4 and max(sizes) < sum(sizes) / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

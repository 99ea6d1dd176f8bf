"""Payload shaping, URL parsing edge cases and the command line."""


from reckon.functions.urls import url_host, url_path
from reckon.operators.routing import shape_payload
from reckon.sources.tables import read_table
from tests.compare import norm


def test_shaping_with_defaults_is_the_identity(spark, odd_dir):
    deliveries = read_table(spark, odd_dir, "deliveries")
    same = shape_payload(deliveries)
    assert same.columns == deliveries.columns
    from collections import Counter

    assert Counter(map(norm, same.collect())) == Counter(map(norm, deliveries.collect()))


def test_shaping_keeps_allowed_keys_in_order(spark, odd_dir):
    deliveries = read_table(spark, odd_dir, "deliveries")
    shaped = shape_payload(deliveries, ["currency", "value"], [], redact_ip=True).collect()
    for r in shaped:
        assert r.ip is None
        if r.event_params is not None:
            assert all(p.key in ("currency", "value") for p in r.event_params)
        if r.user_properties is not None:
            assert r.user_properties == []


def test_url_parts(spark):
    urls = [
        ("https://u:p@www.Shop.example:8443/a/b?x=1#f", "www.Shop.example", "/a/b"),
        ("android-app://com.example.mail", "com.example.mail", ""),
        ("https://my_host.example/p", "my_host.example", "/p"),
        ("https://[2001:db8::1]:443/x", "[2001:db8::1]", "/x"),
        ("https://shop.example?q=1", "shop.example", ""),
        ("mailto:someone@example.com", None, None),
        ("/relative/path", None, None),
        ("https:///no-host", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in urls], "u string")
    got = df.select("u", url_host("u").alias("h"), url_path("u").alias("p")).collect()
    assert [(r.h, r.p) for r in got] == [(h, p) for _, h, p in urls]


def test_command_line_lists_queries(capsys):
    from reckon.__main__ import main

    assert main(["list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert "channel_reconciliation_batch" in names and "stage_purchases" in names

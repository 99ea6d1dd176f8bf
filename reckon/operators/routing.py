"""Delivery routing: consent-based destinations, payload shaping and delivery metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.numeric import percent
from reckon.functions.timeparse import epoch_day, from_micros

ROUTED_COLUMNS = (
    "destination",
    "event_id",
    "transport",
    "received_at",
    "event_timestamp",
    "event_name",
    "event_params",
    "property_id",
    "user_id",
    "ip",
    "user_properties",
)

GRANTED = "granted"


def fully_consented():
    """Whether a hit was sent with both consents granted; NULL when one is unknown."""
    return (F.col("ad_storage") == F.lit(GRANTED)) & (F.col("analytics_storage") == F.lit(GRANTED))


def route_by_consent(deliveries: DataFrame) -> DataFrame:
    """One ``analytics`` row per hit, plus an ``advertising`` row when ad consent is granted.

    Consent text is compared exactly; anything but ``granted`` (NULL,
    ``denied``, ``Granted``) is not consent.  User id, IP and user properties
    are nulled on both destinations unless both consents are granted.
    """
    ad = F.coalesce(F.col("ad_storage") == F.lit(GRANTED), F.lit(False))
    destinations = F.when(ad, F.array(F.lit("analytics"), F.lit("advertising"))).otherwise(F.array(F.lit("analytics")))
    full = F.coalesce(fully_consented(), F.lit(False))
    return deliveries.select(
        F.explode(destinations).alias("destination"),
        "event_id",
        "transport",
        "received_at",
        "event_timestamp",
        "event_name",
        "event_params",
        "property_id",
        F.when(full, F.col("user_id")).alias("user_id"),
        F.when(full, F.col("ip")).alias("ip"),
        F.when(full, F.col("user_properties")).alias("user_properties"),
        (~full).alias("_anonymised"),
    )


def consent_routing_summary(routed: DataFrame) -> DataFrame:
    """Routed hits per property, UTC day of arrival and destination, and how many were anonymised."""
    return (
        routed.select("property_id", epoch_day("received_at").alias("day"), "destination", "_anonymised")
        .groupBy("property_id", "day", "destination")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("_anonymised")).alias("anonymised"))
    )


def shape_payload(
    deliveries: DataFrame,
    params: Sequence[str] | None = None,
    user_properties: Sequence[str] | None = None,
    redact_ip: bool = False,
) -> DataFrame:
    """Keep allow-listed event parameters and user properties (``None`` keeps all),
    in their original order, and optionally redact the visitor IP."""
    def keep(column: str, allowed):
        if allowed is None:
            return F.col(column)
        allowed_keys = F.array(*[F.lit(k) for k in allowed]) if allowed else F.array().cast("array<string>")
        return F.filter(F.col(column), lambda e: F.coalesce(F.array_contains(allowed_keys, e["key"]), F.lit(False)))

    out = []
    for c in deliveries.columns:
        if c == "event_params":
            out.append(keep(c, params).alias(c))
        elif c == "user_properties":
            out.append(keep(c, user_properties).alias(c))
        elif c == "ip" and redact_ip:
            out.append(F.lit(None).cast("string").alias(c))
        else:
            out.append(F.col(c))
    return deliveries.select(*out)


def browser_block_rate(deliveries: DataFrame) -> DataFrame:
    """Share of purchase conversions that reached the proxy only through the server copy."""
    rows = deliveries.where((F.col("event_name") == F.lit("purchase")) & F.col("event_id").isNotNull())
    per_event = (
        rows.select(
            "property_id",
            epoch_day(from_micros("event_timestamp")).alias("day"),
            "event_id",
            (F.col("transport") == F.lit("server")).alias("_s"),
            (F.col("transport") == F.lit("browser")).alias("_b"),
        )
        .groupBy("property_id", "day", "event_id")
        .agg(F.bool_or("_s").alias("_s"), F.bool_or("_b").alias("_b"))
    )
    agg = per_event.groupBy("property_id", "day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("_s") & ~F.col("_b")).alias("server_only"),
        F.count_if(F.col("_b") & ~F.col("_s")).alias("browser_only"),
    )
    return agg.select("property_id", "day", "purchases", "server_only", "browser_only",
                      percent("server_only", "purchases").alias("block_rate_pct"))

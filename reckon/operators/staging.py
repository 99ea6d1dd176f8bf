"""Staging: flatten nested events, clean text seeds, parse times, derive ids and page context.

All operators here are narrow projections and filters: they run inside one
code-generated stage next to the Parquet scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.params import key_occurrences, param
from reckon.functions.numeric import lenient_number
from reckon.functions.timeparse import (
    epoch_day,
    from_micros,
    iso_utc_seconds,
    lenient_utc_timestamp,
    wall_time_in_zone,
    yyyymmdd_date,
)
from reckon.functions.urls import url_host, url_path

STAGED_COLUMNS = (
    "transaction_id",
    "ga4_revenue",
    "event_date",
    "event_timestamp_utc",
    "session_source",
    "session_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)

#: Parameters lifted by default: output column -> (key, slot).
DEFAULT_PARAMS = {
    "page_location": ("page_location", "string_value"),
    "page_referrer": ("page_referrer", "string_value"),
    "ga_session_id": ("ga_session_id", "int_value"),
    "value": ("value", "int_value"),
    "value_double": ("value", "double_value"),
    "transaction_id": ("transaction_id", "string_value"),
}


def extract_params(
    events: DataFrame,
    columns: Mapping[str, tuple[str, str]] = DEFAULT_PARAMS,
    strict: bool = False,
    keep=("event_date", "event_timestamp", "event_name", "user_pseudo_id"),
) -> DataFrame:
    """Lift keys of the parameter bag into typed columns.

    ``repeated_keys`` counts the requested keys that occur more than once in a
    row's bag.  With ``strict`` the job fails on the first such row; otherwise
    the first entry of a repeated key wins.
    """
    keys = list(dict.fromkeys(key for key, _ in columns.values()))
    repeated = sum(
        (F.when(key_occurrences("event_params", k) > 1, 1).otherwise(0) for k in keys), F.lit(0)
    ).cast("int")
    out = events.select(
        *keep,
        *[param("event_params", key, slot).alias(name) for name, (key, slot) in columns.items()],
        repeated.alias("repeated_keys"),
    )
    if strict:
        guard = F.when(
            F.col("repeated_keys") > 0,
            F.raise_error(F.lit("a requested event parameter key repeats within one event")),
        ).otherwise(F.lit(True))
        out = out.where(guard)
    return out


def stage_purchases(
    events: DataFrame,
    start: str | None = None,
    end: str | None = None,
    extra_params: Mapping[str, tuple[str, str]] | None = None,
    keep=(),
) -> DataFrame:
    """One flat row per ``purchase`` event with a transaction id.

    Extracts the transaction id (untrimmed), integer revenue and the three UTM
    tags from the parameter bag, flattens ``traffic_source`` and converts the
    microsecond timestamp.  No deduplication.  ``extra_params`` lifts more
    keys; ``keep`` carries raw event columns (for example ``property_id``).
    """
    ev = events.where(F.col("event_name") == F.lit("purchase"))
    if start is not None:
        ev = ev.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        ev = ev.where(F.col("event_date") <= F.lit(end))
    bag = "event_params"
    extras = [param(bag, key, slot).alias(name) for name, (key, slot) in (extra_params or {}).items()]
    staged = ev.select(
        param(bag, "transaction_id", "string_value").alias("transaction_id"),
        param(bag, "value", "int_value").alias("ga4_revenue"),
        F.col("event_date"),
        from_micros("event_timestamp").alias("event_timestamp_utc"),
        F.col("traffic_source.source").alias("session_source"),
        F.col("traffic_source.medium").alias("session_medium"),
        param(bag, "utm_source", "string_value").alias("utm_source"),
        param(bag, "utm_medium", "string_value").alias("utm_medium"),
        param(bag, "utm_campaign", "string_value").alias("utm_campaign"),
        *extras,
        *keep,
    )
    return staged.where(F.col("transaction_id").isNotNull())


def clean_seed(seed: DataFrame) -> DataFrame:
    """Clean the text purchase seed.

    Drops rows whose id is NULL or empty, trims white space around ids (an id
    of only white space becomes empty text), and parses revenue and event time
    leniently: anything unparseable becomes NULL.
    """
    tid = F.col("transaction_id")
    return seed.where(tid.isNotNull() & (tid != F.lit(""))).select(
        F.regexp_replace(tid, r"^\s+|\s+$", "").alias("transaction_id"),
        lenient_number("ga4_revenue").alias("ga4_revenue"),
        F.col("event_date"),
        lenient_utc_timestamp("event_timestamp_utc").alias("event_timestamp_utc"),
    )


def parse_order_time(orders: DataFrame, column: str = "created_at", name: str = "created_at_utc") -> DataFrame:
    """Add the parsed whole-second ISO 8601 (``...Z``) creation time."""
    return orders.withColumn(name, iso_utc_seconds(column))


def shift_event_time(df: DataFrame, column: str = "event_timestamp", offset_hours: float = 0, zone: str | None = None,
                     name: str = "event_timestamp_utc") -> DataFrame:
    """Add ``name``: epoch microseconds as a UTC instant, optionally re-read as local time.

    With ``zone`` (an IANA zone name) the microseconds are read as wall time of
    that zone, using its offset on each date; with ``offset_hours`` a fixed
    shift is added instead.  A zone is preferred: a fixed offset is wrong for
    half of the year wherever daylight saving applies.
    """
    utc = from_micros(column)
    if zone is not None:
        value = wall_time_in_zone(utc, F.lit(zone))
    elif offset_hours:
        value = F.timestamp_micros(F.unix_micros(utc) + F.lit(int(round(offset_hours * 3_600_000_000))))
    else:
        value = utc
    return df.withColumn(name, value)


def normalize_event_time(events: DataFrame, properties: DataFrame | None = None) -> DataFrame:
    """Event microseconds as UTC, and read as wall time of the property's zone.

    ``properties`` maps ``property_id`` to an IANA ``time_zone``; it is a
    dimension with one row per web property and is joined by broadcast after
    checking its size (see :func:`reckon.operators.dims.small_dimension`).
    """
    from reckon.operators.dims import small_dimension

    out = events.select("event_date", "event_timestamp", "property_id")
    if properties is not None:
        zones = small_dimension(properties.select("property_id", "time_zone"), "property_id")
        out = out.join(zones, "property_id", "left")
    else:
        out = out.withColumn("time_zone", F.lit(None).cast("string"))
    utc = from_micros("event_timestamp")
    return out.select(
        "event_date",
        "event_timestamp",
        "property_id",
        "time_zone",
        utc.alias("event_timestamp_utc"),
        F.when(F.col("time_zone").isNotNull(), wall_time_in_zone(utc, F.col("time_zone"))).alias("local_as_utc"),
    )


def assign_event_id(purchases: DataFrame) -> DataFrame:
    """``purchase_{transaction_id}_{epoch microseconds}``; NULL if a part is NULL."""
    return purchases.select(
        "transaction_id",
        "event_timestamp_utc",
        F.concat(
            F.lit("purchase_"),
            F.col("transaction_id"),
            F.lit("_"),
            F.unix_micros("event_timestamp_utc").cast("string"),
        ).alias("event_id"),
    )


def page_context(events: DataFrame) -> DataFrame:
    """Page URL, host, path and referrer host of every event."""
    loc = param("event_params", "page_location", "string_value")
    ref = param("event_params", "page_referrer", "string_value")
    base = events.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        loc.alias("page_location"), ref.alias("page_referrer"),
    )
    return base.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "page_location",
        url_host("page_location").alias("page_host"),
        url_path("page_location").alias("page_path"),
        "page_referrer",
        url_host("page_referrer").alias("referrer_host"),
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Rows and purchases per shard and days of lateness (shard date minus UTC event date)."""
    days_late = F.datediff(yyyymmdd_date("event_date"), epoch_day(from_micros("event_timestamp")))
    return (
        events.select("event_date", days_late.cast("int").alias("days_late"), "event_name")
        .groupBy("event_date", "days_late")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
        )
    )


def repeated_param_keys(events: DataFrame) -> DataFrame:
    """Per shard and parameter key, events whose bag carries the key more than once.

    A repeated key makes a lookup ambiguous (the first entry wins), so this
    monitors the tracker's tagging quality.  The bag's distinct keys are
    exploded per event (a narrow step) before a partially aggregated count.
    """
    keys = F.col("event_params").getField("key")
    per_key = events.select(
        "event_date",
        "event_name",
        F.explode(F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))).alias("key"),
        keys.alias("_keys"),
    )
    occurrences = F.size(F.col("_keys")) - F.size(F.array_remove(F.col("_keys"), F.col("key")))
    return (
        per_key.where(occurrences > 1)
        .groupBy("event_date", "key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
        )
    )

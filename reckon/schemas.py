"""Declared schemas of every input and of the main intermediate tables.

Inputs are always read with these schemas, never inferred: inference is a
full extra pass over the data at scale, and partition inference would turn
the ``YYYYMMDD`` shard name into an integer.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

PARAM_VALUE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
        StructField("double_value", DoubleType()),
    ]
)

#: Repeated key/value records; a key may occur more than once, so not a map.
PARAM_BAG = ArrayType(StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE)]))

TRAFFIC_SOURCE = StructType(
    [
        StructField("source", StringType()),
        StructField("medium", StringType()),
        StructField("name", StringType()),
    ]
)

TRACKER_EVENTS = StructType(
    [
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("event_params", PARAM_BAG),
        StructField("user_pseudo_id", StringType()),
        StructField("user_id", LongType()),
        StructField("property_id", LongType()),
        StructField("traffic_source", TRAFFIC_SOURCE),
        StructField("device_category", StringType()),
    ]
)

SHOP_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_name", StringType()),
        StructField("property_id", LongType()),
        StructField("total_price", MONEY),
        StructField("currency", StringType()),
        StructField("financial_status", StringType()),
        StructField("created_at", StringType()),
        StructField("source_name", StringType()),
        StructField("landing_site", StringType()),
    ]
)

ORDER_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("order_id", StringType()),
        StructField("financial_status", StringType()),
        StructField("total_price", MONEY),
        StructField("updated_at", TimestampType()),
        StructField("delivered_by", StringType()),
    ]
)

DELIVERIES = StructType(
    [
        StructField("event_id", StringType()),
        StructField("transport", StringType()),
        StructField("received_at", TimestampType()),
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("event_params", PARAM_BAG),
        StructField("traffic_source", TRAFFIC_SOURCE),
        StructField("property_id", LongType()),
        StructField("user_id", LongType()),
        StructField("ip", StringType()),
        StructField("ad_storage", StringType()),
        StructField("analytics_storage", StringType()),
        StructField("user_properties", PARAM_BAG),
    ]
)

PURCHASE_SEED = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("ga4_revenue", StringType()),
        StructField("event_date", StringType()),
        StructField("event_timestamp_utc", StringType()),
    ]
)

WEB_PROPERTIES = StructType(
    [
        StructField("property_id", LongType()),
        StructField("property_name", StringType()),
        StructField("shop_domain", StringType()),
        StructField("time_zone", StringType()),
        StructField("currency", StringType()),
        StructField("server_side_cutover", TimestampType()),
    ]
)

FAILURE_MODES = StructType(
    [
        StructField("mode_id", StringType()),
        StructField("title", StringType()),
        StructField("severity", IntegerType()),
        StructField("probability", IntegerType()),
        StructField("detected_in", StringType()),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("currency", StringType()),
        StructField("day", DateType()),
        StructField("rate_to_usd", DecimalType(14, 8)),
    ]
)

#: Input tables by name, as laid out in a table folder (``<folder>/<name>.parquet``).
TABLES = {
    "tracker_events": TRACKER_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "order_updates": ORDER_UPDATES,
    "deliveries": DELIVERIES,
    "purchase_seed": PURCHASE_SEED,
    "web_properties": WEB_PROPERTIES,
    "failure_modes": FAILURE_MODES,
    "exchange_rates": EXCHANGE_RATES,
}

STAGED_PURCHASES = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("ga4_revenue", LongType()),
        StructField("event_date", StringType()),
        StructField("event_timestamp_utc", TimestampType()),
        StructField("session_source", StringType()),
        StructField("session_medium", StringType()),
        StructField("utm_source", StringType()),
        StructField("utm_medium", StringType()),
        StructField("utm_campaign", StringType()),
    ]
)

#: The ledger as the reconciliation reads it.
LEDGER = StructType(
    [
        StructField("order_id", StringType()),
        StructField("total_price", MONEY),
        StructField("financial_status", StringType()),
        StructField("created_at_utc", TimestampType()),
        StructField("has_ga4_match", BooleanType()),
    ]
)

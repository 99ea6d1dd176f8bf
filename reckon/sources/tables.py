"""Scans and sinks.

Every scan declares its schema.  Event logs may be a single Parquet file or a
folder partitioned by ``event_date``; either way the shard range is a plain
column predicate, which Spark turns into partition pruning on a partitioned
folder and into a Parquet row-group filter on a flat file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon import schemas
from reckon.functions.timeparse import iso_utc_seconds

#: Timestamp layout of the ledger CSV: ISO 8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that keep ids byte-exact: no trimming on either side, and
# quoted line breaks inside fields.
_CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a table folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from a table folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def scan_events(spark: SparkSession, path: str, start: str | None = None, end: str | None = None, schema=None) -> DataFrame:
    """Read event shards whose ``event_date`` (``YYYYMMDD`` text) lies in ``[start, end]``."""
    df = spark.read.schema(schema or schemas.TRACKER_EVENTS).parquet(path)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end))
    return df


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the order ledger as the reconciliation uses it.

    A raw shop export (with ``created_at`` text) is parsed under the
    whole-second ISO 8601 rule; a derived ledger CSV already carries
    ``created_at_utc``.
    """
    if fmt == "csv":
        return (
            spark.read.schema(schemas.LEDGER)
            .options(**_CSV_EXACT)
            # A character that no value holds: an empty id then stays empty text instead of turning NULL.
            .option("nullValue", "\u0001")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .csv(path)
        )
    raw = spark.read.schema(schemas.SHOP_ORDERS).format(fmt).load(path)
    return ledger_from_orders(raw)


def ledger_from_orders(orders: DataFrame) -> DataFrame:
    """The four ledger columns of a raw shop export, with the creation time parsed."""
    return orders.select(
        "order_id",
        "total_price",
        "financial_status",
        iso_utc_seconds("created_at").alias("created_at_utc"),
    )


def read_seed_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed purchase CSV as text, stripping white space from column names.

    Values may hold line breaks, for which Spark must read each file in one
    task.  Where none do, ``multiline=False`` lets many tasks share a large file.
    """
    raw = spark.read.options(**_CSV_EXACT).option("multiLine", multiline).csv(path)
    return raw.toDF(*[c.strip() for c in raw.columns])


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write text columns as headed CSV, keeping padding and line breaks in values."""
    df.write.mode("errorifexists").options(**_CSV_EXACT).csv(path)


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists") -> None:
    """Materialise a stage as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_ledger_csv(ledger: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ledger as headed CSV without an index column, keeping microseconds."""
    (
        ledger.write.mode(mode)
        .options(**_CSV_EXACT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def register_views(classified: DataFrame, health: DataFrame, prefix: str = "") -> None:
    """Publish the row-level and channel reports as replaceable temporary views."""
    classified.createOrReplaceTempView(f"{prefix}reconciled_orders")
    health.createOrReplaceTempView(f"{prefix}channel_attribution_health")

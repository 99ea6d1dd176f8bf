"""Channel credit: campaign tags restored from earlier visits, and revenue in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.numeric import percent
from reckon.functions.params import param
from reckon.functions.timeparse import epoch_day, from_micros
from reckon.operators.detect import find_stripped_utm
from reckon.operators.reconcile import FM01, FM03, VERIFIED
from reckon.operators.reports import channel_keys
from reckon.operators.staging import STAGED_COLUMNS, stage_purchases

UTM = ("utm_source", "utm_medium", "utm_campaign")
HOUR_MICROS = 3_600_000_000
RATE_SCALE = 8


def tagged_touches(events: DataFrame) -> DataFrame:
    """One row per visitor and instant with a campaign source: ``touch`` holds the time and the three tags.

    Of several at one instant, the smallest tags stay, NULL first.
    """
    tags = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", *[param("event_params", tag).alias(tag) for tag in UTM]
    )
    tagged = tags.where(~F.col("utm_source").isin("", "(not set)"))
    smallest = tagged.groupBy("user_pseudo_id", "event_timestamp").agg(F.min(F.struct(*UTM)).alias("tags"))
    return smallest.select(
        "user_pseudo_id", "event_timestamp", F.struct(F.col("event_timestamp").alias("at"), "tags.*").alias("touch")
    )


def recover_stripped_channels(events: DataFrame) -> DataFrame:
    """Staged purchases in which those without a campaign source take the tags of the visitor's latest earlier touch.

    ``recovered_from`` is the time of that touch, NULL for rows left as they were.  A visitor's events are
    searched hour by hour; a summary with one row per hour brings in the latest touch of the hours before, so
    that a visitor with very many events is spread over many tasks.
    """
    staged = stage_purchases(events, keep=("user_pseudo_id", "event_timestamp"))
    stripped = find_stripped_utm(staged)
    intact = staged.where(F.col("utm_source") != "(not set)").select(
        *STAGED_COLUMNS, F.lit(None).cast("timestamp").alias("recovered_from")
    )

    purchases = stripped.select("user_pseudo_id", "event_timestamp", F.struct(*STAGED_COLUMNS).alias("purchase"))
    visits = purchases.unionByName(tagged_touches(events), allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("event_timestamp") / F.lit(HOUR_MICROS))
    )
    same_hour = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    searched = visits.withColumn("recent", F.max("touch").over(same_hour)).where(F.col("purchase").isNotNull())
    hourly = visits.groupBy("user_pseudo_id", "hour").agg(F.max("touch").alias("latest"))
    earlier = hourly.select("user_pseudo_id", "hour", F.max("latest").over(hours_before).alias("earlier"))

    found = searched.join(earlier, ["user_pseudo_id", "hour"], "left").select(
        "purchase", F.coalesce("recent", "earlier").alias("touch")
    )
    kept = [F.col(f"purchase.{c}") for c in STAGED_COLUMNS if c not in UTM]
    restored = [
        F.when(F.col("touch").isNotNull(), F.col(f"touch.{tag}")).otherwise(F.col(f"purchase.{tag}")).alias(tag) for tag in UTM
    ]
    return intact.unionByName(found.select(*kept, *restored, from_micros("touch.at").alias("recovered_from")))


def rate_periods(rates: DataFrame) -> DataFrame:
    """The rate of each currency from its day up to the day before the next one; a day's largest rate counts."""
    daily = rates.groupBy("currency", "day").agg(F.max("rate_to_usd").alias("rate"))
    following = F.lead("day").over(Window.partitionBy("currency").orderBy("day"))
    return daily.select(F.col("currency").alias("rate_currency"), F.col("day").alias("first_day"), following.alias("next_day"), "rate")


def channel_health_in_usd(classified: DataFrame, rates: DataFrame) -> DataFrame:
    """The channel report in US dollars, at the rate of each purchase's UTC day.

    ``classified`` carries the event's currency as ``event_currency``.  Rows are added up per channel, day and
    currency before rates are looked up.  ``unconverted`` counts purchases with revenue but no rate.
    """
    status, revenue = F.col("integrity_status"), F.col("ga4_revenue")
    daily = (
        classified.where(status != F.lit(FM01))
        .groupBy(*channel_keys(), "event_currency", epoch_day("ga4_event_timestamp_utc").alias("day"))
        .agg(
            F.count(revenue).alias("conversions"),
            F.sum(revenue).cast("decimal(20,0)").alias("revenue"),
            F.count_if(status == F.lit(VERIFIED)).alias("verified"),
            F.sum(F.when(status == F.lit(FM03), revenue)).cast("decimal(20,0)").alias("leak"),
        )
    )
    in_force = (
        (F.col("event_currency") == F.col("rate_currency"))
        & (F.col("day") >= F.col("first_day"))
        & (F.col("next_day").isNull() | (F.col("day") < F.col("next_day")))
    )
    zero = F.lit(0).cast("decimal(38,8)")
    totals = (
        daily.join(rate_periods(rates), in_force, "left")
        .groupBy("source", "medium", "campaign")
        .agg(
            F.sum("conversions").alias("ga4_reported_conversions"),
            F.coalesce(F.sum(F.col("revenue") * F.col("rate")), zero).alias("usd"),
            F.sum("verified").alias("true_conversions"),
            F.coalesce(F.sum(F.col("leak") * F.col("rate")), zero).alias("leak_usd"),
            F.sum(F.when(F.col("rate").isNull(), F.col("conversions")).otherwise(0)).alias("unconverted"),
        )
    )

    def whole(column: str):
        return (F.col(column) * F.lit(10**RATE_SCALE)).cast("decimal(38,0)")

    return totals.where((F.round("usd", 2) > 0) | (F.col("unconverted") > 0)).select(
        "source",
        "medium",
        "campaign",
        "ga4_reported_conversions",
        F.round("usd", 2).cast("double").alias("reported_revenue_usd"),
        "true_conversions",
        F.round("leak_usd", 2).cast("double").alias("phantom_leak_usd"),
        percent(whole("leak_usd"), whole("usd")).alias("over_attribution_error_pct"),
        "unconverted",
    )

"""Consent applied to stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.history import running
from reckon.operators.routing import fully_consented


def enforce_consent(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Events without the user id where the user had not granted full consent by then; ``scrubbed`` marks them.

    Each proxy hit records its user's consent.  The latest hits up to the event decide; of several at one instant
    all must be full, and without any, consent counts as denied.  Events without a user id pass unchanged.
    """
    columns = [c for c in events.columns if c != "scrubbed"]
    anonymous = events.where(F.col("user_id").isNull()).select(*columns, F.lit(False).alias("scrubbed"))

    states = (
        deliveries.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id", "event_timestamp")
        .agg(F.bool_and(F.coalesce(fully_consented(), F.lit(False))).alias("full"))
        .select("user_id", "event_timestamp", F.struct("event_timestamp", "full").alias("state"))
    )
    known = events.where(F.col("user_id").isNotNull()).select("user_id", "event_timestamp", F.struct(*columns).alias("event"))
    timeline = known.unionByName(states, allowMissingColumns=True)
    judged = running(timeline, ["user_id"], "event_timestamp", {"in_force": ("max", "state")}).where(F.col("event").isNotNull())
    full = F.coalesce(F.col("in_force.full"), F.lit(False))
    kept = [F.when(full, F.col("event.user_id")).alias(c) if c == "user_id" else F.col(f"event.{c}") for c in columns]
    return anonymous.unionByName(judged.select(*kept, (~full).alias("scrubbed")))

"""Time expressions, all independent of the session time zone.

Instants are built from explicit UTC offsets, and calendar days are taken from
epoch microseconds, so a job gives the same answer whatever zone the session
is in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND

# Whole-second ISO 8601 in UTC with a literal 'Z', nothing around it.
ISO_UTC_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# 'YYYY-MM-DD HH:MM:SS', optional fraction of up to 6 digits, space or 'T', optional '+00:00' or 'Z'.
SEED_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(\+00:00|Z)?\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def from_micros(micros) -> Column:
    """Epoch microseconds as a UTC instant."""
    return F.timestamp_micros(_c(micros))


def iso_utc_seconds(text) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` exactly; fractional seconds, numeric
    offsets, padding, impossible dates and junk give NULL."""
    text = _c(text)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(ISO_UTC_SECONDS), parsed)


def lenient_utc_timestamp(text) -> Column:
    """Parse a UTC instant written ``YYYY-MM-DD HH:MM:SS[.ffffff][+00:00|Z]``
    (space or ``T``), keeping microseconds; other text gives NULL."""
    text = _c(text)
    ok = text.rlike(SEED_TIME)
    whole = F.concat(
        F.regexp_extract(text, SEED_TIME, 1), F.lit(" "), F.regexp_extract(text, SEED_TIME, 2), F.lit("Z")
    )
    seconds = F.try_to_timestamp(whole, F.lit("yyyy-MM-dd HH:mm:ssX"))
    fraction = F.rpad(F.regexp_extract(text, SEED_TIME, 4), 6, "0").cast("long")
    return F.when(ok & seconds.isNotNull(), F.timestamp_micros(F.unix_micros(seconds) + fraction))


def epoch_day(ts) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(_MICROS_PER_SECOND))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    delta = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    # Long division in Spark truncates toward zero.
    return F.when(delta >= 0, F.floor(delta / F.lit(_MICROS_PER_SECOND))).otherwise(
        -F.floor(-delta / F.lit(_MICROS_PER_SECOND))
    ).cast("long")


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    delta = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.when(delta >= 0, F.floor(delta / F.lit(_MICROS_PER_DAY))).otherwise(
        -F.floor(-delta / F.lit(_MICROS_PER_DAY))
    ).cast("int")


def wall_time_in_zone(ts, zone) -> Column:
    """The instant whose wall-clock reading in ``zone`` equals the UTC reading of ``ts``.

    A wall time in a skipped daylight-saving hour takes the offset in force
    before the change; a repeated wall time takes the earlier instant.
    """
    return F.to_utc_timestamp(_c(ts), _c(zone))


def add_seconds(ts, seconds) -> Column:
    """``ts`` plus a whole number of seconds, keeping microseconds."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) + _c(seconds).cast("long") * F.lit(_MICROS_PER_SECOND))


def yyyymmdd_date(text) -> Column:
    """A ``YYYYMMDD`` shard name as a date; NULL when it is not a valid date."""
    return F.try_to_date(_c(text), "yyyyMMdd")

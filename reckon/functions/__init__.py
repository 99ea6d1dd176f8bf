"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from reckon.functions.numeric import lenient_number, percent, ratio
from reckon.functions.params import key_occurrences, param
from reckon.functions.timeparse import (
    epoch_day,
    from_micros,
    iso_utc_seconds,
    lenient_utc_timestamp,
    seconds_between,
    wall_time_in_zone,
    whole_seconds_between,
)
from reckon.functions.urls import url_host, url_path

__all__ = [
    "epoch_day",
    "from_micros",
    "iso_utc_seconds",
    "key_occurrences",
    "lenient_number",
    "lenient_utc_timestamp",
    "param",
    "percent",
    "ratio",
    "seconds_between",
    "url_host",
    "url_path",
    "wall_time_in_zone",
    "whole_seconds_between",
]

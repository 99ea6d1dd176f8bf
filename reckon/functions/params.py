"""Lookups in the event parameter bag.

The bag is ``array<struct<key, value struct<string_value, int_value, double_value>>>``.
A lookup takes the first entry, in array order, whose key equals the name
exactly.  It is written with ``array_position`` and ``get`` rather than a
``filter`` lambda: both are code-generated, and neither explodes the array,
so staging stays a narrow, shuffle-free projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "double_value")


def _col(bag) -> Column:
    return F.col(bag) if isinstance(bag, str) else bag


def param(bag, key: str, slot: str = "string_value") -> Column:
    """The ``slot`` of the first entry named ``key``; NULL for a NULL or empty bag,
    an absent key or an empty slot."""
    if slot not in SLOTS:
        raise ValueError(f"unknown parameter slot {slot!r}; expected one of {SLOTS}")
    bag = _col(bag)
    position = F.array_position(bag.getField("key"), F.lit(key))
    # get() is 0-based and NULL out of range, so "absent" (position 0) gives NULL.
    return F.get(bag.getField("value").getField(slot), position - F.lit(1))


def key_occurrences(bag, key: str) -> Column:
    """How many entries of the bag carry ``key`` (0 for a NULL bag)."""
    keys = _col(bag).getField("key")
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))

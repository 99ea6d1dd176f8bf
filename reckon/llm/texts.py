"""Column expressions that every text operator shares.

White space is the space and the characters tab to carriage return, whatever
the session's locale; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, SPACES), "")


def one_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACES, " ")

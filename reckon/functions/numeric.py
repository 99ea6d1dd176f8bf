"""Exact rounding of percentages and lenient number parsing.

Rounding a double such as 1.005 differs between engines, so shares and rates
are computed from integers: ``round_half_away(f * num / den, d)`` is
``floor((2 * 10^d * f * |num| + |den|) / (2 * |den|))`` with the sign applied
afterwards.  Arithmetic runs on ``decimal(38,0)`` so large sums cannot overflow,
and the floor division is exact (the remainder is subtracted before dividing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _wide(value: int) -> Column:
    return F.lit(value).cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative integral decimals."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def ratio(num, den, digits: int = 2, factor: int = 1, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` decimals, as double.

    ``num_scale``/``den_scale`` are the decimal scales of money inputs, so that
    both sides become exact integers before dividing.  NULL when ``den`` is 0 or NULL.
    """
    num, den = _c(num), _c(den)
    n = F.abs(num * F.lit(10**num_scale)).cast(_WIDE) * _wide(factor * 10**digits * 10**den_scale)
    d = F.abs(den * F.lit(10**den_scale)).cast(_WIDE) * _wide(10**num_scale)
    q = _floor_div(n * _wide(2) + d, d * _wide(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**digits)))


def percent(num, den, digits: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``100 * num / den`` rounded half away from zero to ``digits`` decimals."""
    return ratio(num, den, digits=digits, factor=100, num_scale=num_scale, den_scale=den_scale)


def lenient_number(text) -> Column:
    """Text read as a decimal number after trimming white space; anything else,
    including ``NaN`` and infinities, is NULL."""
    trimmed = F.regexp_replace(_c(text), r"^\s+|\s+$", "")
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)

"""Counting and rounding helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolbook.functions.text import _col


def n_rows() -> Column:
    return F.count(F.lit(1))


def hits(c: Column | str) -> Column:
    """Rows whose flag is true; null when no row has a known flag value
    (the SQL ``SUM(flag = 1)`` convention)."""
    return F.sum(_col(c).cast("long"))


def count_true(c: Column | str) -> Column:
    """Rows whose flag is true; 0 when none (the dataframe convention)."""
    return F.count_if(_col(c).eqNullSafe(True))


def _floor_div(num: Column, den: Column) -> Column:
    """Integer floor division for a non-negative numerator.

    The remainder goes first: a decimal quotient with a fraction is rounded
    before it could be cut, which lifts values just below a whole number.
    """
    num, den = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return F.floor((num - num % den) / den)


def pct(part: Column | str, whole: Column | str, decimals: int = 2) -> Column:
    """100 * part / whole, rounded half up to ``decimals`` places, as a
    double; null when ``whole`` is 0 or a side is null."""
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    scale = 10 ** decimals
    units = _floor_div(part * (200 * scale) + whole, whole * 2)
    return F.when(whole > 0, (units.cast("double") / F.lit(float(scale))))


def mean_rounded(sum_units: Column, n: Column, unit_decimals: int = 7,
                 decimals: int = 6) -> Column:
    """Mean of values held as integer multiples of 10^-unit_decimals,
    rounded to ``decimals`` places with halves away from zero, as a double.

    Exact: |mean| in 10^-decimals units is (2|S| + k n) div (2 k n) with
    k = 10^(unit_decimals - decimals).
    """
    k = 10 ** (unit_decimals - decimals)
    s = sum_units.cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    mag = _floor_div(F.abs(s) * 2 + n * k, n * (2 * k))
    signed = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** decimals)))

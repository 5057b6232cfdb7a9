"""Value rules for flags, codes, coordinates and vehicle years.

Each function maps one raw (already token-nulled) string column to its
cleaned value with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolbook.functions.text import _col, nonempty, strip
from patrolbook.schema import (COORD_TYPE, FLAG_FALSE, FLAG_TRUE,
                               LATITUDE_RANGE, LONGITUDE_RANGE,
                               NOT_APPLICABLE, RACE_UNKNOWN,
                               VEHICLE_YEAR_RANGE)

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Wide enough for any plausible coordinate or year text.
_WIDE_DECIMAL = "decimal(38,17)"


def standardize_flag(c: Column | str) -> Column:
    """yes/y/true/1 -> true, no/n/false/0 -> false, anything else -> null.

    Case and outer white space do not matter. ``t``, ``1.0`` and ``maybe``
    are null, unlike a boolean cast.
    """
    x = F.lower(strip(c))
    return (F.when(x.isin(FLAG_TRUE), F.lit(True))
            .when(x.isin(FLAG_FALSE), F.lit(False)))


def parse_decimal(c: Column | str) -> Column:
    """Stripped text read as an exact decimal; null unless a plain number."""
    x = strip(c)
    return F.when(x.rlike(DECIMAL_PATTERN), x.try_cast(_WIDE_DECIMAL))


def _clean_coordinate(c: Column | str, lo: int, hi: int) -> Column:
    v = parse_decimal(c)
    return F.when((v != 0) & v.between(lo, hi), v).cast(COORD_TYPE)


def clean_latitude(c: Column | str) -> Column:
    """Latitude kept only when a number, not 0 and within [24, 50]."""
    return _clean_coordinate(c, *LATITUDE_RANGE)


def clean_longitude(c: Column | str) -> Column:
    """Longitude kept only when a number, not 0 and within [-125, -65]."""
    return _clean_coordinate(c, *LONGITUDE_RANGE)


def clean_vehicle_year(c: Column | str, lo: int = VEHICLE_YEAR_RANGE[0],
                       hi: int = VEHICLE_YEAR_RANGE[1]) -> Column:
    """A whole number within [lo, hi] (``2015.0`` gives 2015), else null."""
    v = parse_decimal(c)
    return F.when((v == F.floor(v)) & v.between(lo, hi),
                  v).cast("smallint")


def clean_state(c: Column | str) -> Column:
    """Strip and upper-case; kept only when exactly two characters."""
    x = F.upper(strip(c))
    return F.when(F.length(x) == 2, x)


def clean_race(c: Column | str) -> Column:
    """Strip and upper-case; NAN, empty, UNKNOWN and U become null."""
    x = F.upper(strip(c))
    return F.when(~x.isin(RACE_UNKNOWN), x)


def clean_gender(c: Column | str) -> Column:
    """Strip and upper-case; M and F kept, anything else is ``Unknown``."""
    x = F.upper(strip(c))
    return F.when(x.isin("M", "F"), x).otherwise(F.lit("Unknown"))


def fill_not_applicable(c: Column | str) -> Column:
    """Strip; null, empty or ``nan`` become ``Not Applicable``."""
    x = strip(c)
    return (F.when(x.isNull() | x.isin("", "nan"), F.lit(NOT_APPLICABLE))
            .otherwise(x))


def lookup_key(c: Column | str) -> Column:
    """The key under which make and colour codes are looked up."""
    return nonempty(F.upper(strip(c)))


def apply_alias(key: Column, matched: Column, target: Column) -> Column:
    """The looked-up value where a code matched, else the key itself."""
    return F.when(matched, target).otherwise(key)


def flag_to_int(c: Column | str) -> Column:
    """true -> 1, false -> 0, null -> null, as a tinyint."""
    return _col(c).cast("tinyint")

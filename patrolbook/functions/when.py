"""Date and clock-time rules and the time features derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolbook.functions.text import _col, strip
from patrolbook.schema import MAX_STOP_YEAR, TIME_OF_DAY_HOURS, WEEKDAYS

_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def parse_date_any_year(c: Column | str) -> Column:
    """``M/d/yyyy`` (one or two digit month and day), else ``yyyy-MM-dd``;
    impossible dates (02/30, month 13) and other text give null.

    Texts of the first form are put in the order of the second, as a cast takes far less time
    than a date pattern.
    """
    c = _col(c)
    month_day = F.replace(F.substring(c, 1, F.length(c) - 5), F.lit("/"), F.lit("-"))
    return (F.when(c.rlike(_US_DATE), F.concat(F.substring(c, -4, 4), F.lit("-"), month_day).try_cast("date"))
            .when(c.rlike(_ISO_DATE), c.try_cast("date")))


def cap_year(d: Column | str, max_year: int = MAX_STOP_YEAR) -> Column:
    """The date, or null when its year is after ``max_year``."""
    d = _col(d)
    return F.when(F.year(d) <= max_year, d)


def parse_date(c: Column | str, max_year: int = MAX_STOP_YEAR) -> Column:
    """``parse_date_any_year`` with dates after ``max_year`` nulled (there
    is no lower bound)."""
    return cap_year(parse_date_any_year(c), max_year)


def clock_text(c: Column | str) -> Column:
    """The stripped text with each ``.`` made ``:``."""
    return F.replace(strip(c), F.lit("."), F.lit(":"))


def parse_clock(x: Column | str) -> Column:
    """``HH:mm:ss`` from text that must be three one- or two-digit numbers
    with hour 0-23 and minute and second 0-59, else null."""
    x = _col(x)
    parts = [F.substring_index(x, ":", 1), F.substring_index(F.substring_index(x, ":", 2), ":", -1), F.substring_index(x, ":", -1)]
    padded = F.concat_ws(":", *[F.lpad(p, 2, "0") for p in parts])
    return F.when(x.rlike(_CLOCK), F.when(F.length(x) == 8, x).otherwise(padded))


def parse_time(c: Column | str) -> Column:
    """Clock time as ``HH:mm:ss``, or null (see ``parse_clock``)."""
    return parse_clock(clock_text(c))


def stop_hour(time_text: Column | str) -> Column:
    """Hour of a ``HH:mm:ss`` time, as a tinyint."""
    return F.substring(_col(time_text), 1, 2).try_cast("tinyint")


def time_of_day(hour: Column | str) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise,
    Unknown for a missing hour."""
    hour = _col(hour)
    expr = F.when(hour.isNull(), F.lit("Unknown"))
    for name, lo, hi in TIME_OF_DAY_HOURS:
        expr = expr.when(hour.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("Night"))


def day_of_week(date: Column | str) -> Column:
    """Full English weekday name."""
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(_col(date)))


def month_of(date: Column | str) -> Column:
    return F.month(_col(date)).cast("tinyint")


def year_of(date: Column | str) -> Column:
    return F.year(_col(date)).cast("smallint")

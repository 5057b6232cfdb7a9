"""Edge cases of the row-level cleaning rules."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patrolbook.functions import values as V
from patrolbook.functions import when as W
from patrolbook.functions.numeric import mean_rounded, pct
from patrolbook.functions.text import strip, title_text, upper_text

NBSP = " "


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_strip_unicode_white_space(spark):
    assert apply(spark, strip, [f"\t{NBSP} a b{NBSP}\n", None]) == ["a b", None]


def test_title_case_runs_of_letters(spark):
    got = apply(spark, title_text, ["DRIVER'S i-270/rt 2ND", "SAINT-ÉLOI", "ESERO",
                                    "   ", None, "a1b"])
    assert got == ["Driver'S I-270/Rt 2Nd", "Saint-Éloi", "Esero", None, None, "A1B"]


def test_title_case_agrees_with_the_rule_on_odd_text(spark):
    samples = ["o'NEIL st", "  mixed\tCASE  ", "ÜBER-straße 12b", "x--y", "line\nbreak"]
    got = apply(spark, title_text, samples)

    def rule(s):
        out, prev_letter = [], False
        for ch in s.strip().lower():
            out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
            prev_letter = ch.isalpha()
        return "".join(out) or None
    assert got == [rule(s) for s in samples]


def test_upper_text(spark):
    assert apply(spark, upper_text, [" 4th district ", "", None]) == ["4TH DISTRICT", None, None]


def test_flags(spark):
    got = apply(spark, V.standardize_flag,
                ["Yes", "y", " TRUE ", "1", "No", "n", "false", "0", "t", "1.0", "maybe", None])
    assert got == [True] * 4 + [False] * 4 + [None] * 4


def test_dates(spark):
    got = apply(spark, W.parse_date, ["02/29/2024", "02/30/2024", "not a date", "12/31/2026",
                                      "01/01/2027", "3/9/2018", "2019-02-28", "2019-02-29",
                                      "13/01/2020", "00/00/0000", "1/1/1900", None])
    d = datetime.date
    assert got == [d(2024, 2, 29), None, None, d(2026, 12, 31), None, d(2018, 3, 9),
                   d(2019, 2, 28), None, None, None, d(1900, 1, 1), None]


def test_times(spark):
    got = apply(spark, W.parse_time, ["23.11.00", "7:5:9", "24:00:00", "23:11", None,
                                      " 14:05:00", "1:2:3 ", "12:60:00", "noon", "123:1:1"])
    assert got == ["23:11:00", "07:05:09", None, None, None, "14:05:00", "01:02:03",
                   None, None, None]


def test_dates_and_times_are_read_without_date_patterns(spark):
    """Patterns take several times longer, and cleaning reads a date and a time per record."""
    rows = spark.createDataFrame([("2/29/2024", "7.5:09"), ("02/30/2024", "24:00:00"), ("1/2/2024\n", "1:2:3:4")], "d string, t string")
    read = rows.select(W.parse_date("d").alias("d"), W.parse_time("t").alias("t")).select("*", W.day_of_week("d").alias("w"))
    assert [tuple(r) for r in read.collect()] == [(datetime.date(2024, 2, 29), "07:05:09", "Thursday"), (None, None, None), (None, None, None)]
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f in plan for f in ("gettimestamp", "date_format"))


def test_time_of_day(spark):
    got = apply(spark, W.time_of_day, [4, 5, 11, 12, 16, 17, 20, 21, 0, None], "int")
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening",
                   "Evening", "Night", "Night", "Unknown"]


def test_coordinates(spark):
    lat = apply(spark, V.clean_latitude, ["24", "50", "0", "23.99", "x", "39.0.1", " 39.1234567 ", None])
    assert lat == [Decimal("24.0000000"), Decimal("50.0000000"), None, None, None, None,
                   Decimal("39.1234567"), None]
    lon = apply(spark, V.clean_longitude, ["-125", "-65", "77.1", "0.0", "-77.5"])
    assert lon == [Decimal("-125.0000000"), Decimal("-65.0000000"), None, None,
                   Decimal("-77.5000000")]


def test_codes(spark):
    assert apply(spark, V.clean_state, [" md", "XX", "12", "Maryland", "M", None]) == \
        ["MD", "XX", "12", None, None, None]
    assert apply(spark, V.clean_race, [" white", "u", "Unknown", "NAN", " ", None]) == \
        ["WHITE", None, None, None, None, None]
    assert apply(spark, V.clean_gender, ["m ", "Male", "U", None, "f"]) == \
        ["M", "Unknown", "Unknown", "Unknown", "F"]
    assert apply(spark, V.fill_not_applicable, [None, " ", "nan", " Citation "]) == \
        ["Not Applicable", "Not Applicable", "Not Applicable", "Citation"]


def test_vehicle_year(spark):
    got = apply(spark, V.clean_vehicle_year, ["1960", "2026", "2015.0", "1959", "2027", "0",
                                              "20O8", "2015.5", " 2001 ", None])
    assert got == [1960, 2026, 2015, None, None, None, None, None, 2001, None]


@pytest.mark.parametrize("a,b,dec,expected", [
    (1, 3, 2, 33.33), (2, 3, 2, 66.67), (1, 8, 2, 12.5), (201, 20000, 2, 1.01),
    (6, 10, 1, 60.0), (2, 3, 1, 66.7), (1, 3, 1, 33.3), (0, 5, 2, 0.0), (1, 0, 2, None)])
def test_half_up_percentages(spark, a, b, dec, expected):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(pct("a", "b", dec)).first()[0] == expected


def test_exact_rounded_means(spark):
    # 0.0000005 exactly rounds away from zero in both directions.
    df = spark.createDataFrame([(5, 1), (-5, 1), (15, 2), (4, 1)], "s long, n long")
    got = [r[0] for r in df.select(mean_rounded(F.col("s"), F.col("n"))).collect()]
    assert got == [0.000001, -0.000001, 0.000001, 0.0]

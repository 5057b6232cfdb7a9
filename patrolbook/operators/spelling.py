"""Proposals for the make lookup: spellings one typing slip from a known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.functions.numeric import n_rows
from patrolbook.functions.values import lookup_key


def _one_letter_less(text: Column) -> Column:
    """The text itself and every text with one of its characters deleted."""
    n = F.length(text)
    shorter = F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))))
    return F.array_distinct(F.concat(F.array(text), F.coalesce(shorter, F.array().cast("array<string>"))))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters changed places between ``a`` and ``b``."""
    n = F.length(a)
    places = F.when(n > 1, F.sequence(F.lit(1), n - 1))
    return F.exists(places, lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, n)) == b)


def make_alias_proposals(cleaned: DataFrame, make_aliases: DataFrame) -> DataFrame:
    """Makes in the records that no alias knows, with every known make that stands
    behind a spelling one slip away, and the records that have them.

    A slip inserts, deletes or replaces a character or swaps two neighbours. Any two
    texts one slip apart are equal once at most one character of each is deleted, so
    an equi-join on these forms finds all pairs without comparing every two.
    """
    known = (make_aliases.select(lookup_key(F.col("code")).alias("spelling"), F.col("make").alias("proposed"))
             .union(make_aliases.select("make", "make")).dropna().distinct())
    found = (cleaned.where(F.col("make").isNotNull()).groupBy(F.col("make").alias("found")).agg(n_rows().alias("rows"))
             .join(known.select(F.col("spelling").alias("found")), "found", "left_anti"))
    near = (found.withColumn("form", F.explode(_one_letter_less(F.col("found"))))
            .join(known.withColumn("form", F.explode(_one_letter_less(F.col("spelling")))), "form"))
    slip = (F.levenshtein("found", "spelling") == 1) | F.coalesce(_swapped(F.col("found"), F.col("spelling")), F.lit(False))
    return near.where(slip).select("found", "proposed", "rows").distinct()

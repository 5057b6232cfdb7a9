"""Removal of a site's boilerplate lines.

A line that stands on a large share of a site's pages is navigation, a notice
or an advertisement, whatever it says. For each site, the number of pages that
hold a line is divided by the number of its pages; lines above the ratio go,
however much of a page they are. Only lines of pages that are copies of each
other stay, since near-duplicate removal handles those: most pages that hold
the line have all their lines in common, and the others alone are too few.

Defined results: pages without a site count as one site. Lines are compared
without the white space around them; blank lines always stay. Null texts stay
null. Repeated rows count as pages of their own. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.session import stable

#: Share of a site's pages above which a line is boilerplate.
MAX_SHARE = 0.02
#: Pages that must hold the line, so that small sites keep what two pages share.
MIN_PAGES = 5
#: Lines and characters of the lists that are sent to every executor, at most (some 8 MB).
MAX_BROADCAST = 1_000_000


def _digest(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``digests``: its boilerplate lines, by 64-bit hash.

    ``pages`` has ``site`` and ``text``. Lines are counted by site and hash
    before anything is shuffled, so a site with most of the pages is no
    heavier than others. A site's list holds at most its mean number of lines
    per page divided by ``max_share``.
    """
    total = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    cut = pages.select("site", F.transform(F.split("text", "\n"), _digest).alias("digests"))
    lines = cut.select("site", F.xxhash64("digests").alias("page"), F.explode(F.array_distinct("digests")).alias("digest"))
    counts = (lines.where(F.col("digest") != _digest(F.lit(""))).groupBy("site", "digest", "page").agg(F.count("*").alias("n"))
              .groupBy("site", "digest").agg(F.sum("n").alias("n"), F.max("n").alias("copies")))
    many = lambda n: (n >= min_pages) & (n > max_share * F.col("n_pages"))
    mostly_copies = 2 * F.col("copies") > F.col("n")
    return (counts.where(F.col("n") >= min_pages).join(total, "site")
            .where(many(F.col("n")) & (~mostly_copies | many(F.col("n") - F.col("copies"))))
            .groupBy("site").agg(F.collect_list("digest").alias("digests")))


def drop_boilerplate(docs: DataFrame, site: Column | None = None, max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    ``site`` tells the site of a row; by default it is the column ``source``.
    """
    of = F.coalesce((F.col("source") if site is None else site).cast("string"), F.lit(""))
    found = stable(boilerplate_lines(docs.select(of.alias("site"), "text"), max_share, min_pages))
    size = found.agg(F.sum(F.size("digests") + F.length("site") + 8)).first()[0] or 0
    if size <= MAX_BROADCAST:  # else both sides are shuffled by site, and Spark splits large sites
        found = F.broadcast(found)
    rows = docs.select(F.struct("*").alias("row"), of.alias("site")).join(found, "site", "left")
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("digests", _digest(x))), "\n")
    new = F.when(F.col("digests").isNull(), text).otherwise(kept)
    return rows.select(*(new.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))

"""Judging pages by their URL: rules first, then trust along links.

A rule allows or blocks a host, with its subdomains, below a path. Where no
rule fits, the link graph decides: trust spreads from hosts whose pages the
rules allow along their links (personalised PageRank), distrust spreads from
hosts whose pages they block to those that link there, and a host is blocked
when its distrust exceeds its trust by a threshold. A host takes on the mean
distrust of the hosts it links to, so it doesn't matter how many others link
there too; rarely linked hosts weigh more than those that everyone links to.

Defined results: a null URL, or one without ``://``, has an empty host and an
empty path and is allowed. Hosts without links keep what their own pages
give. Repeated rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.session import stable

#: Share of a host's score that its neighbours pass on.
DAMPING = 0.85
#: A host whose pages are all blocked starts at 1.
MAX_DISTRUST = 0.5
#: Scores have settled once none of them changes by more in a round.
SETTLED = 1e-4
#: Bytes of the list of blocked hosts that is sent to every executor, at most.
MAX_BROADCAST = 8_000_000

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``size``, ``rule`` and ``verdict`` of the longest rule that fits, else null.

    Rules are looked up by the host and every domain above it, within the row: no page
    is moved for it. They are part of the plan, so this is for some thousand rules.
    """
    if not rules:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    by_domain = defaultdict(list)
    for domain, below, verdict in rules:
        by_domain[domain].append(F.struct(F.lit(len(domain + below)).alias("size"), F.lit(domain + below).alias("rule"),
                                          F.lit(verdict).alias("verdict"), F.lit(below).alias("below")))
    table = F.create_map(*(x for domain, found in by_domain.items() for x in (F.lit(domain), F.array(*found))))
    labels = F.split(host, r"\.")
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    known = F.flatten(F.array_compact(F.transform(above, lambda domain: F.try_element_at(table, domain))))
    return F.array_max(F.filter(known, lambda r: F.startswith(path, r["below"])))


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """``host``, ``trust`` and ``distrust``.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` between 0 and 1;
    ``links`` has distinct pairs ``a``, ``b`` of hosts of which a links to b.
    A score is the host's own seed and what neighbours pass on, so a host
    without neighbours keeps its seed. Trust is divided among the hosts that a
    host links to. Distrust is averaged over them, each weighted by one over the
    number of hosts that link to it. What is passed on shrinks by the damping in
    every round, so the scores always settle.
    """
    along = links.join(links.groupBy("a").agg(F.count("*").alias("n")), "a").select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "n")
    linked = links.join(links.groupBy("b").agg(F.count("*").alias("n")), "b")
    weights = linked.groupBy("a").agg(F.sum(1 / F.col("n")).alias("weights"))
    against = linked.join(weights, "a").select(F.lit("distrust"), "b", "a", F.col("n") * F.col("weights"))
    edges = stable(along.union(against))
    own = stable(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0"))
    scores = own
    change = None if edges.isEmpty() else 1.0
    while change is not None and change > settled:
        passed = scores.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") / F.col("n")).alias("score"))
        new = stable(own.select("kind", "host", "score").union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        change = new.withColumnRenamed("score", "new").join(scores, ["kind", "host"], "left").agg(
            F.max(F.abs(F.col("new") - F.coalesce("score", F.lit(0.0))))).first()[0]
        scores = new
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row
    of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` are (host, path, "allow" or "block"); the longest that fits
    wins. A page that no rule fits gets its host's verdict.
    """
    url = F.coalesce("url", F.lit(""))
    placed = pages.select("page_id", host_of(url).alias("host"), F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"))
    ruled = placed.withColumn("best", fitting_rule(F.col("host"), F.col("path"), rules))

    share = lambda verdict, name: F.avg((F.coalesce("best.verdict", F.lit("")) == verdict).cast("double")).alias(name)
    seeds = ruled.groupBy("host").agg(share("allow", "trust"), share("block", "distrust"))
    links = (pages.select(host_of(F.col("url")).alias("a"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(LINK), 1), lambda x: host_of(F.concat(F.lit(":"), F.regexp_replace(x, "^[^/]*:", "")))))).alias("b"))
        .where("a <> b and a <> '' and b <> ''").distinct())
    blocked = stable(host_scores(seeds, links).where(F.col("distrust") - F.col("trust") > max_distrust).select("host", F.lit("block").alias("by_host")))
    size = blocked.agg(F.sum(F.octet_length("host") + 16)).first()[0] or 0
    if size <= MAX_BROADCAST:  # else pages are shuffled by host, and Spark splits large hosts
        blocked = F.broadcast(blocked)
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "by_host", F.lit("allow")).alias("verdict"))

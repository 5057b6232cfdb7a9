"""Verdicts by links on pages made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from patrolbook.llm import url_trust


@pytest.mark.parametrize("n", [2, 100])
def test_hosts_that_link_to_a_blocked_host_are_blocked_however_many(spark, n):
    spam, fine = '<a href="http://bad.org/p">', '<a href="http://fine.org/p">'
    rows = [(i, f"http://farm{i}.org/", spam) for i in range(n)] + [(1000 + i, f"http://reader{i}.org/", fine) for i in range(n)]
    portal = "".join(f'<a href="http://small{i}.org/">' for i in range(20))
    rows += [(2000, "http://bad.org/p", None), (2001, "http://portal.org/", portal + spam)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.verdict for r in url_trust.judge_pages(pages, [("bad.org", "/", "block")]).collect()}
    assert {p for p, verdict in got.items() if verdict == "block"} == {*range(n), 2000}


def test_scores_solve_the_equations_of_both_walks(spark):
    """A random graph with a long chain, which takes many rounds, against the exact solution."""
    rng, n = random.Random(5), 40
    links = {(i, i + 1) for i in range(12)} | {(a, b) for a, b in ((rng.randrange(n), rng.randrange(n)) for _ in range(80)) if a != b}
    seeds = [(str(i), float(i % 7 == 0), float(i % 5 == 1)) for i in range(n)]
    got = url_trust.host_scores(spark.createDataFrame(seeds, "host string, trust double, distrust double"),
                                spark.createDataFrame([(str(a), str(b)) for a, b in links], "a string, b string"), settled=1e-4)
    out, into = np.zeros((n, n)), np.zeros((n, n))
    linked = np.bincount([b for _, b in links], minlength=n)
    for a, b in links:
        out[b, a], into[a, b] = 1, 1 / linked[b]
    out /= np.maximum(out.sum(axis=0), 1)
    into /= np.where(into.sum(axis=1) > 0, into.sum(axis=1), 1)[:, None]
    trust = np.linalg.solve(np.eye(n) - url_trust.DAMPING * out, [s[1] for s in seeds])
    distrust = np.linalg.solve(np.eye(n) - url_trust.DAMPING * into, [s[2] for s in seeds])
    found = {int(r.host): (r.trust, r.distrust) for r in got.collect()}
    for i in range(n):
        assert found.get(i, (0, 0)) == pytest.approx((trust[i], distrust[i]), abs=2e-3)


def test_longest_rule_wins_for_host_and_subdomains(spark):
    rules = [("org", "/", "allow"), ("news.org", "/a/", "block"), ("news.org", "/a/b/", "allow")]
    urls = {"http://x.org/": "org/", "http://m.news.org/a/1": "news.org/a/", "http://news.org/a/b/2": "news.org/a/b/",
            "http://oldnews.org/a/": "org/", "http://org": None, "nothing": None, None: None, "http://a.b./x": None}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    got = {r.page_id: r.rule for r in url_trust.judge_pages(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert {r.verdict for r in url_trust.judge_pages(pages, []).collect()} == {"allow"}

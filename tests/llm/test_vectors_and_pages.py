"""Vector links and page verdicts against plain Python, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from patrolbook.llm import embedding_links, url_trust


@pytest.mark.parametrize("group_rows", [5, 4096])
def test_vector_links(spark, group_rows):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    near = np.concatenate([base, *(base[:10] + 0.03 * rng.standard_normal((10, 16)) for _ in range(12)), base[:3]])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(near)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [None] + [1.0] * 15, "x"), (903, [float("nan")] * 16, "x"), (904, [1.0, 2.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, copies string")
    got = {r.vec_id: r for r in embedding_links.link_vectors(table, group_rows=group_rows).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(near))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == min(np.flatnonzero(linked[i])) for i in range(len(near)))
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    assert embedding_links.link_vectors(table.limit(0)).count() == 0


def test_page_verdicts(spark):
    rules = [("com", "/", "allow"), ("bad.org", "/", "block"), ("net", "/x/", "block"), ("a.net", "/x/y", "allow")]
    spam = '<a href="http://bad.org/p">'
    rows = [
        (1, "HTTP://Shop.COM/a?b", None), (2, "http://www.bad.org/q#r", ""), (3, "https://a.net/x/yes", None), (4, "https://b.net/x/yes", None),
        (5, None, spam), (6, "no scheme", spam), (7, "http://friend.org/", spam), (8, "http://plain.org/", "<p>"), (9, "x://bad.org", None), (9, "x://bad.org/", None),
    ]
    got = sorted((tuple(r) for r in url_trust.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()), key=str)
    assert got == sorted([
        (1, "shop.com", "/a", "com/", "allow"), (2, "www.bad.org", "/q", "bad.org/", "block"), (3, "a.net", "/x/yes", "a.net/x/y", "allow"),
        (4, "b.net", "/x/yes", "net/x/", "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "friend.org", "/", None, "allow"),
        (8, "plain.org", "/", None, "allow"), (9, "bad.org", "", None, "allow"), (9, "bad.org", "/", "bad.org/", "block")], key=str)


def test_distrust_spreads_to_those_that_link(spark):
    seeds = spark.createDataFrame([("bad", 0.0, 1.0), ("good", 1.0, 0.0), ("farm", 0.0, 0.0), ("far", 0.0, 0.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("farm", "bad"), ("good", "far")], "a string, b string")
    got = {r.host: (round(r.trust, 2), round(r.distrust, 2)) for r in url_trust.host_scores(seeds, links).collect()}
    assert got == {"bad": (0.0, 1.0), "good": (1.0, 0.0), "farm": (0.0, 0.85), "far": (0.85, 0.0)}

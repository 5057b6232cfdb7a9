"""Boilerplate lines on short pages and on copies, made up for the tests."""

from __future__ import annotations

from patrolbook.llm import site_lines


def test_short_pages_lose_long_notices_and_copies_stay(spark):
    notice = "This site uses cookies to remember what its readers like, as its notice explains at length."
    short = [f"{notice}\nNews {i}" for i in range(30)]
    mirrored = [f"{notice}\nReport {i // 2}" for i in range(20)]
    copies = ["The same story\nin two lines"] * 10 + ["The same story\nin two lines\nand one more"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(short + mirrored + copies)], "doc_id bigint, text string, source string")
    got = [r.text for r in site_lines.drop_boilerplate(docs).orderBy("doc_id").collect()]
    assert got == [f"News {i}" for i in range(30)] + [f"Report {i // 2}" for i in range(20)] + copies

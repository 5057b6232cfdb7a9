"""Outer white space and capitals, also in texts that hold unusual characters."""

from __future__ import annotations

from patrolbook.functions.text import WHITESPACE, WORD_MARK, strip, title_text


def test_outer_white_space_and_words(spark):
    # Odd texts made up for the test.
    texts = [f"{a}{b}{a}" for a in [*WHITESPACE, "", "\x7f", "~", "\x00"] for b in ("", "o'NEIL i-270/2ND x", f"a{WORD_MARK} b", "éa ßb")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip("t"), title_text("t")).collect()

    def title(s):
        return "".join(c.upper() if i == 0 or not s[i - 1].isalpha() else c for i, c in enumerate(s.lower())) or None

    assert [tuple(r) for r in rows] == [(t, t.strip(), title(t.strip())) for t in texts]

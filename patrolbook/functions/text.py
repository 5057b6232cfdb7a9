"""Text rules: missing tokens, Unicode-aware stripping, upper and title case.

All rules are built-in Spark expressions and stay inside whole-stage code
generation, except ``title_text``, whose array lambdas for texts beyond ASCII run
interpreted but still inside the JVM.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolbook.schema import MISSING_TOKENS

# Every character Python treats as white space (str.isspace): ASCII
# controls, no-break and typographic spaces, line and paragraph separators.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1))
                     if ch.isspace())
# Put before a space that is only there to begin a word; texts that hold it are taken apart.
WORD_MARK = "\x01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(sql_string(t) for t in MISSING_TOKENS)


def null_tokens(c: Column | str) -> Column:
    """Null when the cell is empty or exactly one of the missing tokens.

    Given a column name, the rule is built as one SQL expression (a single
    call into the JVM instead of one per token).
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN CAST(`{c}` AS STRING) IN ({_TOKENS_SQL}) THEN NULL "
                      f"ELSE CAST(`{c}` AS STRING) END")
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break...).

    Texts that begin and end with a visible ASCII character have none. They are told by
    comparing bytes, as looking for each kind of white space takes many times longer.
    """
    c = _col(c)
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def nonempty(c: Column) -> Column:
    """Null when the text is empty."""
    return F.when(F.length(c) > 0, c)


def strip_text(c: Column | str) -> Column:
    """Strip; a value empty after stripping becomes null. Case is kept."""
    return nonempty(strip(c))


def upper_text(c: Column | str) -> Column:
    """Strip and upper-case; empty becomes null."""
    return nonempty(F.upper(strip(c)))


def title_text(c: Column | str) -> Column:
    """Strip, lower-case, then capitalise the first character of every
    maximal run of letters (any script); empty becomes null.

    ``DRIVER'S i-270/rt 2ND`` gives ``Driver'S I-270/Rt 2Nd``. Spark's
    ``initcap`` differs: it only starts words after spaces. Plain ASCII texts
    get a marked space before their other words, so that it serves for them; it
    is many times faster than taking a text apart, which the rest need.
    """
    stripped = strip(c)
    lowered = F.lower(stripped)
    ascii_only = (F.octet_length(stripped) == F.length(stripped)) & ~F.contains(stripped, F.lit(WORD_MARK))
    spaced = F.regexp_replace(lowered, r"[^a-z ](?=[a-z])", f"$0{WORD_MARK} ")
    marked = F.replace(F.initcap(spaced), F.lit(f"{WORD_MARK} "), F.lit(""))
    return F.when(F.length(stripped) > 0, F.when(ascii_only, marked).otherwise(_title_by_runs(lowered)))


def _title_by_runs(lowered: Column) -> Column:
    # Each match is an optional run of non-letters followed by an optional
    # run of letters; both extractions see the same matches, so the two
    # arrays line up element by element.
    pattern = r"(\P{L}*)(\p{L}*)"
    gaps = F.regexp_extract_all(lowered, F.lit(pattern), 1)
    words = F.regexp_extract_all(lowered, F.lit(pattern), 2)
    return F.array_join(
        F.zip_with(gaps, words,
                   lambda g, w: F.concat(g, F.upper(F.substring(w, 1, 1)),
                                         F.substring(w, 2, 2147483647))),
        "")

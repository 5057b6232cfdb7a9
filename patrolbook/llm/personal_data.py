"""Finding and redacting personal data: e-mail and IP addresses, payment cards
and phone numbers.

Strict patterns with their checks (octets, check digits, lengths) find what is
certain. Looser patterns propose further spans, which may overlap. Boosted
trees judge those that lie outside the certain spans: they learn, over the
whole collection, how often a candidate of the same looks is right by its
written form, its check and the words before it. A threshold calibrated on the
same labels selects what is redacted besides the certain spans, so a collection
may hold any number of such additions, also without a single certain span.

Defined results: a null text counts as empty and has no spans. Spans are in
characters (code points), the end exclusive. Repeated rows are judged alike.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.session import stable

KINDS = ("email", "ip", "card", "phone")

#: What is certain once it passes its check. Possessive quantifiers and the look behind only save time on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall candidates.
LOOSE = {
    "email": r"(?:\G|(?<![^\s@<>()\[\],;:\"]))[^\s@<>()\[\],;:\"]++\s?@\s?[^\s@<>()\[\],;:\"]*\w",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\s?[.,]\s?[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20._/-]?[0-9]{3,6}){2,4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\(?[0-9]{2,4}\)?[\x20./-]){1,3}[0-9]{3,4}[\x20./-]?[0-9]{3,4}(?![0-9A-Za-z])",
}
#: How candidates are written that are right without a word that names them: an address with a domain; dots
#: only; any card; an area code of three digits before three and four more, or a leading zero.
WRITTEN = {
    "email": r"^[\p{L}\p{N}._%+'-]+\s?@\s?(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}$",
    "ip": r"^[0-9]{2,3}[^,]*$",
    "card": r"^",
    "phone": r"^(?:\(?[2-9][0-9]{2}\)?[\x20./-][0-9]{3}[\x20./-]?[0-9]{4}|\(?0[0-9]{1,3}\)?[\x20./-].*)$",
}
_BEFORE = r"(?i)(?<![a-z])(?:%s)\w{0,8}\W{0,3}\w{0,8}\W{0,3}$"
#: Words that name a kind when they stand before it, and words that name other numbers.
NAMED = {
    "email": _BEFORE % "e-?mail|contact|address",
    "ip": _BEFORE % "ip(?![a-z])|host|server|address",
    "card": _BEFORE % "card|visa|credit",
    "phone": _BEFORE % "tel(?!l)|phone|cell|call|fax|mobile|contact",
}
OTHER = _BEFORE % "order|invoice|isbn|issn|doi|serial|version|item|ticket|tracking|sku"
#: Share of the added candidates of each kind that must be right.
MIN_PRECISION = 0.95
#: Candidates of the same looks that count in training, at most, so that frequent looks don't hide rare ones.
MAX_WEIGHT = 100
FEATURES = ["kind", "digits", "groups", "longest", "brackets", "separators", "commas", "letters", "checked", "context", "before"]


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """``start``, ``kind``, ``end`` and ``hit`` of every match, left to right."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["1"])
        end = start + F.length(pair["0"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["0"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.filter(F.arrays_zip(hits, F.split(text, pattern, -1)), lambda p: p["0"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(F.size(hits) > 0, found).otherwise(none)


def _passes(kind: str) -> Callable[[Column], Column]:
    """The check of a strict match of ``kind``."""
    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["hit"], "[^0-9]", "")
        if kind == "ip":
            octet = F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
            return F.forall(F.split(span["hit"], r"\."), lambda p: F.regexp_like(p, octet))
        if kind == "card":
            return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return check


def _all_spans(patterns: dict[str, str], checked: bool) -> Column:
    """The spans of every kind, read from ``with_at`` and ``with_digit``."""
    found = [_spans(F.col("with_at" if k == "email" else "with_digit"), patterns[k], i) for i, k in enumerate(KINDS)]
    return F.concat(*(F.filter(x, _passes(k)) if checked else x for x, k in zip(found, KINDS, strict=True)))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))


def _by_kind(span: Column, value: Callable[[str], Column]) -> Column:
    """``value`` of the span's kind."""
    found = F.when(span["kind"] == 0, value(KINDS[0]))
    for i, kind in enumerate(KINDS[1:], 1):
        found = found.when(span["kind"] == i, value(kind))
    return found


def _context(text: Column, span: Column) -> Column:
    """1 after a word that names the kind, 2 after one that names another number, else 0."""
    before = _before(text, span)
    named = _by_kind(span, lambda kind: F.regexp_like(before, F.lit(NAMED[kind])))
    return F.when(named, 1).when(F.regexp_like(before, F.lit(OTHER)), 2).otherwise(0)


def _checked(span: Column) -> Column:
    """Whether a candidate passes the check of its kind, however it is written."""
    plain = F.struct(F.regexp_replace(span["hit"], r"\s?[.,]\s?", ".").alias("hit"))
    return _by_kind(span, lambda kind: _passes(kind)(plain))


def _fits(text: Column, span: Column) -> Column:
    """Whether a candidate is right by its written form, its check and the words before it."""
    context = _context(text, span)

    def fits(kind: str) -> Column:
        written = F.regexp_like(span["hit"], F.lit(WRITTEN[kind]))
        return written if kind == "email" else _checked(span) & ((context == 1) | written & (context == 0))

    return _by_kind(span, fits)


def _looks(text: Column, span: Column) -> Column:
    """What the trees see of a candidate: small numbers only, so that the whole
    collection comes down to a table of looks."""
    hit = span["hit"]
    groups = F.filter(F.split(hit, "[^0-9]+"), lambda x: x != "")
    before = _before(text, span)
    few = lambda n, most: F.least(n, F.lit(most)).cast("int")
    return F.struct(
        span["kind"].alias("kind"),
        few(F.length(F.regexp_replace(hit, "[^0-9]", "")), 20).alias("digits"),
        few(F.size(groups), 6).alias("groups"),
        few(F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), 20).alias("longest"),
        F.regexp_like(hit, F.lit(r"[()]")).cast("int").alias("brackets"),
        few(F.length(F.regexp_replace(hit, r"[^.,/_-]", "")), 5).alias("separators"),
        F.contains(hit, F.lit(",")).cast("int").alias("commas"),
        F.regexp_like(hit, F.lit(r"\p{L}")).cast("int").alias("letters"),
        _checked(span).cast("int").alias("checked"),
        _context(text, span).alias("context"),
        F.when(F.regexp_like(before, F.lit(r"[=\"'#]\s*$")), 1).when(F.regexp_like(before, F.lit(r"[\w.+-]$")), 2).otherwise(0).alias("before"))


def _with_candidates(rows: DataFrame) -> DataFrame:
    """``rows``, which have a ``text``, with ``sure`` and ``maybe``, the
    candidates outside the certain spans."""
    # Most texts hold neither character, and finding one is much cheaper than a pattern.
    rows = rows.withColumns({
        "with_at": F.when(F.contains("text", F.lit("@")), F.col("text")).otherwise(""),
        "with_digit": F.when(F.regexp_like("text", F.lit("[0-9]")), F.col("text")).otherwise("")})
    rows = rows.withColumn("sure", F.array_sort(_all_spans(STRICT, checked=True)))
    loose = F.filter(_all_spans(LOOSE, checked=False), lambda s: ~F.exists("sure", lambda b: _overlaps(b, s)))
    return rows.withColumn("maybe", F.transform(loose, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), _looks(F.col("text"), s).alias("looks"),
        _fits(F.col("text"), s).alias("fits"))))


def accepted_looks(candidates: DataFrame, min_precision: float = MIN_PRECISION) -> list[int]:
    """Hashes of the looks that the trees accept.

    ``candidates`` has the looks of each candidate and whether it ``fits``.
    They are counted first: the trees train on the counts of all candidates, a
    table that the ranges of the looks bound. For each kind the threshold is
    the lowest score, of at least a half, above which the accepted candidates
    reach ``min_precision``, weighted by their counts.
    """
    table = stable(candidates.groupBy(*FEATURES).agg(F.sum(F.col("fits").cast("int")).alias("yes"), F.count("*").alias("n")))
    both = table.agg(F.sum("yes"), F.sum(F.col("n") - F.col("yes"))).first()
    if not both[0]:
        return []
    if not both[1]:
        return [r.key for r in table.select(F.xxhash64(*FEATURES).alias("key")).collect()]
    weight = lambda count: (count * F.least(F.lit(1.0), MAX_WEIGHT / F.col("n"))).alias("weight")
    case = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), weight(F.col("yes"))),
                             F.struct(F.lit(0.0).alias("label"), weight(F.col("n") - F.col("yes")))))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    cases = vectors.select("features", case.alias("c")).select("features", "c.*").where("weight > 0").coalesce(1)
    model = GBTClassifier(weightCol="weight", maxDepth=4, maxIter=10, seed=7).fit(cases)
    scored = model.transform(vectors).select(
        "kind", F.xxhash64(*FEATURES).alias("key"), "yes", "n", vector_to_array("probability")[1].alias("p")).where("p >= 0.5").collect()
    accepted = []
    for kind in range(len(KINDS)):
        keys, best, yes, n = [], 0, 0, 0
        for r in sorted((r for r in scored if r.kind == kind), key=lambda r: (-r.p, -r.yes / r.n, r.key)):
            keys.append(r.key)
            yes, n = yes + r.yes, n + r.n
            if yes >= min_precision * n:
                best = len(keys)
        accepted += keys[:best]
    return accepted


def _found(rows: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``rows``, ``sure`` and ``spans``, all that is to
    be redacted.

    The candidates are stored, since both the trees and the verdicts read them
    and finding them is the costly part.
    """
    rows = stable(_with_candidates(rows).select(*kept, "sure", "maybe"))
    accepted = accepted_looks(rows.select(F.explode("maybe").alias("m")).select("m.looks.*", "m.fits"))
    key = lambda m: F.xxhash64(*(m["looks"][f] for f in FEATURES))
    added = F.filter("maybe", lambda m: key(m).isin(accepted) if accepted else F.lit(False))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.select(*kept, plain("sure").alias("sure"),
                       F.array_sort(F.array_union(plain("sure"), plain(added))).alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sure`` and ``spans`` of every row of ``docs``: arrays of
    ``start``, ``kind`` (a place in KINDS) and ``end``."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _found(rows, ["doc_id"])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind, as in ``[EMAIL]``; of
    spans that overlap, the first one names what replaces them."""
    rows = _found(docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")), ["row", "text"])
    tag = lambda s: F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s["kind"] + 1)

    def step(state: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(before, tag(s)))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(F.aggregate("spans", start, step, end))
    return rows.select(*(clean.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))

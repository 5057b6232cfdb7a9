"""Removal of passages that repeat across a collection.

Texts are cut into lines, and lines at the ends of sentences, so that a
passage gives the same units wherever it stands. Units are compared by the
hash of their words. Of each unit the occurrence in the smallest document
stays, there the first one; all others repeat it. Neighbouring repeats join
into one span, and spans with enough words are removed. Whole lines that repeat
an earlier whole line are removed however short they are, and so are copies of
whole texts, which consist of such lines.

Defined results: null and empty texts have no units. Case, punctuation at the
ends of words and white space don't matter. Rows that repeat a document's id
and text are one document. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.session import stable

#: Words that a removed span has at least, unless it consists of whole lines; common short sentences stay.
MIN_WORDS = 15

UNIT = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+")


def units_of(text: str) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Hash, place, start, end, number of words and ``n_units`` of each unit of ``text``.

    ``n_units`` is 0 for a sentence in a line of several and 1 for one that is a
    whole line. Each line of several sentences comes once more as a whole, with
    their number and the place of the first.
    """
    from xxhash import xxh64_intdigest

    def row(keys: list[str], *rest: int) -> tuple[int, ...]:
        return (xxh64_intdigest(" ".join(keys).rstrip(".!?").encode("utf-8", "replace")) - (1 << 63), *rest)

    line: list[tuple[str, int, int, int]] = []
    at = 0
    for m in UNIT.finditer(text):
        words = m[0].lower().split()
        if words:
            line.append((" ".join(words), m.start(), m.end(), len(words)))
        if line and ("\n" in m[0] or m.end() == len(text)):
            for k, (key, *rest) in enumerate(line):
                yield row([key], at + k, *rest, int(len(line) == 1))
            if len(line) > 1:
                yield row([x[0] for x in line], at, line[0][1], line[-1][2], sum(x[3] for x in line), len(line))
            at += len(line)
            line = []


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The spans to remove from ``docs`` (``doc_id``, ``text``).

    One row per span: ``doc_id``, ``text_hash`` (which tells texts of equal ids
    apart), ``start`` and ``end`` in characters of the original text,
    ``n_words``, and ``first_doc_id``, the document that keeps the passage.
    """
    schema = "digest bigint, doc_id bigint, text_hash int, unit int, start int, end int, n_words int, n_units int"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64()] * 2 + [pa.int32()] * 6

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 500):
                some = part.slice(at, 500)
                rows = [(unit[0], doc_id, text_hash, *unit[1:])
                        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in some.columns), strict=True)
                        for unit in units_of(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), "text")
    units = texts.mapInArrow(cut, schema)
    place = F.struct("doc_id", "text_hash", "unit")
    # Only hashes and places are counted over all units; what repeats is then looked up.
    first = lambda fits: F.min(F.when(fits, place))
    repeated = stable(units.groupBy("digest").agg(
        F.count("*").alias("n"), first(F.col("n_units") <= 1).alias("first"), first(F.col("n_units") >= 1).alias("first_line"))
        .where("n > 1").select("digest", "first", "first_line"))
    whole = (F.col("n_units") >= 1) & (place != F.col("first_line"))
    rest = (units.join(repeated, "digest").withColumn("whole", whole).where(F.col("whole") | (F.col("n_units") <= 1) & (place != F.col("first")))
            .select("doc_id", "text_hash", "unit", "start", "end", "n_words", "n_units", "whole", F.col("first.doc_id").alias("first_doc_id")).distinct())
    # A line comes before its sentences, which all repeat if it does.
    text = Window.partitionBy("doc_id", "text_hash")
    order = text.orderBy("unit")
    until = F.max(F.when(F.col("whole"), F.col("unit") + F.col("n_units"))).over(text.orderBy("unit", F.desc("n_units")).rowsBetween(Window.unboundedPreceding, 0))
    run = F.col("unit") - F.row_number().over(order)
    marked = rest.withColumn("in_line", F.coalesce(until > F.col("unit"), F.lit(False))).where("n_units <= 1").withColumn("run", run)
    enough = F.sum("n_words").over(Window.partitionBy("doc_id", "text_hash", "run")) >= min_words
    cut_out = marked.withColumn("enough", enough).where("enough or in_line").withColumn("run", run)
    return (cut_out.groupBy("doc_id", "text_hash", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.min("first_doc_id").alias("first_doc_id"))
            .drop("run"))


def without_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the ``spans`` that ``repeated_passages`` found taken out."""
    cuts = spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    text = F.col("row.text")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"))
    ends = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    starts = F.concat(F.col("cuts.start"), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")
    joined = rows.join(cuts, ["doc_id", "text_hash"], "left")
    return joined.select(*(F.when(F.col("cuts").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))

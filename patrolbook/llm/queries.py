"""Each operator on its table, as functions of (spark, folder).

The folder holds the Parquet tables ``documents``, ``labels``, ``pages`` and
``embeddings``. The functions return small per-row results and digests; the
operators themselves return texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolbook.llm import (
    bin_completion,
    byte_bpe,
    embedding_links,
    hard_negatives as mining,
    packing,
    passages,
    personal_data,
    quality,
    simhash,
    site_lines,
    toxicity,
    url_trust,
    word_runs,
)
from patrolbook.session import stable

#: Hosts and paths below them, allowed or blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest without the passages that repeat an earlier one, beside
    each span that was cut and the document that keeps it; one row without a span
    where nothing was cut."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.hash("text").alias("text_hash"))
    spans = stable(passages.repeated_passages(docs))
    kept = passages.without_passages(docs, spans).select("doc_id", "text_hash", F.sha2("text", 256).alias("kept_sha256"))
    return kept.join(spans, ["doc_id", "text_hash"], "left").select(*spans.columns, "kept_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.group_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_trust.judge_pages(_table(spark, folder, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with the number of certain ones of each kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("sure", lambda s: s["kind"])
    counts = [(F.size("sure") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("sure"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def without_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without their sources' boilerplate lines."""
    return site_lines.drop_boilerplate(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    found = quality.judge_quality(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_links.link_vectors(_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hard negatives of each anchor and positive in ``vectors``."""
    return mining.mine(vectors, is_anchor)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all
    runs and of the text without their repeats."""
    found = word_runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences as possible."""
    packed = bin_completion.pack(_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: drop texts of poor quality,
drop their sites' boilerplate lines, keep one of each group of near
duplicates, redact personal data, and pack what is left. Every stage's rows
are written as Parquet and read again, so a lost executor costs no more than
the stage at hand.

``run(spark, folder)`` applies them to ``documents.parquet`` in the folder. The
intermediate tables go below the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrolbook.llm import packing, personal_data, quality, simhash, site_lines
from patrolbook.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return site_lines.drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("redact_personal_data", redact_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs

"""The whole pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SMALL_WORDS = ["the", "of", "and", "to", "is", "that", "for", "with", "it", "as", "on", "be"]


def story(seed: int) -> str:
    """Twelve lines of words that hardly repeat."""
    rng = random.Random(seed)
    return "\n".join(" ".join(f"{rng.choice(SMALL_WORDS)} {''.join(rng.choices('abcdehilmnorstu', k=6))}" for _ in range(10)) for _ in range(12))


def test_stages_keep_good_texts_once(spark, tmp_path):
    texts = [story(i) for i in range(6)]
    rows = list(enumerate(texts[:5]))
    rows += [(100, texts[0]), (101, "buy### now%%% $$$ " * 60), (102, None), (103, f"{texts[5]}\nmail someone@mail.example.com")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(5)) <= set(kept) and not {100, 101, 102} & set(kept)
    assert "someone@" not in "".join(kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)

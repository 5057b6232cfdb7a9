"""Short repeats in documents made up for the tests."""

from __future__ import annotations

import hashlib

from patrolbook.llm import passages, queries


def test_short_whole_lines_and_copies_are_reported(spark):
    texts = ["All rights stay with us. Ask first.\nOne story.", "Another story.\nAll rights stay with us. Ask first.\nIt ends.",
             "A tiny text. Of two sentences.", "A tiny text. Of two sentences.", "Ask first. Then we talk."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.start, r.end, r.n_words, r.first_doc_id) for r in spans.collect()) == [(1, 15, 51, 7, 0), (3, 0, 30, 6, 2)]
    got = [r.text for r in passages.without_passages(docs, spans).orderBy("doc_id").collect()]
    assert got == [texts[0], "Another story.\nIt ends.", texts[2], "", texts[4]]


def test_query_returns_every_shortened_text(spark, tmp_path):
    texts = ["A first text.\nThe same line.", "The same line.\nA second text.", "A third text.", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.start, r.end, r.kept_sha256) for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {0: (None, None, digest(texts[0])), 1: (0, 15, digest("A second text.")), 2: (None, None, digest(texts[2])), 3: (None, None, None)}

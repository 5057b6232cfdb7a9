"""Personal data in forms that no strict pattern finds. All numbers and addresses are made up for the tests."""

from __future__ import annotations

import pytest

from patrolbook.llm import personal_data, queries

FORMS = ["(555) 123-4567", "555-123-4567", "someone @ mail.example.com", "4111.1111.1111.1111"]
TAGS = ["[PHONE]", "[PHONE]", "[EMAIL]", "[CARD]"]
OTHERS = ["order 555-123-4567", "lunch @ noon", "4111.1111.1111.1112", "100 200 3000", "1, 2, 3, 4", "8066356210390011"]


@pytest.mark.parametrize(("certain", "others"), [(0, []), (0, OTHERS), (3, OTHERS)])
def test_additions_do_not_depend_on_certain_spans(spark, certain, others):
    texts = [f"Number {i} is here: {form}." for i in range(40) for form in FORMS]
    rest = [f"We saw {other} there" for other in others for _ in range(30)]
    sure = ["Write to me@mail.example.com"] * certain
    docs = spark.createDataFrame(list(enumerate(texts + rest + sure)), "doc_id bigint, text string")
    got = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert got[: len(texts)] == [f"Number {i} is here: {tag}." for i in range(40) for tag in TAGS]
    assert got[len(texts) :] == rest + ["Write to [EMAIL]"] * certain


def test_counts_are_those_of_certain_spans(spark, tmp_path):
    texts = [f"Number {i} is here: {form}." for i in range(40) for form in FORMS] + ["Write to me@mail.example.com or (555) 123-4567"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    *others, last = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert {(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in others} == {(0, 0, 0, 0)} and all(r.spans for r in others)
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 0, 0, 0)
    assert last.spans == "email:9:28,phone:32:46"

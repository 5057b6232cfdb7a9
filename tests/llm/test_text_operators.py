"""Operators on documents against plain Python, on rows made up for the tests
(personal data, insults and junk included)."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolbook.llm import byte_bpe, packing, passages, personal_data, quality, simhash, site_lines, toxicity

SCHEMA = "doc_id bigint, text string, source string, fp string, row int"
PROSE = " ".join(f"word{i} runs over the hill and stays" for i in range(12)) + "."
ODD = [
    (1, None, "a", "x", 1), (2, "", None, None, None), (3, " \t\n", "a", "x", 1), (4, PROSE, "a", "x", 1), (4, PROSE, "a", "x", 1),
    (5, PROSE.replace("word3", "word99"), "b", "x", 1), (None, "a b a b a b", "a", "x", 1), (7, "日本 é 🎉  x\ud7ff y\n\ny\ny", "a", "x", 1),
    (8, "long " * 70_000, "a", "x", 1), (9, "mail me@x.example.com or +1 (017) 555-7713, 4111 1111 1111 1111, 1.2.3.4, 1.2.3.400", "a", "x", 1),
    (10, "x@y.z_a@b.c 0001.2.3.4.5 4111111111111112 +1-2", "a", "x", 1), (11, "9" * 30_000, "a", "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {(r["doc_id"]): r for r in rows}


def test_quality_counts(docs, none):
    got = by_id(quality.judge_quality(docs).collect())
    for doc_id, text, *_ in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge_quality(none).count() == 0 == quality.keep_good(none).count()
    assert quality.keep_good(docs).columns == docs.columns


def test_votes_find_the_unreliable_rule():
    # Two rules agree; the third votes at random.
    patterns = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 100), ((-1, -1, -1), 100)]
    model = quality.fit_votes(patterns, 3)
    assert model.weights[0][1] > 1 > abs(model.weights[2][1]) and model.weights[0][-1] < -1


def test_fingerprints_and_groups(spark, docs, none):
    from xxhash import xxh64_intdigest

    words = "the quick brown fox jumps".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint("The  QUICK brown\nfox jumps") == expected
    got = simhash.group_near_duplicates(docs).collect()
    assert {r.component_id for r in got if r.fp == 0} == {1}
    assert simhash.group_near_duplicates(none).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 4").count() == 1


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_trie_finds_all_links(spark, group_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in np.repeat(centres, 8)]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = simhash._grouped(spark.createDataFrame(signed, "key bigint, fp bigint"), "key", 3, group_rows).collect()
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if all((prints[i] ^ prints[j]).bit_count() > 3 or root[i] == root[j] for i in range(len(root)) for j in range(i)):
            break
    assert {r.key: r.component_id for r in got} == dict(enumerate(root))


def test_personal_data(docs, none):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, hit):
        digits = re.sub("[^0-9]", "", hit)
        if kind == 1:
            return all(int(x) <= 255 for x in hit.split("."))
        if kind == 2:
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits[:20]))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    found = by_id(personal_data.find_personal_data(docs).collect())
    for doc_id, text, *_ in ODD:
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if passes(k, m[0]))
        assert [tuple(s) for s in found[doc_id].sure] == expected
    clean = by_id(personal_data.redact(docs).collect())
    assert clean[9].text.startswith("mail [EMAIL] or [PHONE], [CARD], [IP], 1.2.3.400") and clean[4].text == PROSE and clean[1].text is None
    assert personal_data.find_personal_data(none).count() == 0


def test_boilerplate_lines_go(spark, none):
    pages = [(i, f"Home page\nText {i} about things that matter here\n\nMore {i}", "s", None, i) for i in range(40)]
    pages += [(100 + i, "Same mirrored page\nin two lines", "s", None, i) for i in range(10)] + [(200, None, None, None, 1)]
    got = by_id(site_lines.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect())
    assert got[3].text == "Text 3 about things that matter here\n\nMore 3"
    assert got[100].text == "Same mirrored page\nin two lines" and got[200].text is None
    assert site_lines.drop_boilerplate(none).count() == 0


def test_passages_keep_the_first(spark, docs, none):
    passage = "Here begins a passage that stands in two documents. It has several sentences of some length, so it counts. And it ends."
    rows = [(1, f"Own words one. {passage} Tail a b.", "s", None, 1), (2, f"Other start {passage} Different tail.", "s", None, 1), (3, "It is alone. And it ends.", "s", None, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    spans = passages.repeated_passages(table, min_words=10)
    (one,) = spans.collect()
    assert (one.doc_id, one.first_doc_id) == (2, 1)
    assert rows[1][1][one.start : one.end].strip() == "It has several sentences of some length, so it counts. And it ends."
    assert by_id(passages.without_passages(table, spans).collect())[2].text == "Other start Here begins a passage that stands in two documents. Different tail."
    assert passages.repeated_passages(none).count() == 0 and passages.without_passages(docs, passages.repeated_passages(docs)).count() == len(ODD)


def test_packing(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs).collect()
    whole = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, *_ in ODD}
    sequences: dict[int, list] = {}
    starts: dict[int | None, Counter] = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids == whole[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(whole[p.doc_id])
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        starts.setdefault(p.doc_id, Counter()).update(range(p.start, p.start + p.length))
    assert all(set(c.values()) == {2 if d == 4 else 1} and len(c) == len(whole[d]) for d, c in starts.items())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(none).count() == 0


def test_byte_ids_match_and_decode(docs, none):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        ranks = byte_bpe.read_ranks(f.read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs)).collect())
    for doc_id, text, *_ in ODD:
        if doc_id == 11:  # one endless pre-token
            text = None if text is None else text
        assert bytes(got[doc_id].bytes) == (text or "").encode()
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == other.encode_ordinary(text or "")
    assert byte_bpe.encode(none).count() == 0


def test_toxicity_on_held_out_and_disguised_words(spark, none):
    rows = [(i, f"the story number {i} is {'blorfish' if i % 2 else 'pleasant'} to read again", "s", None, i % 2) for i in range(200)]
    disguised = [(1000, "what a bl0rfi5h tale", "s", None, 1), (1001, "a b l o r f i s h tale", "s", None, 1), (1002, "a pleasant tale", "s", None, 0), (1003, None, "s", None, 0)]
    table = spark.createDataFrame(rows + disguised, SCHEMA)
    labels = table.where("doc_id < 160").select("doc_id", F.col("row").alias("toxic"))
    got = by_id(toxicity.score_toxicity(table, labels).collect())
    assert all((got[d].score >= 0.5) == bool(toxic) for d, _, _, _, toxic in rows + disguised)
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert max(r.score for r in toxicity.score_toxicity(table, labels.limit(0)).collect()) < 0.5

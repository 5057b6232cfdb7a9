"""Periodic runs, hard negatives and bin completion against plain Python, on rows
made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolbook.llm import bin_completion, hard_negatives, packing, word_runs
from patrolbook.llm.chunk_ids import ChunkEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \n\t", "a", "a " * 40, "x y z " * 9 + "x y q", "日本 é 🎉  x퟿ y\n\ny\ny", "one two\n" * 5000 + "three",
    "a b " * 6 + "c " * 12, "The store's 12.5%   　 . b  c \n d", "'ll 's <|endoftext|> \x85 \x1c ß İ ≮ É",
]


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j + q - i
            if n >= max(12, 2 * q) and not any(all(words[k] == words[k + r] for k in range(i, i + n - r)) for r in range(1, q)):
                found.append((i, n, q))
            i = max(i, j) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs(spark):
    rng = random.Random(5)
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 5000]
    for _ in range(150):
        words = [str(rng.randrange(rng.choice([2, 4, 40]))) for _ in range(rng.randrange(90))]
        a, p = rng.randrange(len(words) + 1), rng.randrange(1, 20)
        texts.append(" ".join(words[:a] + [words[a + i % p] if a + i % p < len(words) else "end" for i in range(len(words) - a)]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = word_runs.collapse_runs(spark.createDataFrame(rows + rows[5:6], "doc_id bigint, text string, runs string").repartition(3)).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 5])
    for r in got:
        words = WORD.findall(texts[r.doc_id] or "")
        want = runs_of(words)
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert (r.n_words, r.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in repeats))
    assert word_runs.collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_runs():
    words = np.r_[np.arange(5000, 5050), np.tile(np.arange(3000), 5), np.full(40_000, 9000)]
    assert word_runs.find_runs(words).tolist() == [[50, 15_000, 3000], [15_050, 40_000, 1]]


@pytest.mark.parametrize("block", [7, 8192])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6, 12))[rng.integers(0, 6, 90)] + 0.3 * rng.standard_normal((90, 12))
    vectors[60:70] = vectors[3]
    rows = [(i, [float(x) for x in v], int(i * 7 % 4), "x") for i, v in enumerate(vectors)]
    odd = [(100, None, 1, ""), (110, [1.0] * 12, None, ""), (120, [float("nan")] * 12, 1, ""), (130, [None] + [1.0] * 11, 1, ""), (None, [1.0] * 12, 1, ""),
           (140, [], 2, ""), (150, [3.0, 1.0], 1, ""), (160, [1.0] * 12, 9, ""), rows[4]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, rank string")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    fit = [r for r in [*rows, *odd[5:8]]]
    ids, labels = np.array([r[0] for r in fit]), np.array([r[2] for r in fit])
    whole = np.floor(256 * np.array([r[1] + [0.0] * (12 - len(r[1])) for r in fit])).astype(int)
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = [i for i in np.lexsort([ids, -score]) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(near)]
    assert sorted(got) == sorted(want) and want
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_fillings():
    rng = np.random.default_rng(4)
    for low, high, n in [(1, 100, 40), (20, 60, 90), (30, 100, 60), (1, 12, 200), (100, 101, 3)]:
        lengths = rng.integers(low, high, n).tolist()
        found = bin_completion.fill_sequences(lengths, 100)
        assert sorted(x for s in found for x in s) == sorted(lengths) and max(map(sum, found)) <= 100
        assert bin_completion.fewest(lengths, 100) <= len(found) <= len(bin_completion.best_fit(lengths, 100))
    # Best fit needs 3 sequences here.
    assert len(bin_completion.best_fit([5, 4, 4, 3, 2, 2], 10)) == 3 > len(bin_completion.fill_sequences([5, 4, 4, 3, 2, 2], 10))
    assert bin_completion.fill_sequences([], 100) == []


@pytest.mark.parametrize(("module", "file"), [(bin_completion, "byte_bpe_50k.json"), (packing, "word_bpe_49k.json")])
def test_packed_ids(spark, module, file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    mixed = ["".join(rng.choice(" \n\t.,'sAb1é “") for _ in range(60)) for _ in range(300)]
    texts = [*ODD_TEXTS, *mixed]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(3)
    rows = module.pack(table).collect()
    pieces: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, module.END_OF_TEXT]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        if module is bin_completion:
            assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 1024 for r in own[1:])
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= module.CAPACITY
    assert module.pack(table.limit(0)).count() == 0


def test_chunks_forget_and_learn_again(monkeypatch):
    from patrolbook.llm import chunk_ids

    monkeypatch.setattr(chunk_ids, "KEPT_CHUNKS", 3)
    import pyarrow as pa

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = ChunkEncoder(f.read())
    for text in ("one two three four", "five one two", "one"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text).ids

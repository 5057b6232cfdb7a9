"""Toxicity scores that see through disguised spelling.

A noisy channel restores disguised words: look-alike characters, stretched
letters and letters set apart span a lattice of readings, and the Viterbi path
under a character model of the collection's own words is the most likely one.
The restored words are then scored by how often labelled texts that hold them
are toxic.

Defined results: null and empty texts hold no words and get the lowest score.
Repeated rows are scored alike. Without labels every text gets the base rate
of one half. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the word scores are learned from, at most.
MAX_LABELLED = 40_000
#: Toxic labelled texts that must hold a word before it counts.
MIN_TEXTS = 5
#: Share of them among all labelled texts that hold the word.
MIN_SHARE = 0.7
#: Entries of the table of scored words that each Python worker keeps.
CACHED_WORDS = 700_000

#: Characters and the letters they may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
APART = re.compile(r"(?<!\w)(?:\w[ .\-_*]){3,}\w(?!\w)")
EDGE = ".,;:?\"'()[]{}«»„“”#%&"
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"


class Restorer:
    """The most likely reading of a word, given counts of letter pairs."""

    def __init__(self, pairs: dict[str, int]) -> None:
        first: Counter[str] = Counter()
        for pair, n in pairs.items():
            first[pair[0]] += n
        self.cost = {p: -math.log((n + 0.5) / (first[p[0]] + 30)) for p, n in pairs.items()}
        self.rare = {c: -math.log(0.5 / (n + 30)) for c, n in first.items()}

    def _step(self, a: str, b: str) -> float:
        return self.cost.get(a + b) or self.rare.get(a, 4.0)

    def __call__(self, word: str) -> str:
        """A state of the path is its last letter. A character that repeats the
        one before may be dropped at a small cost, and so are separators."""
        paths = {" ": (0.0, "")}
        last = ""
        for c in word:
            readings = LOOK_ALIKES.get(c, c if c.isalpha() else "")
            if not readings:
                continue
            new: dict[str, tuple[float, str]] = {}
            for state, (cost, text) in paths.items():
                options = [(cost + self._step(state, r), r, text + r) for r in readings]
                if c == last:
                    options.append((cost + 2.0, state, text))
                for option, letter, read in options:
                    if letter not in new or option < new[letter][0]:
                        new[letter] = option, read
            paths, last = new, c
        return min((cost + self._step(state, " "), text) for state, (cost, text) in paths.items())[1]


def words_of(text: str) -> set[str]:
    """The distinct space-separated words of ``text`` in lower case, and runs of
    single characters as one word each, also without a first letter that may
    be a word of its own."""
    low = text.lower()
    joined = [re.sub(r"[ .\-_]", "", m) for m in APART.findall(low)]
    return {*low.split(), *joined, *(x[1:] for x in joined if x[0] in "aiyoà")}


def _disguised(word: str) -> bool:
    return any(c in LOOK_ALIKES for c in word) and any(c.isalpha() for c in word) or bool(re.search(r"(.)\1\1", word))


def features_of(word: str, restore: Restorer) -> list[str]:
    """What a word is known by: its restored form and, marked by an equals
    sign, the beginnings that inflected and compound forms share."""
    plain = word.strip(EDGE).rstrip(f"!*$|+{EDGE}")
    if _disguised(plain):
        plain = restore(plain)
    return [plain, *(f"{plain[:n]}=" for n in (5, 6, 7, 8) if len(plain) > n)] if len(plain) > 2 else []


def letter_pairs(docs: DataFrame) -> dict[str, int]:
    """How often each pair of letters occurs in the words of ``docs``; a space
    stands for a word's border. The alphabet bounds the table."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter[str] = Counter()
        known = {*LETTERS, " "}
        for part in parts:
            words: Counter[str] = Counter()
            for text in part.column(0).to_pylist():
                words.update(text.lower().split())
            for word, n in words.items():
                for a, b in pairwise(f" {word.strip(EDGE)} "):
                    if a in known and b in known:
                        pairs[a + b] += n
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(list(pairs)), pa.array(list(pairs.values()), pa.int64())], names=["pair", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(count, "pair string, n bigint")
    return dict(map(tuple, counted.groupBy("pair").agg(F.sum("n")).collect()))


def toxic_features(labelled: DataFrame, restore: Restorer, min_texts: int = MIN_TEXTS, min_share: float = MIN_SHARE) -> dict[str, float]:
    """Features that mark toxic texts, with their log-odds.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for part in parts:
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                for f in {f for w in words_of(text or "") for f in features_of(w, restore)}:
                    seen.setdefault(f, [0, 0])[toxic] += 1
        for at in range(0, len(keys := list(seen)), 50_000):
            some = keys[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array([seen[k][i] for k in some], pa.int64()) for i in (0, 1))], names=["feature", "clean", "toxic"])

    counted = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "feature string, clean bigint, toxic bigint")
    found = (counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= min_texts) & (F.col("toxic") >= min_share * (F.col("toxic") + F.col("clean")))))
    return {r.feature: math.log((r.toxic + 0.5) / (r.clean + 0.5)) for r in found.collect()}


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``.

    ``labelled`` has ``doc_id`` and ``toxic``; at most MAX_LABELLED of them are
    used, chosen by a hash of the id. Each toxic word of a text adds its
    log-odds, and without any the score stays low.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    restore = Restorer(letter_pairs(docs))
    sample = labelled.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELLED)
    weights = toxic_features(docs.join(F.broadcast(sample), "doc_id"), restore)
    kept: dict[str, dict[str, float]] = {}

    def weight(word: str) -> float:
        return max((weights.get(f, 0.0) for f in features_of(word, restore)), default=0.0)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept.setdefault("words", {})
        for part in parts:
            scores = []
            for text in part.column(1).to_pylist():
                words = words_of(text or "")
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in words.difference(known):
                    known[word] = weight(word)
                odds = sum(filter(None, map(known.__getitem__, words))) - 2.6
                scores.append(1 / (1 + math.exp(-min(odds, 30.0))))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id bigint, score double")

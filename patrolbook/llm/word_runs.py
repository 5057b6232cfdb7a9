"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words with smallest period ``q`` and at least
``max(12, 2 * q)`` words that no neighbouring word extends. Texts are cut into
blocks at dyadic scales. A number-theoretic transform correlates each block with
the words that follow it, which gives the sum of squared differences for every
distance in exact integers. A sum of zero is an occurrence of the block, and its
distance is a candidate period, which is then extended both ways, word by word.
Blocks that can't occur again within reach, because some of their words don't,
are left out beforehand.

Defined results: a null or empty text, or one of white space, has no words and
no runs. Repeated rows give a row each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.llm.chunk_ids import spread, text_slices

MIN_WORDS = 12
#: A prime with roots of unity for transforms of up to 2**26 numbers, and one of its primitive roots.
PRIME, ROOT = 469762049, 3
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Numbers that are transformed at once.
TRANSFORMED = 1 << 20

SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME])
    return out[:n]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two."""
    n = rows.shape[1]
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    out, done = rows.astype(np.uint64)[:, None, :], 1  # transforms of ``done`` numbers each, side by side
    while done < n:
        half = n // done // 2
        even, odd = out[:, :, :half], out[:, :, half:] * _powers(pow(root, half, PRIME), done)[:, None] % PRIME
        out = np.concatenate([(even + odd) % PRIME, (even + (PRIME - odd)) % PRIME], axis=1)
        done *= 2
    out = out[:, :, 0]
    return out * np.uint64(pow(n, PRIME - 2, PRIME)) % PRIME if inverse else out


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again at distances up to ``reach``: the
    blocks' starts, in order, and the distances.

    The codes must be so small that ``size`` of their squares sum to less than the
    prime; then a block's sums of squared differences are exact.
    """
    n = 1 << (size + reach - 2).bit_length()
    found = [(starts[:0], starts[:0])]
    for at in range(0, len(starts), max(1, TRANSFORMED // n)):
        some = starts[at : at + max(1, TRANSFORMED // n)]
        block = codes.take(some[:, None] + np.arange(size)).astype(np.int64)
        window = codes.take(some[:, None] + np.arange(1, n + 1), mode="clip").astype(np.int64)
        turned = np.zeros_like(window)
        turned[:, -np.arange(size) % n] = block
        products = transform(transform(turned) * transform(window) % PRIME, inverse=True)[:, :reach].astype(np.int64)
        squares = np.cumsum(np.pad(window**2, [(0, 0), (1, 0)]), axis=1)
        differences = (block**2).sum(axis=1)[:, None] + squares[:, size : size + reach] - squares[:, :reach] - 2 * products
        row, distance = np.nonzero(differences == 0)
        found.append((some[row], distance + 1))
    at, distance = map(np.concatenate, zip(*found, strict=True))
    inside = at + distance + size <= len(codes)
    return at[inside], distance[inside]


def _equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` are equal."""
    at, step = 0, 32
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return len(a)


def _smallest_period(word: np.ndarray) -> int:
    """The length of the shortest piece that gives ``word`` when repeated."""
    period = rest = len(word)
    factor = 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        rest //= factor
        shorter = period // factor
        if (word[: period - shorter] == word[shorter:period]).all():
            period = shorter
    return period


def _extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of the runs that hold the blocks ``at`` and their
    occurrences at ``distance``; both are in the order of ``at``."""
    left, i = np.ones(len(at), bool), 0
    while i < len(at):
        if not left[i]:
            i += int(left[i:].argmax()) or len(at)
            continue
        start, period = int(at[i]), int(distance[i])
        after = _equal_for(words[start:-period], words[start + period :])
        if after >= size:  # else only the codes are equal
            before = _equal_for(words[:start][::-1], words[period : start + period][::-1])
            end = start + after + period
            start -= before
            if end - start >= 2 * period:
                period = _smallest_period(words[start : start + period])
                if end - start >= min_words:
                    yield start, end - start, period
            same = slice(i, int(np.searchsorted(at, end)))
            left[same] &= (distance[same] % period != 0) | (at[same] + distance[same] + size > end)
        i += 1


def _next_distance(hashes: np.ndarray) -> np.ndarray:
    """How far on each number occurs again, or a very large number."""
    order = np.argsort(hashes, kind="stable")
    out = np.full(len(hashes), np.iinfo(np.int64).max)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and period of every run in the numbers ``words``, a row each, by
    start and period.

    Several texts may follow each other if each ends with a number that occurs
    nowhere else.
    """
    n, runs = len(words), np.zeros((0, 3), np.int64)
    hashes = words.astype(np.uint64) * MIXER
    mixed = (hashes >> np.uint64(56)).astype(np.uint8)
    fours = hashes[: n - 3].copy()
    for k in (1, 2, 3):
        fours = (fours ^ fours >> np.uint64(29)) * MIXER + hashes[k : n - 3 + k]
    again = {1: _next_distance(hashes), 4: _next_distance(fours)}
    # A run of period q has q or more, and min_words - q or more, words before its last
    # period. At the largest scale with 2 * size - 1 such words, a whole block lies
    # there, and q is at most 4 * size - 2.
    size = 1 << ((-(-min_words // 2) + 1) // 2).bit_length() - 1
    while 2 * size <= n:
        reach = 4 * size - 2
        starts = np.arange(0, n - size + 1, size)
        # A block can't occur again within reach if one of its words, or four words in a row, don't.
        step = 4 if size >= 4 else 1
        near = (again[step][: starts[-1] + size - step + 1 : step] <= reach).reshape(len(starts), -1).all(axis=1)
        long = runs[(runs[:, 2] <= size) & (runs[:, 1] >= size + reach)]
        for a, b in zip(-(-long[:, 0] // size), (long[:, 0] + long[:, 1] - size - reach) // size, strict=True):
            near[a : b + 1] = False  # inside such a run, blocks occur again at multiples of its period only
        if near.any():
            bits = min(8, (28 - size.bit_length()) // 2)
            found = list(_extended(words, *occurrences(mixed & ((1 << bits) - 1), starts[near], size, reach), size, min_words))
            runs = np.unique(np.concatenate([runs, np.array(found, np.int64).reshape(-1, 3)]), axis=0)
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words of ``texts``, the words' lengths in bytes, a number for
    each distinct word, and where each text's words start and the last one's end."""
    texts = texts.cast(pa.large_string())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    visible = ~_WHITE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    firsts = places[:-1][places[:-1] < len(data)]
    begins[firsts] = visible[firsts]
    at = np.flatnonzero(begins)
    bounds = np.append((np.cumsum(visible) - 1)[at], visible.sum())
    raw = data[visible]
    coded = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
    return raw, np.diff(bounds), coded.indices.to_numpy().astype(np.int64), np.searchsorted(at, places)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of each text in ``docs`` (``doc_id``, ``text``), and the text without
    the repeats.

    ``runs`` are ordered by start and period; starts are word numbers from 0. In
    ``text``, one space separates the words, and of each run only the first
    period is left. Words are what stands between ASCII white space.
    """

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (some for p in parts for some in text_slices(p, "text")):
            raw, sizes, words, places = _words(part.column("text"))
            texts = np.arange(part.num_rows)
            counts = np.diff(places)
            # Each text has its own numbers, and ends with one that occurs only there.
            ended = np.insert(words + np.repeat(texts, counts) * (len(words) + 1), places[1:], texts * (len(words) + 1) + len(words))
            firsts = places[:-1] + texts
            runs = find_runs(ended, min_words)
            owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] - owner + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] - owner + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            # Every word's bytes and a space, then only those of kept words, without each text's last space.
            spaced = np.full(len(raw) + len(words), 32, np.uint8)
            spaced[spread(np.cumsum(sizes + 1) - sizes - 1, sizes)] = raw
            stays = np.repeat(kept, sizes + 1)
            left = np.append(0, np.cumsum(np.where(kept, sizes + 1, 0)))[places]
            filled = np.diff(left) > 0
            text = np.delete(spaced[stays], left[1:][filled] - 1)
            ends = left - np.append(0, np.cumsum(filled))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(counts),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - firsts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))),
                pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(text)]).cast(pa.string()),
            ], names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(work, SCHEMA)

"""Packing tokenized documents into as few sequences as possible.

Only documents longer than a sequence are cut, into whole sequences and one
shorter first piece. Each task packs its shorter pieces by bin completion: the
largest piece left gets every filling of the room beside it that no other
filling dominates, least waste first. A branch ends once its waste rules out
fewer sequences than the best solution so far, at first that of best fit. The
search ends when the lower bound is met, or after so many looks at lengths, and the
best solution so far counts.

Defined results: a null text counts as empty, and an empty text still has its
end-of-text id. Repeated rows are packed once each. An empty table gives an
empty result.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.llm.chunk_ids import ChunkEncoder, text_slices

CAPACITY = 1024
END_OF_TEXT = 2
#: Ids of shorter pieces that a task packs together.
PACKED_IDS = 4_000_000
#: Lengths that the search looks at for each sequence that best fit needs, and at least.
LOOKS, LEAST_LOOKS = 50, 20_000
#: Bits of a sequence id that count the sequences of one task.
SEQUENCE_BITS = 33

SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


class Lengths:
    """The lengths that are left, with their counts and as bit sets."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.bits = self.mirrored = 0
        self.looks = 0
        for n in lengths:
            self.put(n)

    def put(self, n: int) -> None:
        self.counts[n] += 1
        if self.counts[n] == 1:
            self.bits |= 1 << n
            self.mirrored |= 1 << (self.capacity - n)

    def take(self, n: int) -> None:
        self.counts[n] -= 1
        if not self.counts[n]:
            self.bits &= ~(1 << n)
            self.mirrored &= ~(1 << (self.capacity - n))

    def largest(self, most: int) -> int:
        """The largest length up to ``most``, or 0."""
        return (self.bits & ((2 << most) - 1)).bit_length() - 1 if self.bits & ((2 << most) - 1) else 0

    def pairs(self, total: int, most: int) -> Iterator[list[int]]:
        """Two lengths up to ``most`` that sum to ``total``, the more unequal first."""
        found = self.bits & (self.mirrored >> (self.capacity - total)) & ((2 << most) - 1)
        while found:
            self.looks += 1
            x = found.bit_length() - 1
            if 2 * x < total:
                return
            if 2 * x > total or self.counts[x] > 1:
                yield [x, total - x]
            found ^= 1 << x

    def threes(self, total: int) -> Iterator[list[int]]:
        """Three lengths that sum to ``total``, one choice for each largest of them."""
        least = (self.bits & -self.bits).bit_length() - 1
        x = self.largest(total - 2 * least) if total >= 3 * least > 0 else 0
        while x and 3 * x >= total:
            self.looks += 1
            self.take(x)
            pair = next(self.pairs(total - x, x), None)
            self.put(x)
            if pair:
                yield [x, *pair]
            x = self.largest(x - 1)

    def greedy(self, room: int) -> list[int]:
        """The best fit: the largest length that fits, again and again."""
        taken = []
        while room and (x := self.largest(room)):
            self.take(x)
            taken.append(x)
            room -= x
        for x in taken:
            self.put(x)
        return taken

    def dominated(self, filling: list[int], waste: int) -> bool:
        """Whether a length that is left fits in beside ``filling``, or in place of a
        smaller one in it."""
        self.looks += 1
        return any(self.largest(x + waste) > x for x in {0, *filling})

    def fillings(self, room: int, most_waste: int) -> Iterator[list[int]]:
        """Undominated fillings of ``room``, least waste first: those of up to three
        lengths, and the best fit."""
        best = self.greedy(room)
        if not best:
            yield []
            return
        for waste in range(min(room - 1, most_waste) + 1):
            self.looks += 1
            total = room - waste
            if self.counts[total]:
                yield [total]
                if not waste:  # it dominates all others
                    return
            for filling in chain(self.pairs(total, total - 1), self.threes(total)):
                if not waste or not self.dominated(filling, waste):
                    yield filling
            if len(best) > 3 and total == sum(best):
                yield best


def fewest(lengths: list[int], capacity: int) -> int:
    """A lower bound of the number of sequences. Pieces over half a sequence need one
    each; those from some length on that are shorter need what room these leave,
    where the first kind is short enough to leave any for them."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sums = np.cumsum(counts * np.arange(capacity + 1))
    up_to = np.cumsum(counts)
    half, small = capacity // 2, np.arange(1, capacity // 2 + 1)
    large = len(lengths) - up_to[half]
    room = (up_to[capacity - small] - up_to[half]) * capacity - (sums[capacity - small] - sums[half])
    return int(large + np.maximum(0, -((room - sums[half] + sums[small - 1]) // capacity)).max())


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences by best fit, the longest pieces first."""
    left, found = Lengths(lengths, capacity), []
    while left.bits:
        a = left.largest(capacity)
        left.take(a)
        found.append([a, *left.greedy(capacity - a)])
        for x in found[-1][1:]:
            left.take(x)
    return found


def fill_sequences(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """``lengths`` dealt to as few sequences of ``capacity`` as the search finds."""
    best, bound = best_fit(lengths, capacity), fewest(lengths, capacity)
    left, total = Lengths(lengths, capacity), sum(lengths)
    path: list[tuple[int, Iterator[list[int]], list[int]]] = []
    waste, deeper, looks = 0, True, max(LEAST_LOOKS, LOOKS * len(best))
    while len(best) > bound and left.looks < looks and (deeper or path):
        most_waste = (len(best) - 1) * capacity - total
        if deeper and not left.bits:
            best, deeper = [[a, *filling] for a, _, filling in path], False
            continue
        if deeper:
            a = left.largest(capacity)
            left.take(a)
            fillings = left.fillings(capacity - a, most_waste - waste)
        else:  # take the last sequence back and try its next filling
            a, fillings, filling = path.pop()
            waste -= capacity - a - sum(filling)
            for x in filling:
                left.put(x)
        filling = next(fillings, None)
        deeper = filling is not None and waste + capacity - a - sum(filling) <= most_waste
        if deeper:
            path.append((a, fillings, filling))
            waste += capacity - a - sum(filling)
            for x in filling:
                left.take(x)
        else:
            left.put(a)
    return best


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of the documents in ``docs`` (``doc_id``, ``text``).

    ``piece`` counts a document's pieces from 0, ``start`` is the number of its ids
    before the piece, and ``ids`` are little-endian unsigned 32-bit;
    ``sequence_id`` and ``offset`` say where the piece lies. ``tokenizer_file``
    defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; it
    is read once here and sent to the tasks.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = Path(path).read_text(encoding="utf-8")
    end = np.array([END_OF_TEXT], "<u4")
    kinds = pa.schema([(n, {"binary": pa.binary(), "int": pa.int32()}.get(k, pa.int64())) for n, k in (x.split() for x in SCHEMA.split(", "))])

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(definition)
        sequences = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
        short: dict[int, list[tuple[int | None, bytes]]] = defaultdict(list)
        held = 0

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)

        def packed() -> Iterator[pa.RecordBatch]:
            rows = []
            for lengths in fill_sequences([n for n, pieces in short.items() for _ in pieces], capacity):
                offset, sequence = 0, next(sequences)
                for n in lengths:
                    doc_id, ids = short[n].pop()
                    rows.append((doc_id, 0, 0, n, ids, sequence, offset))
                    offset += n
            short.clear()
            for at in range(0, len(rows), 5000):
                yield batch(rows[at : at + 5000])

        for part in chain.from_iterable(text_slices(p, "text") for p in parts):
            ids, starts = encoder.encode(part.column("text"))
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
                own = np.concatenate([ids[a:b], end])
                first = len(own) % capacity
                if first:
                    short[first].append((doc_id, own[:first].tobytes()))
                    held += first
                for k, start in enumerate(range(first, len(own), capacity), int(first > 0)):
                    rows.append((doc_id, k, start, capacity, own[start : start + capacity].tobytes(), next(sequences), 0))
            if rows:
                yield batch(rows)
            if held >= PACKED_IDS:
                yield from packed()
                held = 0
        yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(work, SCHEMA)

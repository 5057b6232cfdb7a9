"""Packing tokenized documents into training sequences of fixed capacity.

Harmonic packing: piece lengths fall into reciprocal-capacity classes. Class
k holds pieces of at most ``capacity // k`` ids, and k of them fill a
sequence. Documents are cut so that their pieces nearly reach the size of
their class, so full sequences hardly need padding. Each task fills its own
sequences, without a shuffle; what is left over in a task's open classes is
laid end to end, the last part in sequences of power-of-two lengths, which
need no padding.

Defined results: a null text counts as empty, and an empty text still has its
end-of-text id. Repeated rows are packed once each. An empty table gives an
empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.llm.chunk_ids import ChunkEncoder, text_slices

CAPACITY = 2048
END_OF_TEXT = 1
#: Of the class size: a piece this close to it isn't cut any further.
SLACK = 1 / 64
#: Bits of a sequence id that count the sequences of one task.
SEQUENCE_BITS = 33

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``n`` ids as pieces ``(length, k)``, where k pieces of the class fill a
    sequence."""
    pieces = [(capacity, 1)] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        size = capacity // k
        if size - rest > size * SLACK:
            k += 1
            while capacity // k > rest:
                k += 1
            size = capacity // k
        pieces.append((min(rest, size), k))
        rest -= min(rest, size)
    return pieces


class Sequences:
    """The sequences that one task fills."""

    def __init__(self, task: int, capacity: int) -> None:
        self.next_id = task << SEQUENCE_BITS
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        start, total = 0, len(ids) // 4
        for length, k in cut_lengths(total, self.capacity):
            pieces = self.open.setdefault(k, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == k:
                yield from self._close(self.open.pop(k))

    def rest(self) -> Iterator[tuple]:
        """What the open classes hold, end to end."""
        left = [p for k in sorted(self.open) for p in self.open[k]]
        n, at, row = sum(len(p[2]) // 4 for p in left), 0, []
        room = 0
        for doc_id, start, ids, total in left:
            while ids:
                if not room:
                    room = self.capacity if n >= self.capacity else 1 << (n.bit_length() - 1)
                    n -= room
                part, ids = ids[: 4 * room], ids[4 * room :]
                row.append((doc_id, start, part, total))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield from self._close(row)
                    row = []
        self.open = {}


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of the documents in ``docs`` (``doc_id``, ``text``).

    ``start`` is the number of the document's ids before the piece and
    ``ids`` are its ids, little-endian unsigned 32-bit; ``sequence_id`` and
    ``offset`` say where it lies. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; it is read
    once here and sent to the tasks.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = Path(path).read_text(encoding="utf-8")
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    kinds = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def batches(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds.field(i).type) for i, c in enumerate(zip(*rows, strict=True))], schema=kinds)

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(definition)
        sequences = Sequences(TaskContext.get().partitionId(), capacity)
        rows: list[tuple] = []
        for part in chain.from_iterable(text_slices(p, "text") for p in parts):
            ids, starts = encoder.encode(part.column("text"))
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
                rows.extend(sequences.add(doc_id, ids[a:b].tobytes() + end))
                if len(rows) >= 2000:
                    yield batches(rows)
                    rows = []
        rows.extend(sequences.rest())
        if rows:
            yield batches(rows)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(work, SCHEMA)

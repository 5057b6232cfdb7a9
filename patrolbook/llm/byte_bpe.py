"""Byte-level BPE encoding and decoding through sentencepiece.

A rank file lists byte strings; the rank of a string is its id and the order
in which merges apply. The model is written out directly from that list: one
piece per string, each byte shown as one character, scored by its negative
rank, with identity normalisation. sentencepiece then merges in the order of
the ranks. Texts are first cut into pre-tokens by the split pattern, and no
merge crosses their borders. Decoding maps ids back to their bytes.

Defined results: a null text counts as empty and has no ids; repeated rows
are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of the table of encoded chunks that each Python worker keeps.
CACHED_CHUNKS = 500_000
#: Each byte is shown as the character this far above it.
SHIFT = 0x100

#: Marks a text's first chunk, which no space precedes. No UTF-8 text holds it.
START = "\ud800"

_LETTERS = {b: chr(b + SHIFT) for b in range(256)}


def read_ranks(text: str) -> dict[bytes, int]:
    """The byte strings of a rank file and their ids."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line)}


def _shown(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    The ranks must be 0, 1, 2 and so on without a gap, and hold every single
    byte. sentencepiece requires an unknown piece; it comes last and is
    never used.
    """
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[x] for x in ordered] != list(range(len(ranks))) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("the ranks must be 0 to n - 1 and include all single bytes")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _shown(x).encode()) + _field(2, -float(i)) + _field(3, normal) for i, x in enumerate(ordered)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(ordered))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    _kept: dict[int, ByteEncoder] = {}

    def __init__(self, rank_file: str) -> None:
        import regex
        import sentencepiece

        self.ranks = read_ranks(rank_file)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.split = regex.compile(PATTERN).findall
        self.space_run = regex.compile(r" \s|\s ").search
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, rank_file: str) -> ByteEncoder:
        """One encoder for all tasks of a Python worker."""
        key = hash(rank_file)
        if key not in cls._kept:
            cls._kept[key] = cls(rank_file)
        return cls._kept[key]

    def _pieces(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, each pre-token encoded on its own."""
        split = [self.split(text) for text in texts]
        ids = iter(self.model.encode([_shown(x.encode()) for tokens in split for x in tokens], num_threads=1))
        return [array("I", chain.from_iterable(islice(ids, len(tokens)))).tobytes() for tokens in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """A space between two other characters always starts a pre-token, so
        the chunks between such spaces are encoded once and looked up."""
        found: list[bytes | None] = []
        late: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            chunks = [text]
            if not (self.space_run(text) or text[:1].isspace() or text[-1:].isspace()):
                chunks = f"{START}{text}".split(" ")
            try:
                found.append(b"".join(map(self.known.__getitem__, chunks)) if len(chunks) > 1 else None)
            except KeyError:
                found.append(None)
            if found[i] is None:
                late[i] = chunks
        new = list({c for chunks in late.values() if len(chunks) > 1 for c in chunks if c not in self.known})
        if len(self.known) + len(new) > CACHED_CHUNKS:
            self.known = {}
            new = list({c for chunks in late.values() if len(chunks) > 1 for c in chunks})
        self.known.update(zip(new, self._pieces([c[1:] if c[:1] == START else f" {c}" for c in new]), strict=True))
        for i, chunks in late.items():
            found[i] = b"".join(map(self.known.__getitem__, chunks)) if len(chunks) > 1 else self._pieces([chunks[0].removeprefix(START)])[0]
        return found


def _ranks_text(rank_file: str | None) -> str:
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return Path(path).read_text(encoding="ascii")


def _mapped(df: DataFrame, columns: list[str], function: Callable[[], Callable[[list], list]]) -> DataFrame:
    """``doc_id`` and all but the first of ``columns``. The last of them is
    what the function that ``function`` gives in the task makes of the first,
    250 rows at a time."""
    kept = [c for c in df.columns if c in columns[1:] or c == "doc_id"]
    kinds = pa.schema([("doc_id", pa.int64()), *((c, pa.binary()) for c in columns[1:])])

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = function()
        for part in parts:
            for at in range(0, part.num_rows, 250):
                some = part.slice(at, 250)
                made = pa.array(of(some.column(columns[0]).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in kept), made], schema=kinds)

    return df.mapInArrow(work, ", ".join(f"{f.name} {'bigint' if f.name == 'doc_id' else 'binary'}" for f in kinds))


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of each text.

    ``rank_file`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names; it is read once here and sent to the tasks.
    """
    ranks = _ranks_text(rank_file)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return _mapped(texts, ["text", "ids"], lambda: ByteEncoder.shared(ranks).encode)


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes``: what the ids of each row stand for."""
    ranks = _ranks_text(rank_file)

    def decoder() -> Callable[[list], list]:
        known = read_ranks(ranks)
        table = sorted(known, key=known.__getitem__)
        return lambda rows: [b"".join(map(table.__getitem__, memoryview(ids).cast("I"))) for ids in rows]

    return _mapped(encoded.select("doc_id", "ids"), ["ids", "ids", "bytes"], decoder)

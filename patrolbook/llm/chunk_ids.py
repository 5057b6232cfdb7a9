"""Token ids of many texts at once.

Texts are cut where the tokenizer's own split always ends a token: before a
space or line break that follows a visible character, before punctuation that
follows a letter or digit, and after a single line break. Arrow finds the
distinct chunks of a batch, only those new to the worker are encoded, and NumPy
lays out the ids of all chunks in order. Ids are those of encoding each text
whole.

Most new chunks are plain words. They go through tiktoken, which merges by the
same ranks several times faster; the tokenizer itself encodes all others.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

#: Distinct chunks whose ids a Python worker keeps.
KEPT_CHUNKS = 300_000
#: Bytes of text that are cut and looked up together, unless one text is longer.
BATCH_BYTES = 4_000_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_OTHER, _WORD, _MARK, _SPACE = range(4)
_KIND = np.array([_SPACE if c in (10, 32) else _OTHER if c < 33 or c > 126 else _WORD if chr(c).isalnum() else _MARK for c in range(256)], np.uint8)
#: Bytes before the last one of white space outside ASCII.
_BEFORE_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the chunks of UTF-8 ``data`` begin; ``texts`` are the texts' starts."""
    kind = _KIND[data]
    before = kind[:-1]
    visible = (before == _WORD) | (before == _MARK)
    visible[1:] |= (data[1:-1] > 127) & ~_BEFORE_WIDE_SPACE[data[:-2]]
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] == _SPACE) & visible | (kind[1:] == _MARK) & (before == _WORD)
    cut[2:] |= cut[1:-1] & (data[1:-1] == 10) & (kind[2:] == _WORD)
    cut[texts[texts < len(data)]] = True
    return np.flatnonzero(cut)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _shown_bytes() -> dict[str, int]:
    """How byte-level vocabularies show bytes: visible Latin-1 characters as
    themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordRanks:
    """Ids of words by the merge ranks of a BPE ``definition``, whose ids must
    follow the order of the merges.

    Where the vocabulary marks the ends of words, this takes lower-case ASCII words
    only, and a last letter in upper case stands for the letter with the mark.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken

        model = json.loads(definition)["model"]
        vocabulary, self.mark = model["vocab"], model["end_of_word_suffix"] or ""
        order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if order != sorted(order):
            raise ValueError("ids must follow the order of the merges")
        if self.mark:
            words = {w: i for t, i in vocabulary.items() if (w := t.removesuffix(self.mark)).isascii() and w.isalpha() and w.islower()}
            ranks = {w.encode(): vocabulary[w] for w in words if w in vocabulary}
            ranks |= {(w[:-1] + w[-1].upper()).encode(): vocabulary[w + self.mark] for w in words if w + self.mark in vocabulary}
        else:
            shown = _shown_bytes()
            ranks = {bytes(map(shown.__getitem__, t)): i for t, i in vocabulary.items() if all(c in shown for c in t)}
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, number in ranks.items():
            self.size[number] = len(word)
        spare = iter(range(len(vocabulary), len(vocabulary) + 256))  # the coder wants every byte; these never come up
        ranks |= {b: next(spare) for b in map(bytes, zip(range(256))) if b not in ranks}
        self.coder = tiktoken.Encoding("words", pat_str="[a-z]*[A-Z]" if self.mark else r" ?\p{L}+", mergeable_ranks=ranks, special_tokens={})

    def takes(self, chunk: bytes) -> bool:
        word = chunk[1:] if chunk[:1] == b" " else chunk
        return word.isalpha() if self.mark or word.isascii() else word.decode().isalpha()

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``chunks``, and how many each has."""
        if self.mark:
            chunks = [c[c[:1] == b" " : -1] + c[-1:].upper() for c in chunks]
        ids = self.coder.encode_to_numpy(b"\n".join(chunks).decode(), disallowed_special=())
        ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([*map(len, chunks)])) + 1
        return ids, np.diff(ends, prepend=0)


class ChunkEncoder:
    """Ids of whole texts by a tokenizer definition in JSON."""

    _kept: dict[int, ChunkEncoder] = {}

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words = WordRanks(definition)
        self._forget()

    @classmethod
    def shared(cls, definition: str) -> ChunkEncoder:
        """One encoder for all tasks of a Python worker."""
        key = hash(definition)
        if key not in cls._kept:
            cls._kept[key] = cls(definition)
        return cls._kept[key]

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _numbers(self, chunks: list[bytes]) -> np.ndarray:
        """Each chunk's number in the table of ids, which new chunks enter."""
        new = [c for c in chunks if c not in self.known]
        if new and len(self.known) + len(new) > KEPT_CHUNKS:
            self._forget()
            new = chunks
        if new:
            words, rest = [], []
            for c in new:
                (words if self.words.takes(c) else rest).append(c)
            ids, sizes = self.words.encode(words)
            coded = [e.ids for e in self.tokenizer.encode_batch_fast([c.decode() for c in rest], add_special_tokens=False)]
            self.known.update(zip(words + rest, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids, np.fromiter((i for x in coded for i in x), np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([*sizes, *map(len, coded)])])
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (strings without nulls), one text after another,
        and where each text's ids start and the last one's end."""
        texts = texts.cast(pa.large_string())
        places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if places[0] == places[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[places[0] : places[-1]]
        places = places - places[0]
        starts = chunk_starts(data, places[:-1])
        bounds = np.append(starts, len(data))
        if self.words.mark:  # such vocabularies ignore case
            data = _LOWER[data]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        number = self._numbers(chunks.dictionary.to_pylist())[chunks.indices.to_numpy()]
        lengths = (self.starts[1:] - self.starts[:-1])[number]
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[spread(self.starts[number], lengths)], ends[np.searchsorted(bounds, places)]


def text_slices(part: pa.RecordBatch, column: str) -> list[pa.RecordBatch]:
    """``part`` in slices of about BATCH_BYTES of the text in ``column``."""
    if not part.num_rows:
        return []
    texts = part.column(column).cast(pa.large_string())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    number = (places[1:] - places[0]) // BATCH_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), part.num_rows]
    return [part.slice(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False)]

"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's word shingles. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Links are found by a binary trie joined with itself: pairs of nodes go down
together, differing bits add up, and a pair is dropped as soon as it exceeds
the budget. Fingerprints within three bits agree in at least two of five
blocks of bits, so ten joins on two blocks each find every link, and each
group of equal blocks is a trie of its own. Equal fingerprints are joined
once.

Defined results: null and empty texts have the fingerprint zero and are linked
like any other. Repeated rows have equal fingerprints, so they share a group.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from patrolbook.llm.groups import split_large_groups, unite, whole_groups
from patrolbook.operators.components import connected_components
from patrolbook.session import stable

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Groups of equal blocks above this size are joined part by part.
GROUP_ROWS = 200_000
#: Node pairs that are looked at together.
PAIRS_AT_ONCE = 1_000_000
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text.

    A-Z are lower-cased; words are separated by ASCII white space.
    """
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 50_000):
        part = tokens[at : at + 50_000 + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _with_fingerprint(df: DataFrame, words: int) -> DataFrame:
    """``df``, whose last column is a text, with ``fp`` instead of that text."""
    schema = StructType(df.schema.fields[:-1])

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((fingerprint(t, words) for t in part.column(part.num_columns - 1).to_pylist()), np.uint64)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found.view(np.int64))], names=[*part.schema.names[:-1], "fp"])

    return df.mapInArrow(work, schema.add("fp", LongType()))


def trie_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, the row whose class it belongs to within these rows.

    ``groups`` and, within a group, ``prints`` ascend. A node of the trie is a
    range of rows with a common prefix. Pairs of nodes whose rows are all in
    one class already can't add anything and are dropped, so large groups of
    near copies don't cost the square of their size.
    """
    n = len(prints)
    row = np.arange(n)
    cls = row.copy()
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], n]
    many = ends - starts > 1
    todo = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, many])]

    while todo:
        bit, pairs = todo.pop()
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        lo, hi, lo2, hi2, apart = pairs
        single = (hi - lo == 1) & (hi2 - lo2 == 1)
        a, b = lo[single], lo2[single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        unite(cls, a[near], b[near])
        if bit < 0:  # all bits are the same on either side
            unite(cls, np.repeat(lo[~single], hi[~single] - lo[~single]), _ranges(lo[~single], hi[~single]))
            unite(cls, lo[~single], lo2[~single])
            continue
        change = np.r_[np.flatnonzero(cls[1:] != cls[:-1]) + 1, n]
        until = change[np.searchsorted(change, row, side="right")]  # where a row's run of one class ends
        known = (until[lo] >= hi) & (until[lo2] >= hi2) & (cls[lo] == cls[lo2])
        lo, hi, lo2, hi2, apart = pairs[:, ~single & ~known]
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        same = lo == lo2
        below = np.concatenate([
            np.stack([lo, mid, lo2, mid2, apart]), np.stack([mid, hi, mid2, hi2, apart]),
            np.stack([lo, mid, mid2, hi2, apart + 1]), np.stack([mid, hi, lo2, mid2, apart + 1])[:, ~same]], axis=1)
        lo, hi, lo2, hi2, apart = below
        todo.append((bit - 1, below[:, (hi > lo) & (hi2 > lo2) & (apart <= max_bits) & ((lo != lo2) | (hi - lo > 1))]))
    return cls


def _ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The numbers from each ``lo`` to below its ``hi``, one after another."""
    size = hi - lo
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo, size)


def _links(prints: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Links between the distinct fingerprints ``fp`` that tie each group
    together, as ``a`` and ``b``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two of five blocks only agree for certain within three bits")
    masks = [sum(((1 << n) - 1) << at for at, n in pair) for pair in combinations(BLOCKS, 2)]

    def key(i: int, mask: int) -> Column:
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed).cast("long")))

    tables = prints.select(F.col("fp").alias("id"), F.explode(F.array(*(key(i, m) for i, m in enumerate(masks)))).alias("g"))

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(parts, 2 * group_rows):
            found = table.column(1).to_numpy()
            of = trie_links(table.column(0).to_numpy(), found.view(np.uint64), max_bits)
            linked = of != np.arange(len(of))
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[of[linked]])], names=["a", "b"])

    # Fingerprints ascend as unsigned numbers: the negative ones come last.
    rows = split_large_groups(tables, group_rows).select("g", "id").repartition("g").sortWithinPartitions("g", F.col("id") < 0, "id")
    return rows.mapInArrow(work, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed number) and
    ``component_id``, the smallest ``doc_id`` that links lead to."""
    return _grouped(stable(_with_fingerprint(docs.select("doc_id", "text"), shingle_words)), "doc_id", max_bits, group_rows)


def _grouped(prints: DataFrame, key: str, max_bits: int, group_rows: int) -> DataFrame:
    """``prints`` with ``component_id``, the smallest ``key`` of the group."""
    first = stable(prints.groupBy("fp").agg(F.min(key).alias("first")))
    roots = connected_components(_links(first.select("fp"), max_bits, group_rows))
    tied = first.join(roots, first["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = tied.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(tied.join(least, "root").select("fp", "component_id"), "fp").select(*prints.columns, "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                           group_rows: int = GROUP_ROWS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the row with the smallest
    ``doc_id`` of each group stays, and of repeated rows one."""
    numbered = stable(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n")))
    rows = numbered.select(F.struct("row.doc_id", "n").alias("key"), F.col("row.text").alias("text"))
    grouped = _grouped(stable(_with_fingerprint(rows, shingle_words)), "key", max_bits, group_rows)
    first = grouped.select(F.col("component_id.n").alias("n")).distinct()
    return numbered.join(first, "n", "left_semi").select("row.*")

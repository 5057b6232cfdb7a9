"""Near-duplicate vectors by cosine similarity.

Random hyperplanes give each vector a sign per plane; the signs of a table's
planes form its bucket there. Vectors that share a bucket in any table are
compared exactly, in double precision, and those at or above the threshold
are linked. Distributed connected components then give the groups.

Defined results: vectors that are null, empty or zero, or hold null or
non-finite components, link with nothing. Vectors of different lengths never
link. Equal vectors are compared once and count as linked. Repeated rows are
separate vectors. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.llm.groups import split_large_groups, unite, whole_groups
from patrolbook.operators.components import connected_components
from patrolbook.session import stable

MIN_COSINE = 0.95
#: Chance to miss a pair that lies right at the threshold; closer pairs are safer.
MISS = 1e-3
#: Vectors in a bucket, about, that the number of planes aims at.
BUCKET = 64
#: Buckets above this size are compared part by part.
GROUP_ROWS = 4096


def tables_and_planes(n: int, min_cosine: float, miss: float = MISS) -> tuple[int, int]:
    """Tables and planes per table for ``n`` vectors: more vectors need more
    planes to keep buckets small, and so more tables to find the same pairs."""
    planes = min(30, max(6, round(math.log2(max(n, 2) / BUCKET))))
    same = (1 - math.acos(min_cosine) / math.pi) ** planes
    return math.ceil(math.log(miss) / math.log(1 - same)), planes


def _buckets(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Each vector's bucket in each table."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * planes))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Unit vectors from a column of lists of ``size`` numbers."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``,
    the number of other vectors at or above ``min_cosine``, ``component_id``,
    the smallest ``vec_id`` that links lead to, and ``kept``, true for the one
    vector that stands for its group."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(fit, numbers).alias("v"))
    distinct = stable(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    tables, planes = tables_and_planes(distinct.count(), min_cosine)

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                some = part.slice(at, 1000)
                sizes = np.diff(some.column("v").offsets.to_numpy())
                for size in np.unique(sizes):
                    same = some.filter(pa.array(sizes == size))
                    found = _buckets(_matrix(same.column("v"), size), tables, planes)
                    yield pa.RecordBatch.from_arrays([*same.columns, pa.array(list(found), pa.list_(pa.int64()))], names=[*same.schema.names, "buckets"])

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(parts, group_rows):
            groups = table.column("g").to_numpy()
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            t, part = table.column("t").to_numpy(), table.column("part").to_numpy()
            within = table.column("within").to_numpy(zero_copy_only=False)
            n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            for lo, hi in zip(starts, np.r_[starts[1:], len(ids)], strict=True):
                if hi - lo < 2:
                    continue
                some = table.column("v").slice(lo, hi - lo)
                unit = _matrix(some, len(some[0]))
                found = _buckets(unit, tables, planes)[:, : t[lo]]
                for at in range(0, hi - lo, 1024):
                    i, j = np.nonzero(unit[at : at + 1024] @ unit.T >= min_cosine)
                    i += at
                    new = (i != j) & (within[lo] | (part[lo + i] != part[lo + j]))
                    i, j = i[new], j[new]
                    for a in range(0, len(i), 100_000):  # pairs that an earlier table holds count there
                        x, y = i[a : a + 100_000], j[a : a + 100_000]
                        new = ~(found[x] == found[y]).any(axis=1)
                        x, y = x[new], y[new]
                        np.add.at(n, lo + x, copies[lo + y])
                        unite(root, lo + x, lo + y)
            some = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(ids[root[some]])], names=["id", "n", "root"])

    dealt = distinct.mapInArrow(deal, "v array<double>, id bigint, copies bigint, buckets array<bigint>")
    keyed = dealt.select("id", "copies", "v", F.posexplode("buckets").alias("t", "bucket"))
    keyed = keyed.select(F.xxhash64("t", "bucket", F.size("v")).alias("g"), "id", F.col("t").cast("long").alias("t"), "copies", "v")
    found = stable(split_large_groups(keyed, group_rows).repartition("g").sortWithinPartitions("g")
                   .mapInArrow(compare, "id bigint, n bigint, root bigint"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("v", "id", "copies").join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root")))
    component = F.coalesce("root", "vec_id")
    return rows.join(classes, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))

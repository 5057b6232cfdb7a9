"""Hard negatives for contrastive training, by a vertical scan of the vectors.

Each anchor's positives are the vectors of its label that score highest against
it. Its hard negatives are those of other labels that score nearly as high as a
positive, yet no higher. Rows and anchors are dealt to blocks, and every two
blocks meet in one place. There, vectors lie in columns, one per dimension. An
anchor reads the columns in the order of its own largest components. The least
and the most that the columns not yet read can add bound every row's score, and
rows that can't be among the wanted ones any more drop out, until the scores of
those that are left are exact.

Scores are inner products of integers: components are scaled and rounded down.

Defined results: rows whose label or vector is null, or whose vector holds null
or non-finite components, take no part. Of rows with the same ``vec_id``, the one
with the smallest label, then vector, takes part. Ties go to the smaller
``vec_id``. Missing components at the end of shorter vectors count as zero. An
anchor with too few fitting rows gets all there are. An empty table gives an
empty result. Scaled components must stay below 2**28, so that sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.session import stable

#: Positives of an anchor, and negatives for each of them.
BEST = 5
#: A negative has at least so many hundredths of the positive's score.
LEAST_PERCENT = 80
SCALE = 256
#: Rows and anchors of a block.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
#: Dimensions read before rows are dropped again.
STEP = 8

Fits = Callable[[np.ndarray, np.ndarray], np.ndarray]


def scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, fits: Fits) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``columns`` (a row per dimension) that fit, and their exact scores.

    ``least`` and ``most`` bound each dimension. ``fits`` gets a lower and an upper
    bound of each row's score and tells which rows may still be wanted.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * least, anchor * most]), axis=0)[:, order]
    low, high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in ends)
    rows, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.int64)
    for at in range(0, len(order), STEP):
        for k in order[at : at + STEP]:
            score += anchor[k] * (columns[k] if len(rows) == columns.shape[1] else columns[k][rows])
        read = min(at + STEP, len(order))
        stay = fits(score + low[read], score + high[read])
        if not stay.all():
            rows, score = rows[stay], score[stay]
        if not len(rows):
            break
    return rows, score


def _highest(n: int) -> Fits:
    """Rows that may be among the ``n`` with the highest scores."""
    return lambda low, high: high >= np.partition(low, -n)[-n] if len(low) > n else np.ones(len(low), bool)


def _highest_below(scores: np.ndarray, n: int, least_percent: int) -> Fits:
    """Rows that may be among the ``n`` highest in the window below any of ``scores``."""
    windows = [(-(-least_percent * s // 100), s) for s in np.unique(scores).tolist()]

    def fits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for a, b in windows:
            may = (high >= a) & (low <= b)
            sure = low[(low >= a) & (high <= b)]
            stay |= may & (high >= np.partition(sure, -n)[-n]) if len(sure) > n else may
        return stay

    return fits


def _columns(vectors: pa.ListArray) -> np.ndarray:
    """The vectors side by side, a row per dimension."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows.T


def _blocks(rows: DataFrame, count: int, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` in blocks of about ``size``, one row per block, and how many there are."""
    n = max(1, -(-count // size))
    return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)).agg(F.collect_list(F.struct(*rows.columns)).alias(f"{name}s")), n


def _meet(rows: tuple[DataFrame, int], anchors: tuple[DataFrame, int], work: Callable, schema: str) -> DataFrame:
    """What ``work`` finds for every block of rows with every block of anchors."""
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    pairs = rows[0].withColumn("anchor", every(anchors[1])).join(anchors[0].withColumn("row", every(rows[1])), ["row", "anchor"])
    kinds = pa.schema([(x.split()[0], pa.int64()) for x in schema.split(", ")])

    def met(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for k in range(part.num_rows):
                own = part.column("rows")[k].values
                order = np.argsort(own.field("label").to_numpy(), kind="stable")  # rows of a label lie side by side
                ids, labels = (own.field(n).to_numpy()[order] for n in ("vec_id", "label"))
                found = list(work(ids, labels, np.ascontiguousarray(_columns(own.field("v"))[:, order]), part.column("anchors")[k].values))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=kinds)

    return pairs.repartition(min(10_000, rows[1] * anchors[1]), "row", "anchor").select("rows", "anchors").mapInArrow(met, schema)


def _each_anchor(anchors: pa.StructArray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    vectors = _columns(anchors.field("v")).T
    vectors = np.pad(vectors, [(0, 0), (0, max(0, size - vectors.shape[1]))])[:, :size]
    yield from zip(anchors.field("vec_id").to_pylist(), anchors.field("label").to_pylist(), vectors, strict=True)


def mine(vectors: DataFrame, is_anchor: Column, best: int = BEST, least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """Up to ``best`` negatives for each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` selects the
    anchors by ``vec_id``. One row per negative, with its ``rank`` from 1 and the scores.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fit)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform(numbers, lambda x: F.floor(x * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v"))
    rows = stable(rows)
    anchors = rows.where(is_anchor)
    n_anchors = anchors.count()
    blocks = _blocks(rows, rows.count(), BLOCK_ROWS, "row")

    def positives(ids: np.ndarray, labels: np.ndarray, columns: np.ndarray, anchors: pa.StructArray) -> Iterator[tuple]:
        bounds: dict[int, tuple] = {}
        for anchor_id, label, vector in _each_anchor(anchors, len(columns)):
            if label not in bounds:
                own = slice(*np.searchsorted(labels, [label, label + 1]))
                bounds[label] = own, columns[:, own].min(axis=1, initial=1 << 40), columns[:, own].max(axis=1, initial=-(1 << 40))
            own, least, most = bounds[label]
            found, score = scan(columns[:, own], least, most, vector, _highest(best + 1))  # one may be the anchor itself
            found = found + own.start
            other = ids[found] != anchor_id
            yield np.full(other.sum(), anchor_id), ids[found][other], score[other]

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (_meet(blocks, _blocks(anchors, n_anchors, BLOCK_ANCHORS, "anchor"), positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= best))
    near = stable(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near")))

    def negatives(ids: np.ndarray, labels: np.ndarray, columns: np.ndarray, anchors: pa.StructArray) -> Iterator[tuple]:
        least, most = columns.min(axis=1), columns.max(axis=1)
        near = anchors.field("near")
        places = near.offsets.to_numpy() - near.offsets[0].as_py()
        near_ids, near_scores = (near.flatten().field(n).to_numpy() for n in ("positive_id", "positive_score"))
        for k, (anchor_id, label, vector) in enumerate(_each_anchor(anchors, len(columns))):
            mine = slice(places[k], places[k + 1])
            fits = _highest_below(near_scores[mine], best, least_percent)
            before, after = np.searchsorted(labels, [label, label + 1])
            for part in (slice(0, before), slice(after, len(ids))):  # all rows of other labels
                found, score = scan(columns[:, part], least, most, vector, fits)
                if len(found):
                    for positive_id, top in zip(near_ids[mine], near_scores[mine], strict=True):
                        inside = (100 * score >= least_percent * top) & (score <= top)
                        n = inside.sum()
                        yield np.full(n, anchor_id), np.full(n, positive_id), ids[part][found[inside]], np.full(n, top), score[inside]

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (_meet(blocks, _blocks(anchors.join(near, "vec_id"), n_anchors, BLOCK_ANCHORS, "anchor"), negatives, schema)
            .withColumn("rank", rank).where(F.col("rank") <= best)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

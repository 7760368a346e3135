"""Mine hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Every row's angles to a few reference directions are stored with it.  On the sphere, the angle between an anchor and a
row lies between the difference and the sum of their angles to any reference; over all references this gives an
interval of cosines, and times both lengths an interval of scores.  Rows are stored in the order of their nearest
reference and their angle to it, so neighbours have similar angles and one interval holds for a whole window of them.
Only windows whose interval reaches the scores still wanted are scored, in exact integers.  The intervals are widened by
more than the rounding of angles and lengths, so no row is lost.

Anchors are taken in blocks of bounded size; each block goes to all tasks and meets every row there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

REFERENCES = 16
#: Rows in a window, and anchors in a block.
WINDOW, BLOCK = 128, 4096
#: What rounding can add to an angle, and to a score relative to the lengths.
ANGLE_SLACK, SCORE_SLACK = 1e-5, 1e-9
#: Larger components count as this, so that scores stay within 64 bits.
LARGEST = 1 << 27
STORED = "id long, label long, vector array<long>, near int, angle float, angles array<float>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` integers for each vector; missing components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def angles_to(references: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The angle between each vector and each reference, in radians; a right angle for vectors of zeros."""
    size = np.maximum(lengths(vectors), 1e-9)[:, None] * np.maximum(lengths(references), 1e-9)[None, :]
    return np.arccos(np.clip(vectors.astype(np.float64) @ references.astype(np.float64).T / size, -1, 1))


@dataclass
class Anchors:
    """A block of anchors; ``low`` and ``high`` are the scores wanted for each (anchor, list), both inclusive."""

    id: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where it is exact."""
    if lengths(a).max(initial=0) * lengths(b).max(initial=0) < 2 ** 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: Anchors, vectors: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with any of the ``vectors`` of a window."""
    low, high = angles.min(axis=0)[None, :], angles.max(axis=0)[None, :]
    nearest = np.maximum(np.maximum(anchors.angles - high, low - anchors.angles), 0).max(axis=1) - ANGLE_SLACK
    farthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1) + ANGLE_SLACK
    most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    size, own = lengths(vectors), lengths(anchors.vectors)
    slack = 1 + SCORE_SLACK * own * size.max()
    return (own * np.minimum(least * size.min(), least * size.max()) - slack,
            own * np.maximum(most * size.min(), most * size.max()) + slack)


def first_of_each(group: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` entries of each group with the highest scores, ties by smaller id."""
    order = np.lexsort((row, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < k]


def best_rows(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[pa.RecordBatch]:
    """The best rows of this task for every list of every anchor: (anchor, list, id, score), the first two as positions."""
    lists, low = anchors.low.shape[1], anchors.low.copy()
    held = [np.zeros(0, np.int64)] * 3  # list number over all anchors, score, id
    for batch in batches:
        vectors, angles = matrix(batch["vector"], anchors.vectors.shape[1]), np.array(batch["angles"].flatten()).reshape(len(batch), -1)
        ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        for at in range(0, len(batch), WINDOW):
            part = slice(at, at + WINDOW)
            least, most = score_bounds(anchors, vectors[part], angles[part])
            wanted = np.flatnonzero(((most[:, None] >= low) & (least[:, None] <= anchors.high)).any(axis=1))
            if not len(wanted):
                continue
            found = scores(anchors.vectors[wanted], vectors[part])
            fit = (anchors.label[wanted, None] == labels[None, part]) == anchors.same_label
            fit &= anchors.id[wanted, None] != ids[None, part]
            new = [held]
            for k in range(lists):
                a, x = np.nonzero(fit & (found >= low[wanted, k, None]) & (found <= anchors.high[wanted, k, None]))
                new.append([wanted[a] * lists + k, found[a, x], ids[part][x]])
            if sum(len(n[0]) for n in new[1:]):
                held = [np.concatenate(c) for c in zip(*new)]
                keep = first_of_each(held[0], held[1], held[2], anchors.best)
                held = [c[keep] for c in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=low.size) == anchors.best)
                worst = np.full(low.size, np.iinfo(np.int64).max)
                np.minimum.at(worst, held[0], held[1])
                low.ravel()[full] = worst[full]
    yield pa.RecordBatch.from_arrays([pa.array(held[0] // lists), pa.array(held[0] % lists), pa.array(held[2]), pa.array(held[1])],
                                     names=["anchor", "list", "id", "score"])


def best_of_all(stored: DataFrame, anchors: Anchors) -> DataFrame:
    """``best_rows`` over all tasks, with the ``rank`` of each row in its list."""
    shared = stored.sparkSession.sparkContext.broadcast(anchors)
    found = stored.select("id", "label", "vector", "angles").mapInArrow(
        lambda batches: best_rows(batches, shared.value), "anchor long, list long, id long, score long")
    order = Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.best)


def store_angles(rows: DataFrame, width: int) -> DataFrame:
    """Write ``rows`` with their angles to the reference directions, similar directions beside each other."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow()
    references = matrix(chosen["vector"], width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(references, matrix(batch["vector"], width)).astype(np.float32)
            near = angles.argmin(axis=1)
            ends = pa.array(np.arange(len(batch) + 1) * angles.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array(near, pa.int32()), pa.array(angles[np.arange(len(batch)), near]),
                 pa.ListArray.from_arrays(ends, pa.array(angles.ravel()))], names=["id", "label", "vector", "near", "angle", "angles"])

    order = ["near", "angle", "id"]
    return stage(rows.mapInArrow(measure, STORED).repartitionByRange(*order).sortWithinPartitions(*order), "angles")


def integer_vector(vector: str, scale: int) -> Column:
    """The floor of each component times ``scale``; null if the vector or any component is null or not finite."""
    x = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(x(c)) < float("inf"), F.lit(False)))
    held = lambda c: F.greatest(F.least(F.floor(F.greatest(F.least(x(c), F.lit(1e12)), F.lit(-1e12)) * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(usable, F.transform(vector, lambda c: held(c).cast("long")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 5,
                        share: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score at most as high.

    ``rows`` has ``id``, ``label`` and ``vector`` (integers); ``is_anchor`` tells anchors by their id.  A negative scores at
    least ``share`` of its positive.  Scores are inner products; ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; a positive without negatives, such as one
    with a score below 0, has no row.

    Rows with a null in any of the three columns take no part.  Short vectors count as filled up with zeros.  Repeated rows
    are candidates each time, but an anchor only once; rows with an anchor's id are never its positives or negatives.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector").dropna()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    stored = store_angles(rows, width)
    anchors = stored.where(is_anchor(F.col("id"))).select("id", "label", "vector", "angles").distinct()
    blocks = -(-2 * anchors.count() // BLOCK)  # half full on average, so that uneven ones fit as well
    results = [_mine_block(stored, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i), width, positives, negatives, share)
               for i in range(max(1, blocks))]
    first, *others = results
    for more in others:
        first = first.union(more)
    return first


def _mine_block(stored: DataFrame, anchors: DataFrame, width: int, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    block = anchors.toArrow()
    n, most = len(block), np.iinfo(np.int64).max
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    own = [ids, labels, matrix(block["vector"], width), np.array(block["angles"].combine_chunks().flatten()).reshape(n, -1) if n else np.zeros((0, 1))]
    found = best_of_all(stored, Anchors(*own, np.full((n, 1), -most), np.full((n, 1), most), True, positives)).toArrow()
    at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    positive, high = np.zeros((n, positives), np.int64), np.full((n, positives), -most)
    positive[at], high[at] = found["id"].to_numpy(), found["score"].to_numpy()
    low = np.where(high >= 0, -(-share[0] * high // share[1]), most)
    hard = best_of_all(stored, Anchors(*own, low, high, False, negatives))
    a, k = np.nonzero(high > -most)
    spark = stored.sparkSession
    names = spark.createDataFrame(pa.table({"anchor": a, "list": k, "anchor_id": ids[a], "positive_id": positive[a, k], "positive_score": high[a, k]}),
                                  "anchor long, list long, anchor_id long, positive_id long, positive_score long")
    return stage(hard.join(names, ["anchor", "list"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                                                             "positive_score", F.col("score").alias("negative_score")), "hard-negatives")

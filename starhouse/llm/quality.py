"""Grade documents with an ordinal regression on hashed text, and select by grade.

A cumulative-link model (McCullagh, 1980) has one weight per text feature, shared by all grades, and an
ascending threshold between each two grades: P(grade > k) = logistic(score - threshold k).  It knows that
grade 2 is above grade 1, which a classifier per grade does not.  Features are the distinct words and runs of
punctuation of a text, hashed to a fixed number of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import bound_batches
from .words import ALPHANUMERIC, byte_class, in_chunks, text_in, words_of

WEIGHTS = 1 << 20
PUNCTUATION = ~(ALPHANUMERIC | ~byte_class([(0x00, 0x20), (0x7F, 0x7F)]))
#: Rated documents that the model learns from, at most; chosen by a hash of their id.
LARGEST_SAMPLE = 12_000
#: Features in fewer rated documents get no weight.
LEAST_DOCUMENTS = 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: positions of texts and of weights, in order of texts."""
    found = []
    for kind in (ALPHANUMERIC, PUNCTUATION):
        words = words_of(texts, kind)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        found.append((owner << 20) | (words.hashes & np.uint64(WEIGHTS - 1)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both >> 20, both & (WEIGHTS - 1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and each k below the highest grade."""
        text, feature = features(texts)
        score = np.bincount(text, self.weights[feature], len(texts))
        return logistic(score[:, None] - self.thresholds[None, :])


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each rated text, as 4-byte numbers: what the model learns from, at most 4 MB a text."""
    for batch in batches:
        for at, texts in in_chunks(batch["text"]):
            text, feature = features(texts)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            lists = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
            rows = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["grade"], pa.array(lists, pa.binary())], names=["doc_id", "grade", "features"])


def fit(found: list[bytes], grades: np.ndarray, highest: int, rounds: int = 200, rate: float = 0.05, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over the features ``found`` in all sampled texts, for grades 0 to ``highest``.

    Without any rated text, every text gets the highest grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(WEIGHTS), np.full(highest, -np.inf))
    text = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) // 4 for f in found])
    feature = np.frombuffer(b"".join(found), np.int32)
    common = np.bincount(feature, minlength=WEIGHTS) >= LEAST_DOCUMENTS
    text, feature = text[common[feature]], feature[common[feature]]
    used, column = np.unique(feature, return_inverse=True)
    levels = highest
    above = np.arange(levels)[None, :] < grades[:, None]
    counts = np.clip([(grades > k).mean() for k in range(levels)], 0.01, 0.99)
    # Thresholds are the first one and the logarithms of the steps between them, so that they stay in order.
    start = -np.log(counts / (1 - counts))
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(1e-3, np.diff(start)))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        steps = np.exp(values[len(used) + 1:])
        thresholds = values[len(used)] + np.concatenate([[0.0], np.cumsum(steps)])
        score = np.bincount(text, values[column], len(grades))
        tail = logistic(score[:, None] - thresholds[None, :])
        # d log P(grade) / d (score - threshold): from the upper and lower edge of the grade's interval.
        edges = np.concatenate([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))], axis=1)
        rows = np.arange(len(grades))
        upper, lower = edges[rows, grades], edges[rows, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros((len(grades), levels + 2))
        slope[rows, grades] = upper * (1 - upper) / chance
        slope[rows, grades + 1] -= lower * (1 - lower) / chance
        slope = slope[:, 1:-1]
        by_threshold = -slope.mean(axis=0)
        gradient = np.concatenate([
            np.bincount(column, slope.sum(axis=1)[text], len(used)) / len(grades) - penalty * values[:len(used)],
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * steps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        values += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    weights = np.zeros(WEIGHTS)
    weights[used] = values[:len(used)]
    return OrdinalModel(weights, values[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(values[len(used) + 1:]))]))


def grade(docs: DataFrame, ratings: DataFrame, highest: int, text: str = "text", largest_sample: int = LARGEST_SAMPLE) -> DataFrame:
    """Learn from ``ratings`` (``doc_id``, ``grade`` from 0 to ``highest``) of some ``docs``, then grade all of them.

    Returns ``row`` (a struct of all columns), ``expected_grade`` and ``tails``, the probabilities of more than each grade
    below the highest.  Ratings without id or grade are ignored, and so is all but the least grade of a document
    that has several.  At most ``largest_sample`` rated documents are learned from.  A null or empty text has no features
    and gets the grade that the thresholds alone suggest.
    """
    bound_batches(docs.sparkSession)
    rated = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(largest_sample))
    sample = docs.select("doc_id", F.col(text).cast("string").alias("text")).join(F.broadcast(rated), "doc_id")
    kinds = f"doc_id {dict(sample.dtypes)['doc_id']}, grade {dict(sample.dtypes)['grade']}, features binary"
    sample = sample.select("doc_id", "grade", "text").mapInArrow(described, kinds)
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(largest_sample).select("features", "grade").toArrow()
    model = fit(sample["features"].to_pylist(), sample["grade"].to_numpy().astype(np.int64), highest)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_chunks(text_in(batch, text)):
                tails = model.value.tails(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tails) + 1, dtype=np.int32) * highest), pa.array(tails.ravel()))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(texts)), pa.array(tails.sum(axis=1)), lists],
                                                 names=["row", "expected_grade", "tails"])

    source = docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("expected_grade"),
                         F.array().cast("array<double>").alias("tails"))
    return source.select("row").mapInArrow(run, source.schema)


#: Grades of rated documents: abusive, poor, good.
GOOD = 2
#: Documents less likely to be good are not selected.
LEAST_GOOD = 0.35


def grade_of(quality: Column, toxic: Column) -> Column:
    """One scale from two ratings: 0 for toxic documents, 1 for others of low quality, 2 for good ones; null if unrated."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), GOOD)


def select_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Grade ``docs`` after ``labels`` (``doc_id``, ``quality``, ``toxic``) and add ``good`` (its probability) and ``selected``."""
    ratings = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    good = F.element_at("tails", -1)
    return grade(docs, ratings, GOOD, text).select("row", "expected_grade", good.alias("good"), (good >= LEAST_GOOD).alias("selected"))

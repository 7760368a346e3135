"""Tell the language of texts with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes, the strongest response
of each filter in a window is kept, and a softmax layer turns these into probabilities.  As the
input is one of 256 bytes, a filter is a table with a row per byte and position, and convolution a sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, in_chunks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
#: Labelled texts that the network learns from, at most; chosen by a hash of the text.
LARGEST_SAMPLE = 4000


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in windows, padded with zeros; each window's text, and how many bytes of it it holds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values is not None else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    out[np.repeat(first[:-1] * WINDOW - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(data))] = LOWER[data]
    owner = np.repeat(np.arange(len(texts)), count)
    held = np.minimum(WINDOW, sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW)
    return out.reshape(-1, WINDOW), owner, held


@dataclass
class Network:
    """``tables[w][j]`` has a row of filter values for each byte at position j of a filter of width w."""

    tables: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    languages: list[str]

    def pooled(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response (at least 0) in each window, and where it is."""
        strongest, places = [], []
        for width, table in self.tables.items():
            response = sum(np.take(table[j], window[:, j:WINDOW - width + 1 + j], axis=0) for j in range(width))
            place = response.argmax(axis=1)
            places.append(place)
            strongest.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
        return np.maximum(np.concatenate(strongest, axis=1) + self.bias, 0), np.concatenate(places, axis=1)

    def probabilities(self, window: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(window), 512):
            score = np.append(self.pooled(window[at:at + 512])[0], np.ones((len(window[at:at + 512]), 1), np.float32), axis=1) @ self.output
            score = np.exp(score - score.max(axis=1, keepdims=True))
            out.append(score / score.sum(axis=1, keepdims=True))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each whole text and its probability, averaged over the windows by length."""
        window, owner, held = windows(texts)
        share = self.probabilities(window) * held[:, None]
        total = np.stack([np.bincount(owner, share[:, k], len(texts)) for k in range(share.shape[1])], axis=1)
        total /= np.maximum(1, np.bincount(owner, held, len(texts)))[:, None]
        best = total.argmax(axis=1)
        lettered = [t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        return ([self.languages[b] if l else UNKNOWN for b, l in zip(best.tolist(), lettered)],
                np.where(lettered, np.clip(total[np.arange(len(best)), best], 0, 1), 0.0))


def fit(texts: pa.Array, languages: list[str], epochs: int = 8, batch: int = 256, rate: float = 0.005, seed: int = 7) -> Network:
    """Train on up to four windows of each text, by Adam."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    window, owner, held = windows(texts)
    chosen = random.permutation(np.flatnonzero(held >= min(WINDOW // 2, held.max(initial=0))))
    order = np.argsort(owner[chosen], kind="stable")
    place = np.arange(len(chosen)) - np.searchsorted(owner[chosen][order], owner[chosen][order])
    chosen = chosen[order][place < 4]
    weight = 1 / np.bincount(label[owner[chosen]], minlength=len(names)).clip(1)
    weight = weight / weight[label[owner[chosen]]].mean()
    pooled = FILTERS * len(WIDTHS)
    small = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    parts = [*(small(w, 256, FILTERS) for w in WIDTHS), np.zeros(pooled, np.float32), small(pooled + 1, len(names))]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    net = Network(dict(zip(WIDTHS, parts)), parts[-2], parts[-1], names)
    turn = 0
    for _ in range(epochs):
        shuffled = random.permutation(chosen)
        for at in range(0, len(shuffled), batch):
            turn += 1
            rows = shuffled[at:at + batch]
            x, y = window[rows], label[owner[rows]]
            hidden, places = net.pooled(x)
            hidden = np.append(hidden, np.ones((len(rows), 1), np.float32), axis=1)
            score = hidden @ net.output
            score = np.exp(score - score.max(axis=1, keepdims=True))
            error = score / score.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y] -= 1
            error *= (weight[y] / len(rows))[:, None]
            back = (error @ net.output.T)[:, :-1] * (hidden[:, :-1] > 0)
            gradients = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                gradient = np.zeros((width, 256, FILTERS), np.float32)
                for j in range(width):
                    byte = np.take_along_axis(x, places[:, own] + j, axis=1)
                    np.add.at(gradient[j], (byte, np.arange(FILTERS)[None, :]), back[:, own])
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error]
            for p, g, m, s in zip(parts, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.999 ** turn)) + 1e-8)
    return net


def lowest_hashes(labelled: DataFrame, most: int) -> DataFrame:
    """The ``most`` different texts with the lowest hashes: ``text`` and ``lang``.

    An estimate of how many texts there are tells below which hash twice as many lie, and only those are moved and sorted.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash"))
    texts = labelled.agg(F.approx_count_distinct("hash")).first()[0]
    below = min((1 << 64) - 1, (2 * most << 64) // max(1, texts)) - (1 << 63)
    return (labelled.where(F.col("hash") <= below).groupBy("hash", "lang").agg(F.min("text").alias("text"))
            .orderBy("hash", "lang").limit(most).select("text", "lang"))


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text", largest_sample: int = LARGEST_SAMPLE) -> DataFrame:
    """Learn from ``labelled`` (``text``, ``lang``), then tell the language of every row of ``docs``.

    Returns ``row`` (a struct of all columns), ``language`` and ``score``, the probability of that language.  A text that
    is null or has no letter is ``und`` with score 0, and so is every text if there is nothing to learn from.  Only
    ``text`` is looked at.  At most ``largest_sample`` labelled texts are learned from, each of them once.
    """
    sample = lowest_hashes(labelled.where("text IS NOT NULL AND text <> '' AND lang IS NOT NULL"), largest_sample).toArrow()
    network = fit(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if len(sample) else None
    network = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_chunks(batch["text"]):
                found = network.value.predict(texts) if network.value else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(texts)), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())],
                                                 names=["row", "language", "score"])

    source = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"), F.lit("").alias("language"), F.lit(0.0).alias("score"))
    return source.select("row", "text").mapInArrow(run, source.select("row", "language", "score").schema)

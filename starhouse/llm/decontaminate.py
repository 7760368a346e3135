"""Find and remove passages of benchmark items in training documents.

A window is ten consecutive words of an item (all of them, if it has fewer).  The windows of the
benchmark go to every task as a hash set, in blocks of bounded size; the documents stay where they are
and are scanned once per block.  Every hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import bound_batches, stage
from .words import ALPHANUMERIC, Words, in_chunks, text_in, words_of

WINDOW = 10
#: Bytes of window text that are sent to every task at a time.
BLOCK_BYTES = 32 << 20

SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each item with the item's id."""
    for batch in batches:
        ids, found = batch["item_id"].to_pylist(), {"window": [], "width": [], "item_id": []}
        for at, texts in in_chunks(batch["text"]):
            words = words_of(texts, ALPHANUMERIC)
            for t in range(len(texts)):
                first, end = int(words.first[t]), int(words.first[t + 1])
                width = min(WINDOW, end - first)
                for window in {words.joined(i, i + width) for i in range(first, end - width + 1)} if width else ():
                    found["window"].append(window)
                    found["width"].append(width)
                    found["item_id"].append(ids[at + t])
        yield pa.record_batch(found, schema=pa.schema([("window", pa.binary()), ("width", pa.int32()), ("item_id", pa.string())]))


class WindowIndex:
    """Windows by width: sorted hashes for the scan, and the words and items of each for the check."""

    def __init__(self, windows: pa.Table):
        self.items: dict[bytes, list[str]] = {}
        for window, item in zip(windows["window"].to_pylist(), windows["item_ids"].to_pylist()):
            self.items[window] = item
        words = words_of(pa.array(list(self.items), pa.binary()), ALPHANUMERIC)
        widths = np.diff(words.first)
        hashes = np.array([words.whole_hash(t) for t in range(len(self.items))], np.uint64)
        self.hashes = {int(w): np.unique(hashes[widths == w]) for w in np.unique(widths)}

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, width and items of each window of the texts that is in the index."""
        for width, known in self.hashes.items():
            hashes, at = words.window_hashes(width)
            found = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for first in at[found].tolist():
                items = self.items.get(words.joined(first, first + width))
                if items is not None:
                    yield first, width, items


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def mark_hits(words: Words, index: WindowIndex, earlier: list, items: list[set[str]]) -> list[list[dict]]:
    """Per text the runs of words inside any hit, those of ``earlier`` blocks included; adds to ``items``."""
    text_of = lambda word: int(np.searchsorted(words.first, word, side="right")) - 1
    change = np.zeros(len(words.starts) + 1, np.int64)
    for t, spans in enumerate(earlier):
        for span in spans or ():
            change[words.first[t] + span["first"]] += 1
            change[words.first[t] + span["end"]] -= 1
    for first, width, found in index.hits(words):
        change[first] += 1
        change[first + width] -= 1
        items[text_of(first)].update(found)
    inside = np.cumsum(change[:-1]) > 0
    spans: list[list[dict]] = [[] for _ in items]
    for t in np.unique(np.searchsorted(words.first, np.flatnonzero(inside), side="right") - 1).tolist():
        a, b = int(words.first[t]), int(words.first[t + 1])
        spans[t] = [{"first": int(s), "end": int(e)} for s, e in zip(*runs(inside[a:b]))]
    return spans


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find windows of ``benchmark`` (``item_id``, ``text``) in column ``text`` of ``docs``.

    Returns one row per document: ``row`` (a struct of all its columns, so that no name can clash),
    ``n_words``, ``spans`` (runs of word positions inside hits, ends exclusive) and ``items`` (the sorted ids,
    as strings, of the items with a hit).  Null and wordless texts have no words and no hits; items without words
    match nothing, and an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
               .mapInArrow(item_windows, "window binary, width int, item_id string"))
    windows = stage(windows.groupBy("window", "width").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")), "item-windows")
    total = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("item_ids", ",")))).first()[0] or 0
    blocks = -(-int(total) // block_bytes) or 1
    found = docs.select(F.struct("*").alias("row"), F.lit(0).alias("n_words"),
                        F.array().cast("array<struct<first:int,end:int>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window", "item_ids").toArrow()
        index = spark.sparkContext.broadcast(WindowIndex(part))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in in_chunks(text_in(batch, text)):
                    part, words = batch.slice(at, len(texts)), words_of(texts, ALPHANUMERIC)
                    items = [set(i or ()) for i in part["items"].to_pylist()]
                    spans = mark_hits(words, index.value, part["spans"].to_pylist(), items)
                    yield pa.RecordBatch.from_arrays(
                        [part["row"], pa.array(np.diff(words.first), pa.int32()), pa.array(spans, SPANS),
                         pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                        names=["row", "n_words", "spans", "items"])

        found = found.mapInArrow(scan, found.schema)
        if block + 1 < blocks:
            found = stage(found, "scanned")
    return found


def cut_words(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Replace each text by what is left without its spans of words."""
    for batch in batches:
        kept = []
        for at, texts in in_chunks(text_in(batch, text)):
            words = words_of(texts, ALPHANUMERIC)
            for t, spans in enumerate(batch["spans"].slice(at, len(texts)).to_pylist()):
                whole = texts[t].as_py()
                if spans:
                    raw, base = whole.encode(), int(words.bounds[t])
                    pieces, done = [], 0
                    for span in spans:
                        first, last = words.first[t] + span["first"], words.first[t] + span["end"] - 1
                        pieces.append(raw[done:words.starts[first] - base])
                        done = int(words.ends[last]) - base
                    whole = b"".join([*pieces, raw[done:]]).decode()
                kept.append(whole)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.string())], names=["row", "text"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", largest_share: float = 0.5) -> DataFrame:
    """Drop documents of which more than ``largest_share`` of the words lie in benchmark passages; cut those
    passages out of the others.

    Returns ``row`` (the document's columns as they were) and ``text`` (what is left of it).
    """
    found = find_passages(docs, benchmark, text)
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["first"])
    kept = found.where((hit == 0) | (hit <= largest_share * F.col("n_words")))
    kept = kept.select("row", "spans", F.lit(None).cast("string").alias("text"))
    return kept.select("row", "spans").mapInArrow(lambda batches: cut_words(batches, text), kept.select("row", "text").schema)

"""Group documents whose sets of word shingles have a Jaccard similarity of at least three quarters, exactly.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity
Joins", 2006).  Sets are handled in bands of similar size.  Within a band the domain of shingles is
partitioned into cells.  Two similar sets of a size differ in at most k shingles, so among any k + c cells
that a set occupies, at least c hold the same shingles in both; each set enumerates its first
k + c occupied cells, what a cell holds is one signature, and only sets that share c signatures are
compared.  Cells of widespread shingles come last in
that order, so a passage that many documents share yields no signature unless a document is made of
little else.  How widespread a shingle is comes from a count sketch over all documents; a wrong count
only moves a cell in the order and loses nothing.

Signatures shared by few sets give candidate pairs.  Those shared by many link their sets to a family, which is
compared in blocks of bounded size; a block returns its groups, never its pairs.  Equal sets count as one
throughout, so a text with any number of copies costs no more than one without.

Shingles and whole sets are told apart by 64-bit hashes.  What moves between machines is the upper 48 bits of
shingles and signatures; two shingles of a pair of documents coincide in these about once in a billion pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .sets import SHARED, Sets, family_links, named_groups, new_sets, sets_of, shared_signatures, shingle_sets, verified
from .staging import bound_batches, stage
from .words import in_chunks, mix

SHINGLE = 5
#: Similarity as a fraction: linked when LINK[1] * intersection >= LINK[0] * union.
LINK = (3, 4)
#: Sizes of a band differ by less than this factor, a power of two.
BAND = 8
#: Signatures that linked sets share at least, by band: small sets have no more to offer.
SHARED_AT_LEAST = np.array([1, 3, 8])
#: Counters of the shingle sketch, and how many travel together.
COUNTERS, SLICE = 1 << 24, 1 << 18
#: How many tasks' parts of the sketch are added up in one step.
AT_ONCE = 32


DESCRIBED = "doc_id long, size long, key long, task int, slice int, counts binary"


class ShingleCounts:
    """The part of a task in the shingle sketch: a byte per counter, and apart what exceeds it in the few large ones."""

    def __init__(self) -> None:
        self.low, self.high = np.zeros(COUNTERS, np.uint8), []

    def add(self, shingles: np.ndarray) -> None:
        place, n = np.unique((shingles & np.uint64(COUNTERS - 1)).astype(np.int32), return_counts=True)
        total = self.low[place] + n
        self.low[place] = np.minimum(total, 255)
        over = total > 255
        self.high.append((place[over], (total[over] - 255).astype(np.uint32)))

    def slices(self) -> Iterator[bytes]:
        place, n = (np.concatenate(x) for x in zip(*self.high))
        for at in range(0, COUNTERS, SLICE):
            part = self.low[at:at + SLICE].astype(np.uint32)
            inside = (place >= at) & (place < at + SLICE)
            np.add.at(part, place[inside] - at, n[inside])
            yield zlib.compress(part.tobytes(), 1)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and key; at the end the task's part of the shingle sketch, in slices."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("key", pa.int64()), ("task", pa.int32()), ("slice", pa.int32()), ("counts", pa.binary())])
    sketch, seen = None, set()
    for batch in batches:
        for at, texts in in_chunks(batch["text"]):
            sets = shingle_sets(texts, SHINGLE)
            fresh = np.array([key not in seen and not seen.add(key) for key in sets.keys.tolist()], bool)
            sketch = sketch or ShingleCounts()
            sketch.add(sets.shingles[fresh[sets.owner]])
            rows = len(texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, rows), pa.array(sets.sizes, pa.int64()), pa.array(sets.keys),
                                              pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], schema=schema)
    nothing, task = pa.nulls(1, pa.int64()), pa.array([TaskContext.get().partitionId()], pa.int32())
    for number, part in enumerate(sketch.slices() if sketch else []):
        yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, task, pa.array([number], pa.int32()), pa.array([part], pa.binary())], schema=schema)


def added(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(SLICE, np.uint32)
    for part in parts["counts"]:
        more = np.frombuffer(zlib.decompress(part), np.uint32)
        total += np.minimum(more, ~total)  # stays at the largest number instead of starting anew
    return pd.DataFrame({"task": parts["task"].iloc[:1] // AT_ONCE, "slice": parts["slice"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})


def add_up(parts: DataFrame) -> DataFrame:
    """Sum slices (``task``, ``slice``, ``counts``) over all tasks, a few tasks at a time so that no group grows with their number."""
    tasks = (parts.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        parts = parts.groupBy("slice", F.floor(F.col("task") / AT_ONCE)).applyInPandas(added, "task int, slice int, counts binary")
        tasks = -(-tasks // AT_ONCE)
        if tasks == 1:
            return parts


def spread_levels(described: DataFrame) -> tuple[np.ndarray, int]:
    """For each counter of the sketch, how far its count is above the usual: 0 for most, one more per doubling.

    Also returns up to how many sets a shingle can be in without being told from the usual.
    """
    summed = add_up(described.where("slice IS NOT NULL").select("task", "slice", "counts")).collect()  # a bounded table: COUNTERS numbers, compressed
    levels, usual, few = np.zeros(COUNTERS, np.uint8), None, 0
    for row in summed:
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.uint32).astype(np.float32)
        if usual is None:  # what unrelated shingles leave in a counter; it varies by about the root of that
            usual = float(np.median(counts))
            few = int(8 + 6 * np.sqrt(usual))
        levels[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.log2(1 + np.maximum(0, counts - usual) / few)
    return levels, max(few, 16)


def most_differences(size: np.ndarray) -> np.ndarray:
    """How many shingles a set of ``size`` and a linked one can have on one side only."""
    a, b = LINK
    return (size + size * b // a) * (b - a) // (a + b)


def bands(sizes: np.ndarray) -> np.ndarray:
    """The band of each size: 0 below BAND, 1 below its square, and so on."""
    return (np.frexp(sizes.astype(np.float64))[1] - 1) // int(np.log2(BAND))


def shared_at_least(sizes: np.ndarray) -> np.ndarray:
    return SHARED_AT_LEAST[np.minimum(bands(sizes), len(SHARED_AT_LEAST) - 1)]


def signatures(sets: Sets, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the position of the set they belong to.

    A set is also entered in the next larger band if a linked set could lie there.
    """
    out, owners = [], []
    band, reach = bands(sets.sizes), bands(sets.sizes * LINK[1] // LINK[0])
    level = levels[(sets.shingles & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
    for b in np.unique(np.concatenate([band, reach])).tolist():
        inside = ((band == b) | (reach == b))[sets.owner]
        shingles, owner = sets.shingles[inside], sets.owner[inside]
        # Half as many cells as the largest set has shingles leaves every set more than k + c occupied ones;
        # small sets need a cell per shingle for that.
        cells = np.uint64(BAND ** (b + 1) // 2 if b >= 2 else 1 << 40)
        cell = (level[inside] << np.uint64(48)) | ((shingles >> np.uint64(21)) % cells)
        order = np.lexsort((cell, owner))
        shingles, owner, cell = shingles[order], owner[order], cell[order]
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (cell[1:] != cell[:-1])])[:len(owner)])
        if not len(starts):
            continue
        content = np.add.reduceat(mix(shingles), starts)
        owner = owner[starts]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = place < most_differences(sets.sizes)[owner] + SHARED_AT_LEAST[min(b, len(SHARED_AT_LEAST) - 1)]
        out.append(mix(content[first] + np.uint64(b + 1)))
        owners.append(owner[first])
    return (np.concatenate(out), np.concatenate(owners)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links between texts with a Jaccard similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable by links) for every row.
    Null, empty and blank texts have no shingles and link with nothing.  Repeated rows are repeated in the
    result; rows that share a ``doc_id`` but not a text are told apart.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(docs.mapInArrow(describe, DESCRIBED), "shingle-counts")
    levels, few_sets = spread_levels(described)
    levels = docs.sparkSession.sparkContext.broadcast(levels)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in new_sets(batches, SHINGLE):
            found, owner = signatures(sets, levels.value)
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(16)).view(np.int64)), pa.array(sets.keys[owner]),
                                              pa.array(sets.sizes[owner], pa.int64())], names=["signature", "key", "size"])

    signed = docs.select("text").mapInArrow(emit, "signature long, key long, size long")
    shared = stage(signed.repartition("signature").sortWithinPartitions("signature", "key")
                   .mapInArrow(lambda batches: shared_signatures(batches, few_sets, LINK, shared_at_least), SHARED), "shared-signatures")
    pairs = shared.where("needed IS NOT NULL").groupBy("a", "b", "needed").agg(F.sum("common").alias("common"))
    pairs = stage(pairs.where("common >= needed").select("a", "b"), "pairs")
    crowded = shared.where("needed IS NULL").select("a", "b")
    families = connected_components(crowded).withColumnRenamed("node", "key")
    families = stage(families.join(crowded.select(F.col("b").alias("key")).distinct(), "key", "left_semi"), "families")
    keys = stage(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(families.select("key")).distinct(), "keys")
    sets = stage(sets_of(docs, keys, SHINGLE), "sets")
    links = family_links(families, sets, LINK)
    # One pair per set first: most others then lie within one group and need no comparison.
    trial = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stage(links.union(verified(trial, sets, LINK)), "links")
    groups = connected_components(links)
    label = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    open_pairs = (pairs.join(trial, ["a", "b"], "left_anti").join(label("a"), "a", "left").join(label("b"), "b", "left")
                  .where("NOT coalesce(group_a, a) <=> coalesce(group_b, b)").select("a", "b"))
    links = stage(links.union(verified(open_pairs, sets, LINK)), "links")
    groups = connected_components(links).withColumnRenamed("node", "key")
    return named_groups(described.where("slice IS NULL"), groups)

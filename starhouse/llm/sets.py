"""Sets of word shingles: building, moving and comparing them.

A similarity is a fraction ``link``: two sets are linked when ``link[1]`` times their intersection is at least ``link[0]`` times their
union.  Shingles and whole sets are told apart by 64-bit hashes, of which the upper 48 bits of shingles move between machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .filters import key_filter
from .words import NON_SPACE, in_chunks, mix, words_of

Link = tuple[int, int]
#: Shingles in a block of a family; sets of fewer than LEAST_WEIGHT count as that many, which also bounds the sets of a block.
BLOCK, LEAST_WEIGHT = 1 << 17, 128


@dataclass
class Sets:
    """Distinct shingles of some texts, sorted within each text; ``keys`` are equal for equal sets."""

    shingles: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def of(self, keep: np.ndarray) -> Sets:
        """Only the texts in ``keep`` (sorted positions)."""
        chosen = np.isin(self.owner, keep)
        return Sets(self.shingles[chosen], np.searchsorted(keep, self.owner[chosen]), self.sizes[keep], self.keys[keep])


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """The distinct runs of ``width`` words of each text; its whole word sequence, if it has fewer."""
    words = words_of(texts, NON_SPACE)
    shingles, at = words.window_hashes(width)
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        shingles = np.concatenate([shingles, np.array([words.whole_hash(t) for t in short.tolist()], np.uint64)])
        owner = np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    shingles, owner = shingles[new], owner[new]
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=total[1:], dtype=np.uint64)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return Sets(shingles, owner, np.diff(ends), mix(total[ends[1:]] - total[ends[:-1]]).view(np.int64))


def new_sets(batches: Iterator[pa.RecordBatch], width: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Sets]:
    """The non-empty sets of all texts, each distinct one once in this task."""
    seen: set[int] = set()
    for batch in batches:
        for _, texts in in_chunks(batch["text"]):
            sets = shingle_sets(texts, width)
            keep = [t for t, key in enumerate(sets.keys.tolist()) if sets.sizes[t] and not (key in seen or seen.add(key))]
            keep = np.array(keep, np.int64)
            if wanted is not None:
                keep = keep[wanted(sets.keys[keep])]
            if len(keep):
                yield sets.of(keep)


SHARED = "a long, b long, common int, needed int"


def shared_signatures(batches: Iterator[pa.RecordBatch], few: int, link: Link, least: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """From rows (signature, key, size) sorted by signature and key: pairs of keys that share signatures of few sets, with how
    many they share here and how many linked ones share in all (``least`` of the smaller size); for a signature of more than ``few`` sets,
    (signature, key, size) for each of them and null.  Sets of too different a size are no pair.
    """
    nothing = [np.zeros(0, np.int64)] * 3
    held, crowded = nothing, None  # the last signature's sets so far, or only its value once they are many
    for batch in batches:
        signature, key, size = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
        if crowded is not None:
            more = int(np.searchsorted(signature != crowded, True))
            yield family_rows(signature[:more], key[:more], size[:more])
            signature, key, size = signature[more:], key[more:], size[more:]
            crowded = None if len(signature) else crowded
        last = int(np.searchsorted(signature, signature[-1])) if len(signature) else 0
        held = [signature[last:], key[last:], size[last:]]
        yield from shared_in_groups(signature[:last], key[:last], size[:last], few, link, least)
        if len(np.unique(held[1])) > few:
            crowded = held[0][0]
            yield family_rows(*held)
            held = nothing
    yield from shared_in_groups(*held, few, link, least)


def shared_rows(a: np.ndarray, b: np.ndarray, common: pa.Array, needed: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), common, needed], names=["a", "b", "common", "needed"])


def family_rows(signature: np.ndarray, key: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    new = np.ones(len(key), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
    return shared_rows(signature[new], key[new], pa.array(size[new], pa.int32()), pa.nulls(int(new.sum()), pa.int32()))


def shared_in_groups(signature: np.ndarray, key: np.ndarray, size: np.ndarray, most: int, link: Link, least: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``shared_signatures`` for signatures whose sets are all here."""
    if len(signature) < 2:
        return
    new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])])
    signature, key, size = signature[new], key[new], size[new]
    count = np.searchsorted(signature, signature, side="right") - np.searchsorted(signature, signature)
    many = count > most
    if many.any():
        yield family_rows(signature[many], key[many], size[many])
    few = (count > 1) & ~many
    signature, key, size = signature[few], key[few], size[few]
    found = []
    for step in range(1, min(most, len(signature))):
        smaller, larger = np.minimum(size[step:], size[:-step]), np.maximum(size[step:], size[:-step])
        near = (signature[step:] == signature[:-step]) & (smaller * link[1] >= larger * link[0])
        a, b = key[:-step][near], key[step:][near]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b), least(smaller[near])]))
    if found:
        pairs, common = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        yield shared_rows(pairs[0], pairs[1], pa.array(common, pa.int32()), pa.array(pairs[2], pa.int32()))


def packed(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each shingle, in ascending order."""
    return (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(content: bytes) -> np.ndarray:
    out = np.zeros((len(content) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(content, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def linked(a: np.ndarray, b: np.ndarray, link: Link) -> bool:
    """Whether two sorted sets are similar enough."""
    found = np.searchsorted(b, a)
    common = int(np.count_nonzero(b[np.minimum(found, len(b) - 1)] == a))
    return link[1] * common >= link[0] * (len(a) + len(b) - common)


def linked_pairs(batches: Iterator[pa.RecordBatch], link: Link) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, set_a, set_b) that are similar enough, without their sets."""
    for batch in batches:
        same = [linked(unpacked(x.as_buffer()), unpacked(y.as_buffer()), link)
                for x, y in zip(batch["set_a"], batch["set_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def block_groups(block: pd.DataFrame, link: Link) -> pd.DataFrame:
    """Compare all sets of a block and return edges (a, b) that connect exactly those reachable through links."""
    block = block.drop_duplicates("key")
    keys, sets = block["key"].to_numpy(), [unpacked(s) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    near = link[1] * common >= link[0] * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label[None, :], len(sets)).min(axis=1)
        least = least[least]
        if np.array_equal(least, label):
            break
        label = least
    joined = label != np.arange(len(sets))
    return pd.DataFrame({"a": keys[joined], "b": keys[label[joined]]})


def sets_of(docs: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """The sets (``key``, ``size``, ``shingles``) behind ``keys`` and a few others, each once."""
    passes = key_filter(keys)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in new_sets(batches, width, passes):
            ends = np.concatenate([[0], np.cumsum(sets.sizes)])
            content = [packed(sets.shingles[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(sets.keys), pa.array(sets.sizes, pa.int64()), pa.array(content, pa.binary())],
                                             names=["key", "size", "shingles"])

    found = docs.select("text").mapInArrow(emit, "key long, size long, shingles binary")
    return found.groupBy("key").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"))


def verified(pairs: DataFrame, sets: DataFrame, link: Link) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose sets are linked."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(lambda batches: linked_pairs(batches, link), "a long, b long")


def family_links(members: DataFrame, sets: DataFrame, link: Link) -> DataFrame:
    """Edges that connect the linked sets within each family (``key``, ``component``)."""
    weighed = members.join(sets, "key")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum(F.greatest("size", F.lit(LEAST_WEIGHT))) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (weighed.join(blocks, "component").withColumn("own", own).withColumn("other", other)
             .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "shingles"))
    return dealt.groupBy("component", "i", "j").applyInPandas(lambda block: block_groups(block, link), "a long, b long")


def named_groups(described: DataFrame, groups: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``size``, ``key``) its set's size and the smallest ``doc_id`` of its group.

    ``groups`` maps the ``key`` of linked sets to a ``component``; equal sets always share a group, and an empty set has none.
    """
    least = (described.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("least")).join(groups, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    named = least.join(least.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("key", "component_id")
    return described.select("doc_id", "size", "key").join(named, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

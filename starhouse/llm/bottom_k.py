"""Find near copies by bottom-k sketches: the smallest hashes of each document's word shingles.

All sketches use one hash function, so the smallest hashes of two documents together are a fair sample of their union, and
the share of them that both retained estimates the documents' similarity (Cohen and Kaplan, "Summarizing Data using
Bottom-k Sketches", 2007).  Documents with a similarity of 0.8 share at least half of their retained values, but for one
pair in a billion.

Inverted lists hold, for each retained value, the documents that retained it.  Short lists yield overlapping pairs with
the number of values they share.  A long list belongs to a large group of copies or to a passage that many documents
contain; its pairs are not listed.  Only documents with half of their values in long lists can be linked by them alone.  These
are first compared with the head of their lists, which settles groups of copies.  Those still apart are compared if they share one of
their rarest shingles, as linked sets always do (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006), so a passage that many documents contain makes no pairs; only sets that share such a shingle with many others are
compared in blocks.  The estimate from both sketches drops most pairs from short lists, and the full sets decide about the rest.
Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .sets import SHARED, Link, family_links, named_groups, packed, sets_of, shared_signatures, shingle_sets, unpacked, verified
from .staging import bound_batches, stage
from .words import in_chunks

SHINGLE = 4
LINK = (4, 5)
#: Values in a sketch, and documents in a short list.
RETAINED, SHORT = 96, 16

DESCRIBED = "doc_id long, size long, key long, sketch binary"


def least_shared(size: np.ndarray) -> np.ndarray:
    """How many retained values two linked sets share, the smaller having ``size`` shingles."""
    return (np.minimum(size, RETAINED) + 1) // 2


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and key, and the sketch where the task meets the set first."""
    seen: set[int] = set()
    for batch in batches:
        for at, texts in in_chunks(batch["text"]):
            sets = shingle_sets(texts, SHINGLE)
            starts = np.concatenate([[0], np.cumsum(sets.sizes)]).tolist()
            sketches = [packed(sets.shingles[a:min(a + RETAINED, b)]) if b > a and not (key in seen or seen.add(key)) else None
                        for a, b, key in zip(starts, starts[1:], sets.keys.tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), pa.array(sets.sizes, pa.int64()), pa.array(sets.keys),
                                              pa.array(sketches, pa.binary())], names=["doc_id", "size", "key", "sketch"])


def retained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries (value, key, size) of the inverted lists."""
    for batch in batches:
        values = [unpacked(s.as_buffer()) for s in batch["sketch"]]
        n = [len(v) for v in values]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(np.repeat(batch["key"].to_numpy(), n)),
                                          pa.array(np.repeat(batch["size"].to_numpy(), n))], names=["value", "key", "size"])


def estimated(a: np.ndarray, b: np.ndarray) -> float:
    """The similarity of two sets by the sketch of their union."""
    union, n = np.unique(np.concatenate([a, b]), return_counts=True)
    return float(np.mean(n[:RETAINED] == 2))


def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        likely = [estimated(unpacked(a.as_buffer()), unpacked(b.as_buffer())) >= 0.5 for a, b in zip(batch["sketch_a"], batch["sketch_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))


def likely_links(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sketches promise a link."""
    side = lambda name: sketches.select(F.col("key").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b")
    return both.mapInArrow(likely_pairs, "a long, b long")


def rarest_entries(sets: DataFrame, link: Link) -> DataFrame:
    """The entries (value, key, size) of the rarest shingles of each of the ``sets``; two linked sets have one of them in common.

    Those that no other set contains count as the rarest, but need no entry.
    """
    entries = sets.select("key", "size", F.col("shingles").alias("sketch")).mapInArrow(retained, "value long, key long, size long")
    spread = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("key")
    placed = entries.join(spread, "value").select("*", F.row_number().over(own.orderBy("n", "value")).alias("place"), F.count("*").over(own).alias("common"))
    return placed.where(f"size - common + place <= size * {link[1] - link[0]} div {link[1]} + 1").select("value", "key", "size")


def unsettled(families: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``families`` (``key``, ``component``) whose sets are not all in one group yet."""
    grouped = families.join(groups.select(F.col("node").alias("key"), F.col("component").alias("group")), "key", "left")
    several = grouped.groupBy("component").agg(F.count_distinct(F.coalesce("group", "key")).alias("n")).where("n > 1")
    return families.join(several, "component", "left_semi")


def group_by_sketches(docs: DataFrame, link: Link = LINK) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links between texts whose sets of four-word shingles have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable by links) for every row.  ``link`` can ask for more
    similarity, not for less.  Null, empty and blank texts have no shingles and link with nothing; a text of fewer than four words is one
    shingle.  Repeated rows are repeated in the result.  Texts of any length are read whole, and no document or link is left out for being in a large group.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(docs.mapInArrow(describe, DESCRIBED), "sketches")
    sketched = described.where("sketch IS NOT NULL").select("key", "size", "sketch")
    entries = sketched.mapInArrow(retained, "value long, key long, size long")
    overlaps = stage(entries.repartition("value").sortWithinPartitions("value", "key").mapInArrow(
        lambda batches: shared_signatures(batches, SHORT, link, least_shared), SHARED), "overlaps")

    long_lists = overlaps.where("needed IS NULL").select(F.col("a").alias("value"), F.col("b").alias("key"), F.col("common").alias("size"))
    in_long = stage(long_lists.groupBy("key", "size").agg(F.count("*").alias("n")), "values-in-long-lists")
    more = lambda name: in_long.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"))
    pairs = overlaps.where("needed IS NOT NULL").groupBy("a", "b", "needed").agg(F.sum("common").alias("common"))
    pairs = pairs.join(more("a"), "a", "left").join(more("b"), "b", "left")
    pairs = pairs.where("common + least(coalesce(n_a, 0), coalesce(n_b, 0)) >= needed").select("a", "b")

    needed = F.floor((F.least("size", F.lit(RETAINED)) + 1) / 2)
    members = long_lists.join(in_long.where(F.col("n") >= needed).select("key"), "key", "left_semi")
    heads = members.groupBy("value").agg(F.min("key").alias("head"))
    headed = stage(members.join(heads, "value").groupBy("key", "head").agg(F.count("*").alias("n")), "heads")
    families = stage(connected_components(headed.select(F.col("key").alias("a"), F.col("head").alias("b"))).withColumnRenamed("node", "key"), "families")
    tried = headed.where("key != head").groupBy("key").agg(F.max_by("head", F.struct("n", "head")).alias("head"))

    sketches = sketched.groupBy("key").agg(F.first("sketch").alias("sketch"))
    likely = stage(likely_links(pairs.union(tried.select("head", "key")).distinct(), sketches), "likely-links")
    keys = stage(likely.select(F.col("a").alias("key")).union(likely.select("b")).union(families.select("key")).distinct(), "keys")
    sets = stage(sets_of(docs, keys, SHINGLE), "sets")
    # One pair per set first: most others then lie within one group and need no comparison.
    first = likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stage(verified(first, sets, link), "links")
    groups = stage(connected_components(links), "groups")
    open_sets = stage(sets.join(unsettled(families, groups).select("key"), "key", "left_semi"), "open-sets")
    rare = stage(rarest_entries(open_sets, link).repartition("value").sortWithinPartitions("value", "key").mapInArrow(
        lambda batches: shared_signatures(batches, SHORT, link, np.ones_like), SHARED), "rare-overlaps")
    label = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    apart = (likely.union(rare.where("needed IS NOT NULL").select("a", "b")).distinct()
             .join(first, ["a", "b"], "left_anti").join(label("a"), "a", "left").join(label("b"), "b", "left")
             .where("NOT coalesce(group_a, a) <=> coalesce(group_b, b)").select("a", "b"))
    crowded = rare.where("needed IS NULL").select("a", "b")
    dense = connected_components(crowded).withColumnRenamed("node", "key").join(crowded.select(F.col("b").alias("key")), "key", "left_semi")
    within = family_links(unsettled(stage(dense, "dense-families"), groups), sets, link)
    links = stage(links.union(verified(apart, sets, link)).union(within), "links")
    return named_groups(described, connected_components(links).withColumnRenamed("node", "key"))

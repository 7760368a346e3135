"""Membership tests of bounded size for sets of 64-bit keys that may themselves be of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far a key is shifted for each place that it marks.
SHIFTS = (0, 11, 22, 33)


def key_filter(keys: DataFrame, marks: int = 1) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all of ``keys`` (column ``key``, evenly spread 64-bit values) pass and few others.

    Its bitmap has 16 to 32 bits per key and at most 32 MB.  One mark per key lets about one in 24 others pass, four marks one in a thousand.
    """
    bits = 1 << min(28, max(20, (16 * keys.count()).bit_length()))
    places = F.array(*[F.pmod(F.shiftright("key", s), F.lit(bits)) + 1 for s in SHIFTS[:marks]])
    parts = (keys.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")).collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in parts:
        piece = np.frombuffer(row["bitmap"], np.uint8)
        bitmap[(row["part"] - 1) * len(piece):row["part"] * len(piece)] = piece
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def marked(key: np.ndarray, shift: int) -> np.ndarray:
        at = (key >> shift) & (bits - 1)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def passes(key: np.ndarray) -> np.ndarray:
        found = marked(key, 0)
        for s in SHIFTS[1:marks]:
            left = np.flatnonzero(found)
            found[left] = marked(key[left], s)
        return found

    return passes

"""Words and word windows of many texts at once, hashed with numpy.

A batch of UTF-8 texts is one byte array.  A prefix sum of ``byte * BASE**i`` gives the hash of any
byte range by one subtraction and one multiplication, so no Python code runs per word.  All
arithmetic wraps modulo 2**64, as unsigned 64-bit integers do.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD1342543DE82EF95
CHUNK_BYTES = 1 << 20


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry mask, true for the bytes that belong to words: all but the given inclusive ranges."""
    mask = np.ones(256, dtype=bool)
    for first, last in separators:
        mask[first:last + 1] = False
    return mask


#: Words are runs of digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finalizer of SplitMix64, a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(self.base, n), powers(self.inverse, n)
        return self.up, self.down


_BYTES, _WORDS = _Powers(BASE), _Powers(WINDOW_BASE)


@dataclass
class Words:
    """The words of some consecutive texts: per word its text, byte range and hash; per text its first word."""

    data: np.ndarray  #: lower-cased bytes of all texts, one after the other
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray
    first: np.ndarray  #: n_texts + 1 positions: words of text t are first[t]:first[t + 1]
    bounds: np.ndarray  #: n_texts + 1 positions: bytes of text t are bounds[t]:bounds[t + 1]

    def window_hashes(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, and each run's first word."""
        h = self.hashes if hashes is None else hashes
        n = len(h)
        if n < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        up, down = _WORDS.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(h * up[:n], out=total[1:], dtype=np.uint64)
        at = np.arange(n - width + 1)
        ends = np.repeat(self.first[1:], np.diff(self.first))  # of each word's text
        at = at[at + width <= ends[:len(at)]]
        return mix((total[at + width] - total[at]) * down[at]), at

    def whole_hash(self, text: int) -> int:
        """The hash of a text's whole word sequence, as ``window_hashes`` gives for that width."""
        a, b = int(self.first[text]), int(self.first[text + 1])
        up, _ = _WORDS.upto(b - a + 1)
        total = np.sum(self.hashes[a:b] * up[:b - a], dtype=np.uint64)
        return int(mix(np.array([total], np.uint64))[0])

    def joined(self, first: int, last: int) -> bytes:
        """Words first..last-1 separated by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last]))


def words_of(texts: pa.Array, member: np.ndarray) -> Words:
    """Lower-case A-Z and find the words (runs of ``member`` bytes) of each text; null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    values = texts.buffers()[2]
    raw = np.frombuffer(values, np.uint8)[low:high] if values is not None else np.zeros(0, np.uint8)
    bounds = offsets - low
    data = LOWER[raw]
    inside = member[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:], dtype=np.uint64)
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds).astype(np.int64), bounds)


def text_in(batch: pa.RecordBatch, column: str) -> pa.Array:
    """``column`` of the struct ``row`` as text; read from there, a text travels to Python only once."""
    return batch["row"].field(column).cast(pa.string())


def give_back_memory() -> None:
    """Return freed memory to the system.  Workers live on from job to job, and would keep what their largest batch once took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def in_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``limit`` bytes (at least one whole text each) with their first position.

    Numpy needs some ten times a slice's bytes, so memory follows ``limit`` or the longest single
    text, not the size of the batch that Spark hands over.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
    give_back_memory()

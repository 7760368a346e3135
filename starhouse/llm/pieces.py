"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

No piece spans a space and the letters before it, so a text falls into words, each with the spaces
before it, and a task encodes each distinct word once.  The words not seen before are matched together:

1. their text is indexed by a suffix array;
2. every piece of the vocabulary is looked up in it by binary search, which gives all its occurrences;
3. each occurrence is an edge from its first to behind its last character, filed by position;
4. the words are relaxed along these edges: in each word the best-ranked edge over two neighbouring parts
   joins them, until none is left.

The result equals the model's own encoding.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .staging import bound_batches
from .words import in_chunks, text_in

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = np.iinfo(np.int32).max
#: Characters of words that are matched together, and words that a task remembers.
MATCHED, REMEMBERED = 50_000, 150_000
#: Longer words (texts without spaces) are relaxed one by one with a heap.
LONG = 64


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """The pieces of a model by id, with their rank in merging (0 first)."""

    def __init__(self, model: str):
        processor = SentencePieceProcessor(model_file=model)
        ids = range(processor.get_piece_size())
        names = [processor.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in usual):
            raise ValueError("pieces that span several words are not supported")
        self.unknown = processor.unk_id()
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if processor.is_byte(i)}
        self.texts = [bytes([int(n[1:-1], 16)]) if processor.is_byte(i) else b"" if processor.is_control(i) else
                      n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.ids = {names[i]: i for i in usual}
        raw = [names[i].encode() for i in usual]
        scores = -np.array([processor.get_score(i) for i in usual])
        self.usual, self.raw = np.array(usual, np.int32), raw
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        self.size = np.array([len(names[i]) for i in usual])
        self.longest = int(self.size.max())
        padded = np.zeros((len(raw), 8), np.uint8)
        for row, piece in zip(padded, raw):
            row[:min(8, len(piece))] = np.frombuffer(piece[:8], np.uint8)
        self.low = padded.view(">u8").ravel().astype(np.uint64)
        length = np.minimum(8, [len(p) for p in raw]).astype(np.uint64)
        self.high = self.low + ((np.uint64(1) << (np.uint64(8) * (np.uint64(8) - length) % np.uint64(64))) - np.uint64(1)) * (length < 8)


def occurrences(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where pieces occur in ``data``: positions in ``starts`` (its characters) and numbers of pieces."""
    longest = max(map(len, vocabulary.raw))
    padded = np.concatenate([data, np.zeros(longest + 8, np.uint8)])
    keys = [np.lib.stride_tricks.sliding_window_view(padded, 8)[starts + 8 * k].copy().view(">u8").ravel().astype(np.uint64)
            for k in range(2)]
    suffixes = np.lexsort(keys[::-1])  # ordered by sixteen bytes; the few longer pieces are compared in full
    first, second = keys[0][suffixes], keys[1][suffixes]
    low = np.searchsorted(first, vocabulary.low, side="left")
    high = np.searchsorted(first, vocabulary.high, side="right")
    exact = np.array([len(p) <= 8 for p in vocabulary.raw])
    found = np.flatnonzero((high > low) & exact)
    count = high[found] - low[found]
    places = np.repeat(low[found] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    at, piece = [suffixes[places]], [np.repeat(found, count)]
    for p in np.flatnonzero((high > low) & ~exact).tolist():
        rest = vocabulary.raw[p][8:16]
        a = low[p] + np.searchsorted(second[low[p]:high[p]], np.uint64(int.from_bytes(rest.ljust(8, b"\0"), "big")))
        b = low[p] + np.searchsorted(second[low[p]:high[p]], np.uint64(int.from_bytes(rest.ljust(8, b"\xff"), "big")), side="right")
        here = suffixes[a:b]
        if len(vocabulary.raw[p]) > 16:
            here = here[[padded[s:s + len(vocabulary.raw[p])].tobytes() == vocabulary.raw[p] for s in starts[here].tolist()]]
        at.append(here)
        piece.append(np.full(len(here), p))
    return np.concatenate(at), np.concatenate(piece)


def relax(edges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Join neighbouring characters of each word, best rank and then leftmost first; returns where parts begin.

    ``edges[i, n]`` is the rank of the piece of n characters at i; word w has characters bounds[w]:bounds[w + 1].
    """
    n, longest = len(edges), edges.shape[1] - 1
    begins = np.ones(n + 1, bool)
    part = np.arange(n)
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(part):
        end = np.append(part[1:], n)
        last = np.append(word[1:] != word[:-1], True)
        end[last] = bounds[word[last] + 1]
        after = np.append(end[1:], n)  # the end of the neighbour to the right
        length = after - part
        rank = np.where(last | (length > longest), NONE, edges[part, np.minimum(length, longest)])
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(rank, heads)
        sizes = np.diff(np.append(heads, len(part)))
        chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < NONE))
        chosen = chosen[np.append(True, word[chosen[1:]] != word[chosen[:-1]])] if len(chosen) else chosen
        begins[part[chosen + 1]] = False
        keep = np.repeat(best < NONE, sizes)
        keep[chosen + 1] = False
        part, word = part[keep], word[keep]
    return np.flatnonzero(begins[:n])


def relax_long(edges: np.ndarray, first: int, end: int) -> list[int]:
    """``relax`` for one long word, in time that grows little faster than its length."""
    longest = edges.shape[1] - 1
    right = {i: i + 1 for i in range(first, end)}
    left = {i + 1: i for i in range(first, end)}
    heap: list[tuple[int, int, int, int]] = []

    def offer(a: int) -> None:
        middle = right.get(a, end)
        after = right.get(middle)
        if after is not None and after - a <= longest and edges[a, after - a] < NONE:
            heapq.heappush(heap, (int(edges[a, after - a]), a, middle, after))

    for i in range(first, end):
        offer(i)
    while heap:
        _, a, middle, after = heapq.heappop(heap)
        if right.get(a) == middle and right.get(middle) == after:
            right[a], left[after] = after, a
            del right[middle]
            if a > first:
                offer(left[a])
            offer(a)
    return sorted(right)


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words in a row, and how many each word has."""
    text = "".join(words)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    at, piece = occurrences(vocabulary, data, starts)
    edges = np.full((len(text), vocabulary.longest + 1), NONE, np.int32)
    edges[at, vocabulary.size[piece]] = vocabulary.rank[piece]
    names = np.full((len(text), vocabulary.longest + 1), -1, np.int32)
    names[at, vocabulary.size[piece]] = vocabulary.usual[piece]
    if len(words) == 1 and len(text) > LONG:
        begins = np.array(relax_long(edges, 0, len(text)))
    else:
        begins = relax(edges, bounds)
    length = np.diff(np.append(begins, len(text)))
    ids = names[begins, length]
    unknown = np.flatnonzero(ids < 0)  # always single characters
    raw = [text[b].encode("utf-8", "surrogatepass") for b in begins[unknown].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = [len(r) for r in raw]
    out = np.repeat(ids, sizes)
    out[out < 0] = [vocabulary.bytes.get(x, vocabulary.unknown) for r in raw for x in r]
    total = np.concatenate([[0], np.cumsum(sizes)])
    return out, np.diff(total[np.searchsorted(begins, bounds)])


class Encoder:
    """Encodes texts, remembering the pieces of words that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        groups, size = [[]], 0
        for word in words:
            if len(word) > LONG:
                groups.insert(0, [word])
                continue
            if size >= MATCHED:
                groups.append([])
                size = 0
            groups[-1].append(word)
            size += len(word)
        found = [encode_words(self.vocabulary, group) for group in groups if group]
        self.known.update(zip((w for group in groups for w in group), range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in found)])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of each text; null for null."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*split)
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn(words - self.known.keys())
        counts = np.array([len(s) for s in split])
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        sizes, ends = self.sizes[word], np.cumsum(self.sizes)[word]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(ends - total[1:], sizes) + np.arange(total[-1])]
        offsets = total[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=pa.array([t is None for t in texts], pa.bool_()))


def encode(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``pieces``, the ids that column ``text`` is encoded into.

    A null text has null pieces, an empty one none.  ``model`` is a SentencePiece BPE model file that the driver can read.
    """
    bound_batches(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for at, texts in in_chunks(text_in(batch, text)):
                ids = encoder.encode(texts.to_pylist())
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(ids)), ids], names=["row", "pieces"])

    source = docs.select(F.struct("*").alias("row"), F.lit(None).cast("array<int>").alias("pieces"))
    return source.select("row").mapInArrow(run, source.schema)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of column ``pieces``; null for null.  Byte pieces that form no character become U+FFFD."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model or default_model()))

    @F.pandas_udf("string")
    def text_of(pieces):
        texts = vocabulary.value.texts
        join = lambda ids: b"".join([texts[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")
        return pieces.map(join, na_action="ignore")

    return encoded.withColumn("decoded", text_of("pieces"))

"""Mine collocations: phrases that occur more often together than their parts would suggest.

Frequent phrases are found by sampling (Toivonen, "Sampling Large Databases for Association Rules", 1996).  A sample of
the documents proposes phrases.  One pass over all documents then counts, exactly, the proposed phrases and their negative
border: the phrases whose beginning and end, each one word shorter, were both proposed.  A border phrase that turns out
frequent has extensions which nobody proposed; these are counted by a further pass.  What remains uncounted has
an infrequent part and cannot be frequent, so the result never depends on the sample.

Phrases are counted by 61-bit hashes, each made from those of its beginning and its end; only frequent phrases are
ever spelled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import key_filter
from .staging import bound_batches, stage
from .words import byte_class, in_chunks, mix, words_of

LONGEST = 4
#: Share of the documents that propose phrases, and how often a phrase must occur in them for that.
SAMPLE, PROPOSED_AT = 0.125, 2
SPELLING_SAMPLES = (1 / 64, 1 / 8)
#: Punctuation and line ends; no phrase reaches across them.
BREAKS = ~byte_class([(0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)])
WORDS = byte_class([(0x09, 0x09), (0x20, 0x20)]) & ~BREAKS
#: The lowest bits of a key hold the number of words; 0 marks the count of all words of a language.
LENGTH_BITS = np.uint64(7)

Test = Callable[[np.ndarray], np.ndarray]


def tagged(hashes: np.ndarray, length: int) -> np.ndarray:
    return (hashes & ~LENGTH_BITS) | np.uint64(length)


class Phrases:
    """The keys of all runs of one to four words in some texts.

    ``keys[k - 1][i]`` belongs to the ``k`` words from word ``i`` on, and counts where ``whole[k - 1][i]``: where they lie in one piece.
    """

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        self.words = words_of(texts, WORDS)
        text = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        piece = np.concatenate([[0], np.cumsum(BREAKS[self.words.data])])[self.words.starts] + text
        self.text, self.language = text, languages.view(np.uint64)
        self.keys = [tagged(mix(self.words.hashes ^ mix(self.language[text])), 1)]
        self.whole = [np.ones(len(text), bool)]
        for k in range(2, LONGEST + 1):
            shorter = self.keys[-1]
            self.keys.append(tagged(mix(shorter[:-1] * np.uint64(0x9E3779B97F4A7C15) + shorter[1:]), k))
            self.whole.append(piece[k - 1:] == piece[:len(piece) - k + 1])

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """A key for each text's language and the number of its words."""
        return tagged(mix(self.language), 0), np.diff(self.words.first)


def both(marks: np.ndarray) -> np.ndarray:
    """Whether the beginning and the end of each one word longer run are marked."""
    return marks[:-1] & marks[1:]


def counts(docs: DataFrame, known: Test | None = None, frequent: Test | None = None) -> DataFrame:
    """How often phrases occur (``key``, ``n``).

    Without tests all phrases count; with ``known``, the known ones and their border.  With ``frequent`` as well, those that the
    count with ``known`` alone left out and that have no part known to be infrequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_chunks(batch["text"]):
                phrases = Phrases(texts, batch["language"].slice(at, len(texts)).to_numpy())
                keys, n = [], []
                if frequent is None:
                    total, words = phrases.totals()
                    keys, n = [total], [words]
                counted = possible = None
                for k, (key, whole) in enumerate(zip(phrases.keys, phrases.whole), 1):
                    if frequent is not None:
                        before = np.ones(len(key), bool) if counted is None else both(counted)
                        possible = whole if possible is None else both(possible) & whole
                        keys.append(key[possible & ~before])
                        possible = possible & (~before | frequent(key.view(np.int64))) if k < LONGEST else None
                    else:
                        keys.append(key[whole if counted is None else both(counted) & whole])
                    if known is not None and k < LONGEST:
                        counted = known(key.view(np.int64)) & whole
                n += [np.ones(len(part), np.int64) for part in keys[len(n):]]
                found, place = np.unique(np.concatenate(keys), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(place, np.concatenate(n), len(found)).astype(np.int64))],
                                                 names=["key", "n"])

    return docs.select("text", "language").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts (``key``, ``n``) of all phrases of up to four words that occur ``least`` times, and of all words by language."""
    proposed = stage(counts(docs.sample(SAMPLE, seed=7)).where(F.col("n") >= PROPOSED_AT).select("key"), "proposed")
    known = key_filter(proposed, marks=4)
    kept = (F.col("n") >= least) | (F.col("key").bitwiseAND(7) == 0)
    found = stage(counts(docs, known).where(kept), "phrase-counts")
    extendable = found.where(F.col("key").bitwiseAND(7).between(1, LONGEST - 1)).select("key")
    failures = extendable.join(proposed, "key", "left_anti")
    if failures.isEmpty():
        return found
    more = stage(counts(docs, known, key_filter(extendable, marks=4)).where(kept), "more-counts")
    return found.union(more)


def spelled(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The words of the phrases behind ``keys`` (``key``, ``language``, ``lang``, ``phrase``), joined by spaces.

    Small samples of the documents spell the most frequent phrases and larger ones the next, so each is met a few times only;
    those still missing are sought in all documents.
    """
    found = None
    for share in SPELLING_SAMPLES:
        new = stage(spelled_in(docs.sample(share, seed=7), keys).join(keys, "key", "left_semi"), "spelled")
        keys = stage(keys.join(new, "key", "left_anti"), "unspelled")
        found = new if found is None else found.union(new)
    return found.union(spelled_in(docs, keys))


def spelled_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Those phrases behind ``keys``, and a few others, that occur in ``docs``."""
    wanted = key_filter(keys, marks=4)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for batch in batches:
            for at, texts in in_chunks(batch["text"]):
                phrases = Phrases(texts, batch["language"].slice(at, len(texts)).to_numpy())
                new, first, length = [], [], []
                for k in range(2, LONGEST + 1):
                    key, whole = phrases.keys[k - 1], phrases.whole[k - 1]
                    place = np.flatnonzero(whole)
                    place = place[wanted(key[place].view(np.int64))]
                    fresh, of = np.unique(key[place], return_index=True)
                    unseen = ~np.isin(fresh, done)
                    new.append(fresh[unseen])
                    first.append(place[of[unseen]])
                    length.append(np.full(len(new[-1]), k))
                new, first, length = np.concatenate(new), np.concatenate(first), np.concatenate(length)
                done = np.union1d(done, new)
                words = phrases.words
                text = [words.joined(i, i + k).decode("utf-8", "replace") for i, k in zip(first.tolist(), length.tolist())]
                source = pa.array(phrases.text[first] + at)
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), batch["language"].take(source), batch["lang"].take(source), pa.array(text, pa.string())],
                                                 names=["key", "language", "lang", "phrase"])

    found = docs.select("text", "language", "lang").mapInArrow(spell, "key long, language long, lang string, phrase string")
    return found.groupBy("key").agg(*[F.first(c).alias(c) for c in ("language", "lang", "phrase")])


def with_parts(phrases: DataFrame) -> DataFrame:
    """Add to spelled phrases the keys of what stands before and after each cut, of all shorter phrases inside, and of the language."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = Phrases(batch["phrase"], batch["language"].to_numpy())
            start, size = parts.words.first[:-1], np.diff(parts.words.first)
            key = lambda i, k: int(parts.keys[k - 1][i].view(np.int64))
            before = [[key(i, k) for k in range(1, n)] for i, n in zip(start.tolist(), size.tolist())]
            after = [[key(i + k, n - k) for k in range(1, n)] for i, n in zip(start.tolist(), size.tolist())]
            inside = [[key(i + j, k) for k in range(2, n) for j in range(n - k + 1)] for i, n in zip(start.tolist(), size.tolist())]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (before, after, inside)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(parts.totals()[0].view(np.int64))],
                                             names=[*batch.schema.names, "before", "after", "inside", "total_key"])

    kinds = ", ".join(f"{c} {kind}" for c, kind in phrases.dtypes)
    return phrases.mapInArrow(split, f"{kinds}, before array<long>, after array<long>, inside array<long>, total_key long")


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``most`` best collocations of two to four words for each language of ``docs`` (``lang``, ``text``).

    Words are separated by spaces and tabs, ignoring the case of A-Z; phrases do not reach across ``. , ; : ! ?`` or line ends.  A
    phrase that occurs ``a`` times, at least ``least``, is cut in two where twice its count over the sum of its parts' counts is
    lowest; ``score`` is that ratio in millionths.  Phrases that lie inside a longer one with at least ``absorbed`` percent of
    their occurrences are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l`` and ``r`` (the counts of the parts), ``n`` (all
    words of the language) and ``score``.

    Null texts have no words, and a null language is called ``und``.  Repeated rows count each time.  Texts of any length are
    read whole, in memory that follows the longest one.  Without frequent phrases there are no rows.
    """
    bound_batches(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    found = frequent_phrases(docs, least)
    long_enough = found.where(F.col("key").bitwiseAND(7) > 1)
    phrases = stage(with_parts(spelled(docs, long_enough.select("key")).join(long_enough.withColumnRenamed("n", "a"), "key")), "phrases")

    part = lambda name: found.select(F.col("key").alias(f"{name}_key"), F.col("n").alias(name))
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("before", "after")).alias("cut", "parts"))
    cuts = (cuts.select("key", "a", "cut", F.col("parts.before").alias("l_key"), F.col("parts.after").alias("r_key"))
            .join(part("l"), "l_key").join(part("r"), "r_key"))
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    weakest = cuts.select("key", F.struct(score, "cut", "l", "r").alias("cut")).groupBy("key").agg(F.min("cut").alias("cut"))
    longer = phrases.select(F.explode("inside").alias("key"), F.col("a").cast("decimal(20,0)").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    free = phrases.join(longer, "key", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a").cast("decimal(20,0)") * absorbed))

    ranked = free.join(weakest, "key").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "total_key")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(part("total"), "total_key").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

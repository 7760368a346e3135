"""Find licence texts and notices in documents, also when words were changed, added or left out.

A short notice counts only with the words that name its licence (Lesser, NC, the version), so each
occurrence of one of these is a candidate place.  The runs of three words of long texts are hashed and thinned by
winnowing (Schleimer, Wilkerson and Aiken, 2003): of any ``WINNOW`` neighbouring runs at least one stays, and an inverted
index from hash to text picks candidate places.  A banded alignment with the words around each place then gives the share
of the notice that is there, and where it begins and ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, Words, in_chunks, words_of

RUN = 3
WINNOW = 2
#: Words by which document and notice may drift apart; a twentieth of the notice if that is more.
BAND = 12
#: From so many words on, a notice is found by its runs, of which at least the share ``INTACT`` must be there.
LONG = 60
INTACT = 0.1
#: Index entries that are sent to every task, at most.
MOST_WORDS = 2_000_000

GNU = [("GPL", "General Public", ("1", "2", "3")), ("LGPL", "Library General Public", ("2",)), ("LGPL", "Lesser General Public", ("2.1", "3")),
       ("AGPL", "Affero General Public", ("3",)), ("GFDL", "Free Documentation", ("1.1", "1.2", "1.3"))]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices() -> Iterator[tuple[str, str]]:
    for short, full, versions in GNU:
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield name, f"This work is licensed under the GNU {full} License, version {version}."
            yield name, (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {full} License as "
                         f"published by the Free Software Foundation, either version {version} of the License")


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, full in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"3.0": "Unported ", "4.0": "International "}.get(version, "")
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {full} {version} {scope}License."


#: Standard notices and whole texts of common licences: SPDX-style name, text.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    *((name, f"Released under the {name} License.") for name in ("MIT", "ISC", "Zlib", "BSD-2-Clause", "BSD-3-Clause")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.1", "2.0")),
    *((f"{short}-{v}", f"{start} the {full} Public License, version {v}.") for short, full, versions in (("MPL", "Mozilla", ("1.1", "2.0")), ("EPL", "Eclipse", ("1.0", "2.0")))
      for v in versions for start in ("Licensed under", "This program and the accompanying materials are made available under the terms of")),
    *gnu_notices(),
    *creative_commons_notices(),
    *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)),
]


def hashes_of(words: str) -> np.ndarray:
    return words_of(pa.array([words], pa.string()), ALPHANUMERIC).hashes


#: Words that make another licence of a notice when they are added.
QUALIFIERS = hashes_of("lesser library affero documentation nc nd sa noncommercial commercial sharealike alike noderivatives noderivs derivatives")
NAMES = hashes_of("apache mit isc zlib bsd boost cc0 cc creative mozilla eclipse gnu")
VERSIONS = hashes_of("1 2 3 4 5 6 7 8 9")
#: Versions as in GPL v3, read as 3.
V_VERSIONS = hashes_of("v1 v2 v3 v4 v5 v6 v7 v8 v9")


def plain_versions(words: np.ndarray) -> np.ndarray:
    for short, plain in zip(V_VERSIONS, VERSIONS):
        words = np.where(words == short, plain, words)
    return words


RESULT = "doc_id long, license string, coverage double, start int, end int, matched string"


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash among each ``WINNOW`` neighbours (the rightmost of equal ones)."""
    if len(hashes) <= WINNOW:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINNOW - 1 - np.argmin(windows, axis=1))


class NoticeIndex:
    """Word hashes of every notice, and inverted indexes of the short ones' words and the long ones' winnowed runs."""

    def __init__(self, notices: list[tuple[str, str]], least: float):
        words = words_of(pa.array([text for _, text in notices], pa.string()), ALPHANUMERIC)
        self.names = [name for name, _ in notices]
        self.words = [plain_versions(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        self.need = [max(1, ceil(least * len(w) - 1e-9)) for w in self.words]
        self.naming = [np.unique(w[np.isin(w, np.concatenate([QUALIFIERS, NAMES, VERSIONS]))]) if len(w) < LONG else w[:0] for w in self.words]
        hashes, at = words.window_hashes(RUN)
        owner = np.searchsorted(words.first, at, side="right") - 1
        runs, single = defaultdict(list), defaultdict(list)
        self.least_runs = [0] * len(notices)
        lengths = words.ends - words.starts
        for t, own in enumerate(self.words):
            if len(own) >= LONG:
                mine, first = hashes[owner == t], at[owner == t] - words.first[t]
                kept = winnowed(mine).tolist()
                self.least_runs[t] = INTACT * len({int(mine[i]) for i in kept})
                for i in kept:
                    runs[int(mine[i])].append((t, int(first[i])))
                continue
            named = np.flatnonzero(np.isin(own, NAMES))
            # Without a name: of one word more than may be missing, at least one is there.
            longest = np.argsort(-lengths[words.first[t]:words.first[t + 1]], kind="stable")[:len(own) - self.need[t] + 1]
            for word in {int(own[i]) for i in (named[:1] if len(named) else longest)}:
                single[word] += [(t, int(i)) for i in np.flatnonzero(own == np.uint64(word))]
        self.runs, self.single = dict(runs), dict(single)
        self.run_hashes, self.single_hashes = np.array(sorted(runs), np.uint64), np.array(sorted(single), np.uint64)

    def places(self, words: Words) -> dict[int, dict[int, list[int]]]:
        """Per text and notice the words at which the notice may begin."""
        found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        seen = defaultdict(set)
        everywhere = np.arange(len(words.hashes))
        for known, entries, (hashes, first) in ((self.single_hashes, self.single, (words.hashes, everywhere)),
                                                (self.run_hashes, self.runs, words.window_hashes(RUN))):
            if not len(known):
                continue
            hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            texts = np.searchsorted(words.first, first[hit], side="right") - 1
            for i, text in zip(hit.tolist(), texts.tolist()):
                for notice, offset in entries[int(hashes[i])]:
                    found[text][notice].append(int(first[i] - words.first[text]) - offset)
                    if self.least_runs[notice]:
                        seen[text, notice].add(int(hashes[i]))
        for (text, notice), runs in seen.items():
            if len(runs) < self.least_runs[notice]:
                del found[text][notice]
        return found


def align(notice: np.ndarray, text: np.ndarray, drift: int, band: int = BAND) -> tuple[int, int, int]:
    """Align a notice with the text that begins about ``drift`` words on, leaving at most ``band`` words' slack.

    Returns the number of matched words and the first and last matched positions in ``text``; 0, -1, -1 without any.
    A longest common subsequence, computed one notice word at a time over the band only.
    """
    width = 2 * band + 1
    best = np.zeros((len(notice) + 1, width + 1), np.int32)  # column c of row i is text position i + drift - band + c - 1
    for i, word in enumerate(notice, 1):
        at = np.arange(width) + i - 1 + drift - band
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == word)
        skipped = np.append(best[i - 1][2:], best[i - 1][-1])
        row = np.maximum(best[i - 1][1:] + same, skipped)
        best[i][1:] = np.maximum.accumulate(row)
    i, c = len(notice), width
    matched = int(best[i][c])
    first = last = -1
    while i and best[i][c]:
        at = i + drift - band + c - 2
        if last < 0 and c > 1 and best[i][c - 1] == best[i][c]:  # the earliest end
            c -= 1
        elif 0 <= at < len(text) and text[at] == notice[i - 1] and best[i - 1][c] + 1 == best[i][c]:  # and the latest beginning
            first, last = at, at if last < 0 else last
            i -= 1
        elif best[i - 1][min(c + 1, width)] == best[i][c]:
            i, c = i - 1, min(c + 1, width)
        else:
            c -= 1
    return matched, first, last


def band_of(notice: np.ndarray) -> int:
    return max(BAND, len(notice) // 20)


def likely_begins(begins: list[int], band: int, least: float) -> list[int]:
    """Of the places where a long notice may begin, the most frequent of each neighbourhood that ``least`` runs point to."""
    places, count = np.unique(begins, return_counts=True)
    total = np.concatenate([[0], np.cumsum(count)])
    near = total[np.searchsorted(places, places + band, side="right")] - total[np.searchsorted(places, places - band)]
    places, count = places[near >= least], count[near >= least]
    groups = np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > band) + 1)
    return [int(places[g[np.argmax(count[g])]]) for g in groups if len(g)]


def first_match(notice: np.ndarray, text: np.ndarray, begin: int, low: int, need: int) -> tuple[int, int, int] | None:
    """Matched words, first and last position of the first match of ``notice`` that begins about ``begin``, at ``low`` or later."""
    band = band_of(notice)
    low, high, found = max(low, begin - band), min(len(text), begin + len(notice) + band), None
    while high - low >= need and np.count_nonzero(np.isin(notice, text[low:high])) >= need:
        matched, first, last = align(notice, text[low:high], begin - low, band)
        if matched < need:
            break
        found = matched, low + first, low + last
        high = low + first
    return found


def notices_in(text: np.ndarray, places: dict[int, list[int]], index: NoticeIndex) -> list[tuple[str, float, int, int]]:
    """Name, coverage, first and last word of the notices in ``text``; of overlapping ones, the best matched."""
    text, found = plain_versions(text), []
    for notice, begins in places.items():
        words, naming, low = index.words[notice], index.naming[notice], 0
        if len(text) < index.need[notice] or not np.isin(naming, text).all():
            continue
        if len(words) >= LONG:
            begins = likely_begins(begins, band_of(words), index.least_runs[notice])
        for begin in sorted(set(begins)):
            if begin + len(words) <= low:
                continue
            match = first_match(words, text, begin, low, index.need[notice])
            if match:
                matched, first, last = match
                passage = text[first:last + 1]
                added = np.setdiff1d(passage[np.isin(passage, QUALIFIERS)], words) if len(words) < LONG else ()
                if np.isin(naming, passage).all() and not len(added):
                    found.append((2 * matched - len(words), matched / len(words), first, last, index.names[notice]))
                    low = last + 1
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
        if all(last < a or first > b for _, _, a, b in kept):
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """The licence notices in ``docs`` (``doc_id``, ``text``), of which at least a share ``least`` of the words is there.

    Returns a row per notice found: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end`` (character positions, the
    end exclusive) and the ``matched`` passage.  Documents without notice, null and empty ones have no row;
    repeated rows each have theirs.
    A notice shorter than ``LONG`` words needs all words that name its licence and version.
    """
    index = NoticeIndex(notices, least)
    if sum(map(len, index.words)) > MOST_WORDS:
        raise ValueError(f"notices of more than {MOST_WORDS} words in all; split them into several scans")
    index = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, texts in in_chunks(batch["text"]):
                words = words_of(texts, ALPHANUMERIC)
                for t, places in sorted(index.value.places(words).items()):
                    raw, base = texts[t].as_py().encode(), int(words.bounds[t])
                    for name, coverage, a, b in notices_in(words.hashes[words.first[t]:words.first[t + 1]], places, index.value):
                        start, end = words.starts[words.first[t] + a] - base, words.ends[words.first[t] + b] - base
                        before, inside = len(raw[:start].decode()), raw[start:end].decode()
                        rows.append((batch["doc_id"][at + t].as_py(), name, coverage, before, before + len(inside), inside))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "license", "coverage", "start", "end", "matched"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, RESULT)

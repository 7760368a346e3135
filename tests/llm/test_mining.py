"""Sketched near copies, hard negatives and collocations against plain-Python versions, on small tables with odd rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starhouse.llm import bottom_k, collocations, hard_negatives, near_copies
from tests.llm.test_operators import DOCS, edited, prose


def word_sets(docs, width):
    for doc_id, text in docs:
        words = (text or "").lower().split()
        yield doc_id, frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_by_comparison(docs, width, share):
    """(doc_id, set size, smallest doc_id reachable), comparing every pair."""
    sets = list(word_sets(docs, width))
    label = [i for i, _ in sets]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a][1] and sets[b][1]
             and 100 * len(sets[a][1] & sets[b][1]) >= share * len(sets[a][1] | sets[b][1])]
    before = None
    while before != label:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(s), least) for (i, s), least in zip(sets, label))


def test_sketched_groups(spark):
    docs = [(i, prose(i, 60)) for i in range(20)]
    docs += [(100 + i, edited(prose(3, 200), 60 + i)) for i in range(30)]  # a group beyond the short lists
    shared = prose(77, 90)
    docs += [(200 + i, shared + " " + prose(300 + i, 25 + i)) for i in range(30)]  # mostly the same passage
    docs += [(400, prose(5, 60)), (401, prose(5, 60)), (402, None), (403, ""), (404, " \t"), (405, "one two"), (406, "One two"), (407, "one"), (408, prose(9, 30000))]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS + ", component string").repartition(3)
    found = bottom_k.group_by_sketches(table).collect()
    assert sorted(map(tuple, found)) == groups_by_comparison(docs, 4, 80)
    assert bottom_k.group_by_sketches(table.where("doc_id < 0")).count() == 0


def test_a_passage_in_many_documents_does_not_have_all_of_them_compared(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [f"{passage} " + " ".join(f"own{d}x{i}" for i in range(20)) for d in range(60)]
    texts += [f"{texts[7]} end", f"{texts[9]} end"]
    compared = []
    in_blocks = bottom_k.family_links
    monkeypatch.setattr(bottom_k, "family_links", lambda members, *a: (compared.append(members.count()), in_blocks(members, *a))[1])
    found = bottom_k.group_by_sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d for d in range(60)} | {60: 7, 61: 9}
    assert compared == [0]


def test_shingle_counts_of_many_tasks_add_up_in_steps(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "AT_ONCE", 32)
    one = zlib.compress(np.full(near_copies.SLICE, 3, np.uint32).tobytes(), 1)
    parts = spark.range(2000).selectExpr("CAST(id AS INT) AS task", "0 AS slice").crossJoin(spark.createDataFrame([(bytearray(one),)], "counts binary"))
    rows = near_copies.add_up(parts).collect()
    assert len(rows) == 1 and set(np.frombuffer(zlib.decompress(rows[0]["counts"]), np.uint32)) == {6000}


def test_counts_beyond_a_byte_are_exact():
    counts = near_copies.ShingleCounts()
    for _ in range(3):
        counts.add(np.array([5] * 200 + [near_copies.SLICE + 1] * 2, np.uint64))
    first, second = (np.frombuffer(zlib.decompress(part), np.uint32) for part, _ in zip(counts.slices(), range(2)))
    assert (first[5], first.sum(), second[1], second.sum()) == (600, 600, 6, 6)


@pytest.mark.parametrize("size", [40, 1 << 26])
def test_hard_negatives(spark, size):
    pick = random.Random(4)
    rows = [(i, pick.randrange(3), [pick.randint(-size, size) for _ in range(6)]) for i in range(150)]
    rows += [(150 + i, pick.randrange(3), rows[20][2]) for i in range(8)]  # ties
    rows += [(160, 1, [0] * 6), (161, 1, [size]), rows[7], rows[7]]
    odd = [(None, 1, [1] * 6), (170, None, [1] * 6), (171, 1, None)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "id long, label int, vector array<long>, rank int").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, lambda i: i % 10 == 0, positives=3, negatives=4).collect()
    product = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    want = []
    for anchor in [r for r in rows if r[0] % 10 == 0]:
        ranked = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-product(anchor, r), r[0]))
        for positive in [r for r in ranked if r[1] == anchor[1]][:3]:
            high = product(anchor, positive)
            hard = [r for r in ranked if r[1] != anchor[1] and 80 * high <= 100 * product(anchor, r) <= 100 * high][:4]
            want += [(anchor[0], positive[0], n, r[0], high, product(anchor, r)) for n, r in enumerate(hard, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.where("id < 0"), lambda i: i % 10 == 0).count() == 0


def test_vectors_with_unusable_components(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("-inf")]), (4, [None, 1.0]), (5, None), (6, [1e30, 1.0]), (7, [])]
    found = spark.createDataFrame(rows, "id int, v array<double>").select("id", hard_negatives.integer_vector("v", 256).alias("v")).collect()
    assert {r.id: r.v for r in found} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: [hard_negatives.LARGEST, 256], 7: []}


def collocations_by_counting(docs, least, most):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]}
    best = defaultdict(list)
    for p, a in often.items():
        if p not in inside:
            cuts = [(f[p[:k]], f[(p[0], *p[k:])]) for k in range(2, len(p))]
            l, r = min(cuts, key=lambda c: 2000000 * a // sum(c))
            best[p[0]].append((-(2000000 * a // (l + r)), -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, rows in best.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1))


def test_collocations(spark):
    pick = random.Random(8)
    words = ["a", "Bé", "c", "dd", "e'", "f"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(n))
    docs = [(pick.choice(["x", "x", "y", None]), text(pick.randrange(60))) for _ in range(60)]
    docs += [("y", None), ("y", ""), (None, "?!"), ("und", "c a c a c a"), docs[0], docs[0], ("z", "rare words"), ("w", "one long text " * 30000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase int").repartition(3)
    for least, most in ((3, 2000), (12, 5)):
        assert sorted(map(tuple, collocations.mine_collocations(table, least, most).collect())) == collocations_by_counting(docs, least, most)
    assert collocations.mine_collocations(table.where("lang = 'none'")).count() == 0

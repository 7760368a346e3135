"""The text operators on small tables with odd rows: nulls, empty texts, repeated rows, clashing column names, no rows."""

import os
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starhouse.llm import decontaminate, language, licenses, near_copies, pieces, private_data, quality, simhash, url_filter, warc
from starhouse.llm.components import connected_components

DOCS = "doc_id long, text string"
VOCABULARY = [a + b for a in "bcdfgklm" for b in ("ane", "ito", "ur", "el", "osa")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(VOCABULARY) for _ in range(n))


def edited(text, every):
    words = text.split()
    return " ".join(w + "x" if i % every == 0 else w for i, w in enumerate(words))


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (None, 1), (12, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(5, 3), (4, 3), (3, 3), (9, 8), (8, 8), (12, 8), (7, 7)}
    assert connected_components(edges.where("a > 99")).count() == 0


def test_next_row_and_fingerprints(spark):
    rows = spark.createDataFrame([(i * i, f"t{i}") for i in range(30)], DOCS).repartition(3)
    led = {r.doc_id: r.following for r in simhash.with_next(rows, "doc_id", ["text"], {"text": "following"}).collect()}
    assert led == {i * i: f"t{(i + 1) % 30}" for i in range(30)}
    assert simhash.with_next(rows.where("doc_id < 0"), "doc_id", [], {"text": "following"}).count() == 0
    # Ids so close that they are equal as floating-point numbers, and a missing one, which comes first.
    close = spark.createDataFrame([(2 ** 60 + i, "z" * (9 - i)) for i in range(6)] + [(None, "none")], DOCS).repartition(3)
    led = {r.text: r.following for r in simhash.with_next(close, "doc_id", ["text"], {"text": "following"}).collect()}
    texts = ["none", *("z" * (9 - i) for i in range(6))]
    assert led == dict(zip(texts, texts[1:] + texts[:1]))
    base = prose(1, 300)
    texts = spark.createDataFrame([(0, base), (1, base), (2, edited(base, 60)), (3, prose(2, 300)), (4, None), (5, "")], DOCS)
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(texts, "text", ["doc_id"]).collect()}
    away = lambda a, b: ((found[a] ^ found[b]) & (2 ** 64 - 1)).bit_count()
    assert away(0, 1) == 0 and found[4] == found[5] == 0 and away(0, 2) < 20 < away(0, 3)


def test_radius_search_finds_all(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(62), k)) for p in prints[:40] for k in (1, 3, 4)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {(r.fingerprint, r.near) for r in simhash.within_radius(table, table, radius=3).collect()}
    assert found == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_archives_round_trip_with_marks_in_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # a record made up to mislead the reader
    rows = [(i, f"http://h/{i}", "é" * i * 9 + inner * (i % 3) + "WARC/1.0\r\n" * (i % 2)) for i in range(24)]
    rows += [(90, "u", None), (91, None, "same" * 40), (92, "u", "same" * 40)]
    path = tempfile.mkdtemp(prefix="run-warc-", dir="/tmp") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    read = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", read)
    assert len(found) == len(rows)
    assert all(found[str(i)].payload == (t or "") for i, _, t in rows if i != 92)
    assert (found["92"].type, found["92"].refers_to, found["92"].payload_bytes) == ("revisit", "91", 160)


def test_benchmark_passages_against_plain_python(spark):
    items = [("a", prose(5, 30)), ("b", "Three short words"), ("c", None), ("a", prose(5, 30)), (None, "???")]
    docs = [(0, prose(9, 40) + ". " + items[0][1].upper() + "! " + prose(8, 40)), (1, "x three-short words y"), (2, None), (3, ""), (4, prose(7, 50)),
            (1, "x three-short words y")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], DOCS + ", spans int")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = []
    for i, text in docs:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for k in range(max(0, len(w) - 9) or bool(w)):
                window = w[k:k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        ids.add(item)
        want.append((i, len(own), len(hit), sorted(ids)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 500):
        found = decontaminate.find_passages(table, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.row.doc_id, r.n_words, sum(s.end - s.first for s in r.spans), r["items"]) for r in found) == sorted(want)
    left = {r.row.doc_id: r.text for r in decontaminate.remove_passages(table, benchmark).collect()}
    assert items[0][1].split()[3].upper() not in left[0] and left[4] == docs[4][1] and 1 not in left and left[2] is None


def test_surrogates_keep_kind_distinctness_and_clean_text(spark):
    # Invented people, addresses and numbers.
    text = "Mrs. Anna Schmidt (anna.s@mail.example.com, +1 (212) 555-0100) paid with 4111 1111 1111 1111 from 10.1.2.3."
    docs = spark.createDataFrame([(0, text), (1, "Anna Schmidt again: anna.s@mail.example.com"), (2, "Nothing here. Version 1.2"), (3, None), (4, "")], DOCS)
    new = {r.row.doc_id: r.text for r in private_data.replace_private_data(docs, "k").collect()}
    assert not any(x in new[0] for x in ("Anna", "Schmidt", "anna.s", "555-0100", "4111", "10.1.2.3"))
    name, mail = re.match(r"Mrs\. (\w+ \w+) \((\S+),", new[0]).groups()
    assert new[1] == f"{name} again: {mail}" and name.split()[0] in private_data.FIRST_NAMES["latin", "f"]
    assert [new[2], new[3], new[4]] == ["Nothing here. Version 1.2", None, ""]
    names = private_data.Surrogates("k")
    assert len({names.of("phone", f"+1 (212) 555-{i:04}") for i in range(3000)}) == 3000


def test_surnames_have_one_surrogate_each(spark):
    # Invented people.
    docs = spark.createDataFrame([(0, "Mr Smith"), (1, "Ms Smith"), (2, "John Smith"), (3, "Mrs. Smyth")], DOCS)
    new = {r.row.doc_id: r.text.split()[-1] for r in private_data.replace_private_data(docs, "k").collect()}
    assert new[0] == new[1] == new[2] != new[3] and "Smith" not in new.values()
    names, spellings = private_data.Surrogates("k"), [a + b + c for a in "BCDFG" for b in "aeiouy" for c in ("", *"bcdfghjklmnpqrstvwxz")]
    changed = [names.surname(s) for s in spellings]
    assert len(set(changed)) == len(spellings) and not any(a == b for a, b in zip(spellings, changed))


def test_people_by_first_name_initials_and_later_mentions(spark):
    # Invented mentions.
    texts = ["Kevin Brown met John F. Kennedy. KENNEDY left.", "Mrs. Anna Schmidt called. Schmidt paid, Anna's bill.", "Pierre Le Goff saw Sean O'Brien",
             "Peter And The Wolf. And so on", "Zorblax Miller"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    new = {r.row.doc_id: r.text for r in private_data.replace_private_data(docs, "k").collect()}
    assert not re.search("Kevin|Brown|John|Kennedy|KENNEDY|Anna|Schmidt|Pierre|Goff|Sean|Brien", " ".join(new.values()))
    first, last, again, once_more = re.fullmatch(r"Mrs\. (\w+) (\w+) called\. (\w+) paid, (\w+)'s bill\.", new[1]).groups()
    assert (first, last) == (once_more, again)
    assert re.fullmatch(r"\w+ \w+ met \w+ [A-Z]\. (\w+)\. (\w+) left\.", new[0])[1].upper() in new[0]
    assert [new[3], new[4]] == texts[3:]
    found = private_data.replace_private_data(docs, "k", first_names={"own": ["Zorblax", "Quibli"]}).where("row.doc_id = 4").first().text
    assert found.startswith("Quibli ") and "Miller" not in found


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://a.Bad.net/x", None), (2, "http://good.org/1", link.format("http://a.bad.net/x")), (3, "https://www.good.org/1/?ref=x", ""),
        (4, "http://ok.bad.net/en/1", link.format("http://a.bad.net/x")), (5, None, None), (6, "no address", ""), (1, "http://a.Bad.net/x", None)],
        "page_id long, url string, html string")
    rules = url_filter.rules_table(pages, [("net", "/", "block"), ("bad.net", "/en/", "allow")])
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect())
    assert found == [(1, "a.bad.net", "/x", "net/", "block")] * 2 + [
        (2, "good.org", "/1", None, "block"), (3, "www.good.org", "/1/", None, "block"), (4, "ok.bad.net", "/en/1", "bad.net/en/", "allow"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow")]


def test_quality_grades_on_held_out_documents(spark):
    marks = {0: "vile", 1: "###", 2: ""}  # made-up signs of abusive, poor and good texts
    rows = [(i, " ".join(random.Random(i).choices(VOCABULARY, k=20)) + f" {marks[i % 3]} " * 3, i % 3) for i in range(300)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, DOCS + ", grade int")
    graded = quality.grade(docs, docs.where("doc_id < 200"), 2).collect()
    held = [r for r in graded if 200 <= r.row.doc_id < 300]
    assert len(graded) == 302 and np.mean([round(r.expected_grade) == r.row.grade for r in held]) > 0.9
    assert all(r.tails[0] >= r.tails[1] for r in graded)
    assert {round(r.expected_grade, 6) for r in quality.grade(docs, docs.limit(0), 2).collect()} == {2.0}


def test_near_copies_against_brute_force(spark):
    texts = [None, "", "one two", "one two", " One\ttwo ", "one two three"]
    for seed, n in enumerate((6, 12, 40, 90, 500)):
        base = prose(seed, n)
        texts += [base, base.upper(), *(edited(base, every) for every in (9, 25, 35, 45, 60, 200)), base + " " + prose(99, n // 5)]
    template = prose(77, 80)
    texts += [template.replace(" ", f" {VOCABULARY[i % 40]}{i} ", 1 + i % 4) for i in range(60)]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
        if not changed:
            break
    found = near_copies.group_near_copies(spark.createDataFrame(docs, DOCS).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(seed, 60) for seed in (31, 32, 33, 34))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, edited(c, 60)), (None, d), (None, d), (None, prose(35, 60)), (5, b), (6, ""), (6, ""), (7, ""), (8, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept if r.doc_id != 3) == sorted(
        [(1, a), (2, b), (0, d), (0, prose(35, 60)), (6, ""), (7, ""), (8, "")])
    assert sum(r.doc_id == 3 for r in kept) == 1


def test_language_on_held_out_texts(spark):
    speech = {"xx": "shka voru netta bilor", "yy": "água çedo miñon tão", "zz": "quee laar mooi zeen"}  # invented languages
    make = lambda lang, seed: " ".join(random.Random(seed).choices(speech[lang].split(), k=30))
    rows = [(i, make(lang, i), lang) for i in range(60) for lang in speech]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, make(lang, 1000 + i), lang) for i in range(9) for lang in speech] + [(50, None, "und"), (51, "12 !", "und"), (52, "", "und")], labelled.schema)
    found = language.identify(asked, labelled).collect()
    assert len(found) == 30 and np.mean([r.language == r.row.lang for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert {r.language for r in language.identify(asked, labelled.limit(0)).collect()} == {"und"}


def test_pieces_equal_the_model_s_own_and_decode_back(spark):
    texts = [None, "", " ", "  two  spaces\n\ttab ", prose(1, 200), "Zażółć 日本語のテキスト 😀 \x00", "x" * 300, "def f(a):\r\n    return a[0]", "<s> <0x41>"]
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.decode(pieces.encode(spark.createDataFrame(list(enumerate(texts)), DOCS))).collect()
    assert {r.row.doc_id: r.pieces for r in found} == {i: None if t is None else own.encode(t) for i, t in enumerate(texts)}
    assert {r.row.doc_id: r.decoded for r in found} == dict(enumerate(texts))


def test_license_notices_also_when_changed(spark):
    notice = licenses.NOTICES[1][1]
    changed = notice.replace("may not", "can never").replace("a copy of ", "")
    docs = spark.createDataFrame([(0, f"é {prose(1, 20)}\n{changed} here {prose(2, 9)}"), (1, "released UNDER the MIT license"), (2, prose(3, 50)), (3, None), (4, ""),
                                  (5, "the License under which it was sold")], DOCS)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {i: r.license for i, r in found.items()} == {0: "Apache-2.0", 1: "MIT"}
    assert 0.8 <= found[0].coverage < 1 and found[1].coverage == 1
    text = docs.where("doc_id = 0").first().text
    assert text[found[0].start:found[0].end] == found[0].matched and found[0].matched.startswith("Licensed under")


def test_repeated_license_notices_have_a_row_each(spark):
    docs = spark.createDataFrame([(0, "a.js Released under the MIT License. b.js Released under the MIT License.\nReleased under the MIT License.")], DOCS)
    found = licenses.scan_licenses(docs).collect()
    assert [(r.license, r.matched, r.start) for r in found] == [("MIT", "Released under the MIT License", at) for at in (5, 42, 74)]


def test_short_license_notice_with_a_changed_word(spark):
    docs = spark.createDataFrame([(0, "Released under an MIT License."), (1, "released under the driving license")], DOCS)
    assert [(r.doc_id, r.license, r.coverage) for r in licenses.scan_licenses(docs).collect()] == [(0, "MIT", 0.8)]


def test_license_texts_and_neighbours_are_told_apart(spark):
    texts = dict(licenses.NOTICES[::-1]) | {n: t for n, t in licenses.NOTICES if len(t) > 600}
    whole = ["MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "CC0-1.0"]
    short = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2.", "CC-BY-4.0": "Licensed under CC BY 4.0.",
             "CC-BY-NC-SA-3.0": "Licensed under CC BY-NC-SA 3.0", "LGPL-3.0": "This is licensed under the GNU Lesser General Public License, version 3",
             "EPL-2.0": "Licensed under the Eclipse Public License v2.0"}
    cases = [(n, f"Notes. {texts[n]} End.") for n in whole] + list(short.items()) + [(None, texts["MIT"][:200])]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], DOCS)
    found = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect())
    assert found == [(i, n) for i, (n, _) in enumerate(cases) if n]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([], "item_id string, text string")
    for found in (near_copies.group_near_copies(docs), decontaminate.find_passages(docs, items), pieces.encode(docs),
                  private_data.replace_private_data(docs, "k")):
        assert found.count() == len(texts)
    assert licenses.scan_licenses(docs).count() == 0
    assert near_copies.shingle_sets(pa.array(texts, pa.string()), 5).sizes.sum() == 0

"""Text operators against plain versions of the same question, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from augury.llm import byte_bpe, char_tagger, decontamination, language_id, licenses, personal_data, toxicity
from augury.llm.batches import slices

DOCS = "doc_id long, text string, ids int, kept string"


def made(spark, texts):
    """Documents with further columns that have the names of results."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)


def test_encoding_equals_the_plain_encoder_and_decodes_back():
    codec = byte_bpe.codec(byte_bpe.read_ranks())
    r = random.Random(1)
    parts = ["a", " ", "  ", "\n", "'", "'re", "é", "12", "!!", "\t", "中文", "the", "\x1c", "\x85", "<|endoftext|>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(900, 5000))) for _ in range(60)]
    for text in [*texts, "", "a" * 9000, "中" * 5000, " " * 5000 + "x"]:
        ids = codec.encode(text)
        assert ids == codec.plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoding_job_on_odd_rows(spark):
    rows = byte_bpe.encode_texts(made(spark, [None, "", "some words", "some words"]), decode=True).orderBy("doc_id").collect()
    assert [len(r.ids) for r in rows] == [0, 0, 2, 2]
    assert [bytes(r.decoded) for r in rows] == [b"", b"", b"some words", b"some words"]
    again = byte_bpe.decode_ids(spark.createDataFrame([(1, rows[2].ids), (2, None)], "doc_id long, ids array<int>"))
    assert {r.doc_id: bytes(r.decoded) for r in again.collect()} == {1: b"some words", 2: b""}
    assert byte_bpe.encode_texts(made(spark, ["x"]).limit(0)).count() == 0


def test_edit_distance_search_against_a_table():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row), row.index(min(row))

    r = random.Random(2)
    for _ in range(500):
        item = "".join(r.choice("abc") for _ in range(r.randint(1, 9)))
        text = "".join(r.choice("abc") for _ in range(r.randint(0, 14)))
        assert decontamination.best_match(item, text, 99) == plain(item, text)


def test_items_are_found_with_edits_and_clean_documents_stay(spark):
    item = "the quick brown fox jumps over the lazy dog and then walks home along the river bank"
    edited = item.replace("fox", "fix").replace("river", "rivr").upper()
    docs = made(spark, [None, "", "start " + item + " end", "x " * 500 + edited, "nothing of the kind", item[:40]])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.end, r.distance) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(2, 7): (6, 6 + len(item), 0), (3, 7): (1000, 1000 + len(edited), 2)}
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_patterns_equal_plain_regular_expressions():
    def plain(text):
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for kind, pattern, holds in (
            (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", personal_data._is_ip),
            (2, r"[0-9]([\x20-]?[0-9])+", personal_data._is_card),
            (3, r"\+[0-9][\x20().0-9-]+[0-9]", personal_data._is_phone),
        ):
            out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if holds(m[0])]
        return sorted(out)

    r = random.Random(3)
    for _ in range(5000):
        signs = r.choice(["a@.-1", "1234567890 -+().", "12.", "a@b.c d\n+1"])
        text = "".join(r.choice(signs) for _ in range(r.randint(0, 40)))
        assert personal_data.pattern_spans(text) == plain(text)
    assert personal_data._is_card("4111 1111 1111 1111") and not personal_data._is_card("4111 1111 1111 1112")


def test_tagger_gradient():
    tagger = char_tagger.Tagger.new(3)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    r = np.random.default_rng(1)
    x, y = r.integers(0, 60, (3, 5)), r.integers(0, 3, (3, 5))

    def loss():
        scores, _ = tagger.scores(x)
        total, step = 0.0, tagger.p["step"]
        for row in range(3):
            every = [scores[0, row, k] for k in range(3)]
            gold = scores[0, row, y[row, 0]]
            for t in range(1, 5):
                every = [scores[t, row, k] + np.log(sum(np.exp(every[j] + step[j, k]) for j in range(3))) for k in range(3)]
                gold += scores[t, row, y[row, t]] + step[y[row, t - 1], y[row, t]]
            total += np.log(sum(map(np.exp, every))) - gold
        return total / 3

    for name, g in tagger.gradient(x, y).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        tagger.p[name][at] += 1e-3
        above = loss()
        tagger.p[name][at] -= 2e-3
        assert g[at] == pytest.approx((above - loss()) / 2e-3, rel=1e-2, abs=1e-4)
        tagger.p[name][at] += 1e-3


def test_tagger_adds_other_forms_and_masks_them(spark):
    # Invented numbers and addresses.
    r = random.Random(4)
    words = "the report was sent on monday and nobody has read it since then because of rain".split()
    texts = []
    for i in range(1500):
        a, b = r.randint(200, 999), r.randint(1000, 9999)
        value = f"+1 ({a}) 555-{b}" if i % 2 else f"{r.choice(words)}.{a}@mail{i % 7}.example.com"
        texts.append(" ".join([*r.choices(words, k=15), value, *r.choices(words, k=15)]))
    docs = made(spark, texts)
    tagger = personal_data.train(docs)
    asked = ["the report was sent on monday (578) 555-6437 and nobody has read it since", "nothing was sent on monday", None, "mail rain.12@mail1.example.com now"]
    rows = personal_data.find_spans(made(spark, asked), tagger).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["phone"], [], [], ["email"]]
    assert [len(r.base) for r in rows] == [0, 0, 0, 1]
    hidden = [r.text for r in personal_data.mask(made(spark, asked), tagger).orderBy("doc_id").collect()]
    assert hidden == ["the report was sent on monday <phone> and nobody has read it since", asked[1], None, "mail <email> now"]
    assert personal_data.train(made(spark, ["no such thing 1"])) is None


def test_toxicity_chain_on_held_out_texts(spark):
    r = random.Random(5)
    plain, bad = [f"word{i}" for i in range(200)], ["scum", "idiot", "moronic", "moronish"]
    rows = [(i, " ".join(r.choices(plain, k=60) + r.choices(bad, k=2) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, 1 - y) for i, _, y in rows[:600]] + [(5000, None, None)], "doc_id long, toxic int, quality int")
    chain = toxicity.train(docs, labels, {"low": F.expr("quality = 0"), "toxic": F.expr("toxic = 1")})
    assert len(chain[1].earlier) == 1
    scores = {r.doc_id: r.p_toxic for r in toxicity.classify(docs, chain).collect()}
    assert np.mean([(scores[i] > 0.4) == bool(y) for i, _, y in rows[600:]]) > 0.97
    odd = toxicity.classify(made(spark, [None, "", "12 34"]), chain).orderBy("doc_id").collect()
    assert [r.p_toxic for r in odd[:2]] == [0, 0]
    kept = {r.doc_id for r in toxicity.remove_toxic(docs, chain, "toxic", 0.4).collect()}
    assert kept == {i for i, p in scores.items() if p <= 0.4}


def test_languages_on_held_out_texts(spark):
    r = random.Random(6)
    kinds = {"xx": ["tha", "ing", "ed"], "yy": ["que", "ón", "os"], "zz": ["sch", "ung", "ä"]}
    rows = [(lang, " ".join("".join(r.choices(parts, k=3)) for _ in range(80))) for _ in range(120) for lang, parts in kinds.items()]
    learned = spark.createDataFrame(rows[:240] + [(None, "tha"), ("xx", None)], "lang string, text string")
    model = language_id.train(learned)
    found = language_id.identify(made(spark, [t for _, t in rows[240:]] + [None, "12 !?", ""]), model).orderBy("doc_id").collect()
    assert [f.lang_pred for f in found] == [lang for lang, _ in rows[240:]] + ["und"] * 3
    assert all(0 <= f.score <= 1 for f in found)


def test_rare_languages_are_learned_as_well_as_common_ones(spark, monkeypatch):
    # "dd" has many rows, but few different texts.
    rows = [(lang, f"{lang} {i % kinds}") for lang, n, kinds in [("aa", 5000, 5000), ("bb", 5000, 5000), ("cc", 60, 60), ("dd", 5000, 70), ("ee", 10, 10)] for i in range(n)]
    monkeypatch.setattr(language_id, "fit", lambda texts, languages, landmarks: (texts, languages))
    texts, languages = language_id.train(spark.createDataFrame(rows, "lang string, text string"), max_windows=210, landmarks=40)
    assert len(set(texts)) == 210
    assert Counter(languages) == {"aa": 50, "bb": 50, "cc": 50, "dd": 50, "ee": 10}
    assert Counter(languages[:40]) == dict.fromkeys(["aa", "bb", "cc", "dd", "ee"], 8)


def test_licenses_by_canonical_text(spark):
    mit = licenses.KNOWN[0][1]
    copied = "Copyright (c) 2001 Some One\n\n" + mit.upper().replace(",", " ;").replace("sublicense", "sub-licence")
    texts = [None, "", copied, "Some prose.\nReleased under the MIT Licence!\nMore prose.", mit + " And more.", "All rights reserved."]
    rows = licenses.find_licenses(made(spark, texts)).orderBy("doc_id").collect()
    assert [r.license for r in rows] == [None, None, "MIT", None, None, None]
    assert rows[3].notices == ["MIT"] and rows[1].notices == []


def test_usual_license_files_at_several_widths(spark):
    texts = dict(licenses.KNOWN[:5])
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor").replace("3. ", "* ")
    files = [("MIT", "MIT License", texts["MIT"]), ("MIT", "The MIT License (MIT)", texts["MIT"]), ("ISC", "ISC License", texts["ISC"])]
    files += [("BSD-2-Clause", "BSD 2-Clause License", texts["BSD-2-Clause"]), ("BSD-3-Clause", "", bsd)]
    files += [(name, "", text) for name, text in licenses.long_licenses() if name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")]
    rows = []
    for name, title, text in files:
        head = f"{title}\n\nCopyright (c) 2001-2009, Some One <one@example.com>\nAll rights reserved.\n\n"  # an invented holder
        rows.append((name, head + text))
        if len(text) < 5000:
            rows += [(name, head + textwrap.fill(text, width)) for width in range(50, 100, 3)]
    found = licenses.find_licenses(made(spark, [t for _, t in rows])).orderBy("doc_id").collect()
    assert [r.license for r in found] == [name for name, _ in rows]


def test_slices_hold_every_text_once():
    texts = ["a" * n for n in (3, 9, 1, 0, 4, 20)]
    parts = list(slices(list(range(6)), texts, 10))
    assert [i for ids, _ in parts for i in ids] == list(range(6))
    assert all(sum(map(len, t)) <= 10 or len(t) == 1 for _, t in parts)


def test_short_items_are_found_as_whole_words_only(spark):
    items = spark.createDataFrame([(1, "yes"), (2, " "), (3, None), (4, "?!"), (5, "to be")], "item_id long, text string")
    docs = made(spark, ["yesterday eyes", "eyes: Yes!", "a b ?!", None, "into bed, to\tbe"])
    found = sorted((f.doc_id, f.item_id, f.start, f.end) for f in decontamination.find_items(docs, items).collect())
    assert found == [(1, 1, 6, 9), (4, 5, 10, 15)]
    assert decontamination.remove_contaminated(docs, items).count() == 5


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = made(spark, ["some words", "other words", None])
    labels = spark.createDataFrame([(0, 0, 1)], "doc_id long, toxic int, quality int")
    for known in (labels, labels.limit(0)):
        chain = toxicity.train(docs, known, {"low": "quality = 0", "toxic": "toxic = 1"})
        assert all(r.p_toxic < 1e-9 for r in toxicity.classify(docs, chain).collect())

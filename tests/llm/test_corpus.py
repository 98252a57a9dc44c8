"""Operators that look at many rows at once, against brute force on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from augury.llm import near_duplicates, neighbours, repeats, sharding
from augury.llm.components import connected_components
from augury.llm.suffix_array import common_prefixes_reach, suffix_array


def test_suffix_array_and_common_prefixes():
    r = random.Random(1)
    for _ in range(600):
        letters = r.choice([1, 2, 3, 20])
        s = bytes(65 + r.randrange(letters) for _ in range(r.randint(1, 60)))
        order = suffix_array(np.frombuffer(s, np.uint8), 1000)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        if len(s) > 8:
            times = Counter(s[i : i + 8] for i in range(len(s) - 7))
            again = common_prefixes_reach(np.frombuffer(s, np.uint8), order, 8)
            assert again.tolist() == [i + 8 <= len(s) and times[s[i : i + 8]] > 1 for i in range(len(s))]


def test_repeated_passages_against_counting(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)  # so that frequent anchors are split
    r, length = random.Random(2), 40

    def prose(n):
        return "".join(r.choice("abcdefgh é\n") for _ in range(n))

    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "short", "ab" * 70, prose(300)]
    texts += [prose(r.randint(0, 200)) + r.choice(shared)[r.randint(0, 9) :] + prose(r.randint(0, 90)) for _ in range(80)]
    texts += [texts[4]] * 3
    rows = list(enumerate(texts)) + [(None, texts[10])]
    data = [(t or "").encode() for _, t in rows]
    times = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))

    def kept(b):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            gone[i : i + length] |= times[b[i : i + length]] > 1
        return np.frombuffer(b, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(int), prepend=0) == 1).sum())

    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
    got = sorted((o.doc_id is None, o.doc_id or 0, bytes(o.kept), len(o.removed)) for o in out)
    assert got == sorted((i is None, i or 0, *kept(b)) for (i, _), b in zip(rows, data))


def test_similarity_classes_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)  # so that groups need several blocks
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 3)  # and blocks several tiles
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "One  two", *(" ".join(r.choices(words, k=60)) for _ in range(30))]
    base = r.choices(words, k=120)
    for _ in range(40):  # near copies of one text
        changed = list(base)
        for _ in range(r.randint(0, 3)):
            changed[r.randrange(120)] = r.choice(words)
        texts.append(" ".join(changed))
    sets = [set(near_duplicates.shingles(t or "").tolist()) for t in texts]
    near = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(sets))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {o.doc_id: (o.class_id, o.links) for o in near_duplicates.similarity_classes(docs, recall=0.99999).collect()}
    assert got == {i: (root[i], len(near[i])) for i in range(len(sets))}
    stay = {o.doc_id for o in near_duplicates.keep_one_per_class(docs).collect()}
    assert stay == {i for i in range(len(sets)) if root[i] == i}


def test_one_of_each_class_stays_with_missing_and_repeated_ids(spark):
    r = random.Random(8)
    a, b, c, d, e = (" ".join(r.choices([f"w{i}" for i in range(400)], k=120)) for _ in range(5))
    near_a = a + " end"
    rows = [(None, a), (5, a), (4, a), (None, near_a), (9, near_a)]  # one class, two sets
    rows += [(7, b), (7, b), (7, b)]  # a repeated document
    rows += [(None, c), (None, c)]  # no ids at all
    rows += [(7, d), (2, d), (None, e), (None, None), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((o.doc_id, o.class_id, o.links) for o in near_duplicates.similarity_classes(docs).collect())
    assert got == Counter(
        [(None, 4, 4), (5, 4, 4), (4, 4, 4), (None, 4, 4), (9, 4, 4)] + [(7, 7, 2)] * 3 + [(None, None, 1)] * 2 + [(7, 2, 1), (2, 2, 1)] + [(None, None, 0)] * 4
    )
    stay = near_duplicates.keep_one_per_class(docs)
    assert stay.columns == docs.columns
    assert Counter(map(tuple, stay.collect())) == Counter([(4, a), (7, b), (None, c), (2, d), (None, e), (None, None), (None, None), (None, "")])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 130)] + [(7, 7)]
    got = {o.node: o.root for o in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 5 for i in [5, *range(100, 130)]}


def test_nearest_neighbours_against_all_distances(spark):
    r = np.random.default_rng(4)
    vectors = np.round(r.normal(size=(900, 8)) + r.integers(0, 4, 900)[:, None] * 3, 2)
    vectors[300:500] = vectors[0]  # one frequent vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [1.0, None] + [1.0] * 6), (1003, [float("nan")] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for o in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5, recall=0.99).orderBy("query_id", "rank").collect():
        got.setdefault(o.query_id, []).append((o.vec_id, o.score))
    found = 0
    for q in range(0, 900, 20):
        off = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(900), off)) if i != q][:5]
        assert len(got[q]) == 5 and all(abs(off[i] - s) < 1e-12 for i, s in got[q])
        found += len({i for i, _ in got[q]} & set(want))
    assert len(got) == 45 and found >= 0.9 * 225
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark):
    rows = [(i, "é" * (i % 5)) for i in range(3000)] + [(None, None), (None, None), (7, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sharding.assign_shards(docs, (1.0, 1.0, 2.0, 0.0)).collect()
    assert len(out) == len(rows)
    slots: dict = {}
    for o in out:
        assert o.grown_shard in (o.shard, 4)
        slots.setdefault(o.shard, []).append(o.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 2} and abs(len(slots[2]) - 1500) < 150
    assert abs(sum(o.grown_shard == 4 for o in out) - 600) < 100
    assert len({o.shard for o in out if o.doc_id is None}) == 1

"""Ranked search, repeated word windows and centroid clusters, against plain loops over rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from augury.llm import centroids, lexical_search, repeated_windows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked_by_loop(docs, items, top):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * documents // max(1, total)
            score = 0
            for t in set(TERM.findall((text or "").translate(LOWER))) & c.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        ranked = enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in ranked]
    return Counter(out)


@pytest.mark.parametrize(("cells", "item_chars"), [(4_000_000, 200_000), (200, 300)])
def test_search_against_scoring_every_document(spark, monkeypatch, cells, item_chars):
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # so that tasks take several blocks
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", item_chars)  # so that items take several passes
    r = random.Random(4)
    words = [f"w{i}" for i in range(90)] + ["The", "ÉCOLE", "x-y", "a b", "naïve", "7"]
    docs = [(i, " ".join(r.choices(words, k=r.randint(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! --"), (303, docs[5][1]), (303, docs[5][1]), (None, docs[6][1]), (304, "w1 " * 30_000)]
    items = [(i, " ".join(r.choices(words, k=r.choice([1, 5, 30, 120])))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "unknown"), (23, "the THE the"), items[0], (None, "w3 w4")]
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    assert Counter(tuple(o) for o in lexical_search.search(*tables, top=7).collect()) == ranked_by_loop(docs, items, 7)


def test_search_without_rows_and_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5)], "doc_id long, text string, score long")
    items = spark.createDataFrame([(9, "two", 1)], "item_id long, text string, doc_id long")
    assert [(o.item_id, o.rank, o.doc_id) for o in lexical_search.search(docs, items).collect()] == [(9, 1, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_words", [400_000, 150])
def test_repeated_windows_against_comparing_all(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(repeated_windows, "BUCKET_WORDS", bucket_words)  # so that common minimisers are crowded
    r, length = random.Random(5), 12

    def prose(n):
        return [r.choice(["a", "b", "é", "word", "x y"]) + str(r.randrange(40)) for _ in range(n)]

    shared = [prose(30) for _ in range(3)]
    texts = [" \t".join(prose(r.randint(0, 20)) + r.choice(shared)[r.randint(0, 5) :] + prose(r.randint(0, 20))) for _ in range(90)]
    rows = list(enumerate(texts)) + [(90, None), (91, ""), (92, "same " * 40), (93, "same " * 20), (94, texts[3]), (2, texts[2]), (2, texts[3])]
    rows += [(None, texts[7]), (None, texts[7]), (95, "\n".join(prose(9000) + shared[0]))]
    r.shuffle(rows)
    windows, first = [WORD.findall(t or "") for _, t in rows], {}
    for (i, _), words in zip(rows, windows):
        for j in range(len(words) - length + 1):
            key = tuple(words[j : j + length])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    expected = Counter()
    for (i, _), words in zip(rows, windows):
        gone = set()
        for j in range(len(words) - length + 1):
            if first[tuple(words[j : j + length])] < (math.inf if i is None else i):
                gone.update(range(j, j + length))
        expected[i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    out = repeated_windows.remove_earlier_windows(docs, length).collect()
    assert Counter((o.doc_id, o.n_words, sum(s.end - s.start for s in o.removed), o.kept) for o in out) == expected
    assert repeated_windows.remove_earlier_windows(docs.limit(0), length).count() == 0


def clustered_by_loop(rows, k, rounds, components):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((v for v in kept if v[0] is not None), key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))
    centres = [v for _, v in named[:k]]
    for step in range(rounds + 1):
        out = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]
        for j in range(len(centres) if step < rounds else 0):
            if own := [v for (_, v), (_, at) in zip(kept, out) if at == j]:
                centres[j] = [sum(c) // len(own) for c in zip(*own)]
    return Counter((i, j, d) for (i, _), (d, j) in zip(kept, out)), centres


@pytest.mark.parametrize(("n", "k", "rounds"), [(200, 6, 3), (200, 6, 40), (3, 6, 2), (50, 1, 0)])
def test_clusters_against_computing_every_distance(spark, n, k, rounds):
    r = random.Random(6)
    rows = [(i, [r.choice([-2, 0, 3]) + r.random() for _ in range(5)]) for i in range(n)]
    rows += [(n, None), (n + 1, []), (n + 2, [1.0] * 4), (n + 3, [math.nan] * 5), (n + 4, [math.inf] + [0.0] * 4), (n + 5, [None] + [0.0] * 4)]
    rows += [rows[0], rows[0], (None, rows[1][1]), (n + 6, [0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got, centres = centroids.cluster_vectors(vectors, k, rounds, components=5)
    assert (Counter(tuple(o) for o in got.collect()), centres) == clustered_by_loop(rows, k, rounds, 5)


def test_clusters_without_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    got, centres = centroids.cluster_vectors(vectors)
    assert got.count() == 0 and centres == []

"""Checks of lexical search and hard-negative mining against brute force. All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starload.llm import hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, k):
    spoken = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    n, length = sum(bool(t) for _, t in spoken), sum(len(t) for _, t in spoken)
    holding = Counter(w for _, t in spoken for w in set(t))
    out = []
    for item, text in items:
        scores = []
        for doc, words in spoken:
            tf, score = Counter(words), 0
            for w in TERM.findall((text or "").translate(LOWER)):
                if tf[w]:
                    m = 25 + 75 * len(words) * n // length
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                    score += weight * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    # Small batches and blocks, so that bounds are set by earlier batches and items span blocks.
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)] + ["Élan", "漢字", "I'm", "UPPER", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[i % 3][1]) for i in range(40)]  # equal scores
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, text(30_000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(50, None), (51, "..."), (52, "never seen"), (53, docs[0][1])]
    got = lexical_search.search(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, TEXT2 string").withColumnRenamed("TEXT2", "Text"),
        spark.createDataFrame(items, "item_id long, text string"), k=6,
    )
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, 6)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "a"), (None, "b")], "item_id long, text string")
    got = {(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(docs, items).collect()}
    assert got == {(1, 1, 1), (1, 2, 1), (None, 1, 1), (None, 2, 1)}
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def plain_negatives(rows, every, positives, negatives):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    out = []
    for a, label, anchor in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, l) for i, l, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:negatives]
            out += [(a, p, i + 1, r[1], -s, -r[0]) for i, r in enumerate(near)]
    return sorted(out)


def vector_rows(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v], l) for i, v, l in rows], "vec_id long, embedding array<float>, label int")


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    # Several parts and blocks, so that windows are filled from more than one place.
    monkeypatch.setattr(hard_negatives, "PART", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 10))
    vectors = (centres[rng.integers(12, size=600)] + 0.6 * rng.normal(size=(600, 10))).astype(np.float32)
    vectors[100:180] = vectors[100]  # many equal rows
    vectors[10] = 0
    labels = rng.integers(3, size=600).tolist()
    labels[20] = 9  # no other row of this label
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    got = hard_negatives.mine(vector_rows(spark, rows), F.col("vec_id") % 10 == 0, positives=4, negatives=7)
    want = plain_negatives(rows, 10, 4, 7)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 300


def test_hard_negatives_of_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2), (0, [2.0, 0.0], 1),
        (3, None, 2), (4, [0.5, None], 2), (5, [float("nan"), 0.5], 2), (6, [float("inf"), 0.5], 2), (7, [], 2),
        (8, [0.5, 0.5], None), (None, [0.5, 0.5], 2), (9, [0.5], 2),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").select("*", F.lit("x").alias("LABEL"))
    mine = lambda df: sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect())
    assert mine(vectors) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine(vectors.limit(0)) == []

"""Brute-force and round-trip checks of the SimHash, vector, token file, packing and mixing operators.

All texts, ids and vectors here are made up for the tests.
"""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm import mixing, packing, simhash, token_files, vector_join
from starload.llm.encoding import TextEncoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def components(nodes, linked):
    """Smallest node that each node reaches."""
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    return group


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(40)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    near = [b.replace(" ", "\n", 1) + " " + rng.choice(words) for b in base]
    texts = [*base, *near, base[0], None, "", " \t\n", "One", "one", "ONE two", "x " * 3000]
    docs = made_up_docs(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, shingle=3, max_distance=2).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 5


def test_linked_fingerprints_finds_every_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(4)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    table = spark.createDataFrame([(signed(p), i) for i, p in enumerate(sorted(prints))], "fingerprint long, name long")
    got = {frozenset(r) for r in simhash.linked_fingerprints(table, 2).collect()}
    listed = sorted(prints)
    assert got == {
        frozenset((i, j)) for i, a in enumerate(listed) for j, b in enumerate(listed)
        if i < j and (a ^ b).bit_count() <= 2
    }


def test_drop_near_duplicates_keeps_one_and_all_columns(spark):
    docs = made_up_docs(spark, ["a b c d e", "A b c d e", "other words stand here now", None, ""])
    docs = docs.select("*", F.lit("clash").alias("TEXT"), F.lit(9).alias("component_id"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = []
    for i in range(220):
        near = rows[rng.integers(len(rows))][1] if rows and i % 3 else None
        vector = rng.normal(size=8) if near is None else np.array(near) + rng.normal(size=8) * 0.25
        rows.append((i, [float(x) for x in vector], int(rng.integers(2))))
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, 1.0], [float("inf")] * 8, [1e200, 1e200], [1e-200, 1e-200]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = {r.vec_id: r for r in vector_join.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}

    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units, labels = {r[0]: unit(r[1]) for r in rows}, {r[0]: r[2] for r in rows}

    def linked(a, b):
        same = labels[a] is not None and labels[a] == labels[b]
        if not same or units[a] is None or units[b] is None or len(units[a]) != len(units[b]):
            return False
        return units[a] @ units[b] >= 0.93

    ids = list(units)
    assert {i: r.component_id for i, r in got.items()} == components(ids, linked)
    assert {i: r.n_links for i, r in got.items()} == {a: sum(linked(a, b) for b in ids if b != a) for a in ids}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert max(r.n_links for r in got.values()) > 5


TEXTS = [
    "", None, " ", "plain words, don't they're", "two  spaces\n\n\tand tabs    x  ", "é" * 50, "日本語 テキスト",
    "<|endoftext|> stays text", "!!\x1c!! \x1f", "é ́a ΣΑΣ ", "123 4567\r\n89", "🙂 🙂🙂",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    letters = "ab'sé1 \n\t.,!  \x1ć<"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_token_codes_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 3, 4, 5, 1000, 100_003):
        ids = np.minimum(rng.zipf(1.1, n), 2**32 - 1).astype(np.uint32)
        assert (token_files.decode_ids(*token_files.encode_ids(ids), n) == ids).all()
    many = np.arange(70_000, dtype=np.uint32)  # ranks of one, two and three bytes
    assert (token_files.decode_ids(*token_files.encode_ids(many), len(many)) == many).all()


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*TEXTS, "word " * 500]
    docs = made_up_docs(spark, texts).orderBy(F.desc("doc_id")).withColumn("IDS", F.lit(1))
    token_files.write_token_files(docs, str(tmp_path / "out"), path, end_id=2)
    tokenizer, start = TextEncoder(path).tokenizer, 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "out")).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].start == start
        start += len(ids)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def check_sequences(rows, capacity):
    """Every sequence is gapless from 0 and within capacity; returns how many there are."""
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packing_fills_sequences(spark):
    rng = random.Random(8)
    lengths = [min(100, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(3000)] + [60] * 500
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    least = max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths))
    assert check_sequences(rows, 100) <= 1.02 * least
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_large_pieces_pair_at_most_twice():
    runs = packing.plan_sequences({40: 5, 55: 2, 90: 1, 10: 1}, 100)
    places = [(length, first, offset) for length, _, _, first, offset in runs]
    assert (90, 0, 0) in places and (10, 0, 90) in places
    assert sum(1 for _ in {first for _, first, _ in places}) <= 5


def test_documents_are_cut_only_above_capacity(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = made_up_docs(spark, [None, "", "short text", "many words " * 100])
    pieces = packing.token_pieces(docs, path, end_id=1, capacity=64)
    rows = packing.pack(pieces, 64).collect()
    whole = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] += r.ids
    end = np.array([1], "<u4").tobytes()
    assert whole == {i: TextEncoder(path).encode([t])[0] + end for i, t in enumerate([None, "", "short text", "many words " * 100])}
    assert {r.doc_id: r.length for r in rows if r.piece == 0} == {0: 1, 1: 1, 2: 3, 3: 64}
    assert check_sequences(rows, 64) == -(-sum(r.length for r in rows) // 64)


def test_mixing_reaches_target_weights_and_repeats(spark):
    docs = spark.createDataFrame(
        [(i, "x" * 99, "en", "big" if i % 4 else "small", 99) for i in range(8000)] + [(9000 + i, None, None, None, None) for i in range(50)],
        DOCS,
    ).withColumn("_copy", F.lit("clash"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 0.001)], "source string, weight double")
    mixed = mixing.mix(docs, weights, seed=1)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 4000) < 300 and abs(counts["small"] - 4000) < 300
    again = mixing.mix(docs.repartition(5), weights, seed=1)
    key = lambda df: sorted(map(tuple, df.groupBy("doc_id").count().collect()), key=str)
    assert key(mixed) == key(again) != key(mixing.mix(docs, weights, seed=2))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    for rate in (0.3, 2.5, 40.0):  # 40 is drawn in parts
        rates = spark.createDataFrame([("s", rate)], "source string, rate double")
        counts = mixing.replicate(docs, rates, seed=3).groupBy("doc_id").count()
        n, total, squares = counts.agg(F.count("*"), F.sum("count"), F.sum(F.col("count") ** 2)).first()
        mean = total / 20_000
        assert abs(mean - rate) < 4 * (rate / 20_000) ** 0.5
        assert abs(squares / 20_000 - mean**2 - rate) < 0.06 * rate + 0.02
        assert abs(1 - n / 20_000 - np.exp(-rate)) < 0.02

"""Language identification by the nearest of several centroids per language.

A text is a vector of character n-gram counts, one to three characters long,
hashed to ``SIZE`` places, damped by a logarithm, weighted by inverse document
frequency and scaled to length one. Labelled texts of each language are clustered
into a few centroids, since one language may cover several kinds of text. A text
gets the language of the centroid with the highest cosine; it is rejected when
even that one is further away than nearly all texts the model was fitted on.

The model is fitted on at most ``SAMPLE`` texts, shared out evenly over the languages
and picked by hash in each; what a rare language leaves of its share goes to the
others. It has ``CENTROIDS`` vectors per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import narrow

SAMPLE = 4_000
CENTROIDS = 4
SIZE = 4096
# Share of the fitted texts whose distance to their centroid still counts as near.
NEAR_SHARE = 0.999
SLICE = 2_000_000
UNKNOWN = "und"
_LOWER = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x600)], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_weights(text: str) -> np.ndarray:
    """log(1 + count) of the text's letter n-grams by hashed place; anything but letters counts as a blank."""
    total = np.zeros(SIZE, dtype=np.int64)
    for start in range(0, len(text), SLICE):
        points = np.frombuffer(text[start : start + SLICE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        points = np.where(points < len(_LOWER), _LOWER[np.minimum(points, len(_LOWER) - 1)], points)
        key = points * np.uint32(0x9E3779B1)
        for length in (1, 2, 3):
            if length > 1:
                key = (key[:-1] ^ (key[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + points[length - 1 :]
            total += np.bincount((key * np.uint32(0xC2B2AE3D)) >> np.uint32(20), minlength=SIZE)
    return np.log1p(total, dtype=np.float32)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, centroids with their language's index, and the rejection distance."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    reject_beyond: float

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        raw = grams * self.weights
        return raw / np.maximum(np.linalg.norm(raw, axis=1, keepdims=True), 1e-12)

    def nearest(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the index of the nearest language and the cosine of its centroid."""
        cosines = self.vectors(grams) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.owners[best], np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)


def _cluster(vectors: np.ndarray, many: int) -> np.ndarray:
    """Unit centroids of up to ``many`` clusters: spherical k-means from spread-out first centres."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(many, len(vectors)) - 1):
        centres.append(vectors[np.max(vectors @ np.array(centres).T, axis=1).argmin()])
    unit = np.array(centres)
    for _ in range(12):
        unit = unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
        owner = (vectors @ unit.T).argmax(axis=1)
        unit = np.array([vectors[owner == i].mean(axis=0) if (owner == i).any() else unit[i] for i in range(len(unit))])
    return unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)


def _sample_places(labelled: DataFrame) -> DataFrame:
    """``doc_id`` of the texts to fit on: the first of each language by hash, ``SAMPLE`` in all."""
    lang = F.col("lang").cast("string")
    counts = labelled.groupBy(lang.alias("_lang")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "_lang").limit(SAMPLE).collect()
    shares, left = [], SAMPLE
    for i, row in enumerate(reversed(counts)):  # rare languages first
        quota = min(row.n, left // (len(counts) - i))
        left -= quota
        # Hashes below this share hold the quota with near certainty, so few rows are ranked.
        shares.append((row._lang, quota, (quota + 6 * quota**0.5 + 10) / row.n))
    quotas = F.broadcast(labelled.sparkSession.createDataFrame(shares, "_lang string, quota long, share double"))  # SAMPLE rows at most
    mark = F.xxhash64("doc_id")
    near = labelled.select("doc_id", lang.alias("_lang")).join(quotas, "_lang").where(F.shiftrightunsigned(mark, 11) / 2.0**53 < F.col("share"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("_lang").orderBy(mark, "doc_id")))
    return ranked.where("rank <= quota").select("doc_id")


def fit(docs: DataFrame) -> LanguageModel | None:
    """The model of the labelled rows of ``docs`` (``doc_id, text, lang``); None if no text has a label and a letter."""
    labelled = narrow(docs, "doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = labelled.join(F.broadcast(_sample_places(labelled).distinct()), "doc_id", "left_semi")  # SAMPLE ids at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, gram_weights(text).tobytes())
                     for lang, text in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()) if has_letter(text)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], k) for i, k in enumerate((pa.string(), pa.binary()))], ["lang", "grams"])

    rows = sample.select(F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(count, "lang string, grams binary").toArrow()
    if not len(rows):
        return None
    names = np.array(rows.column("lang").to_pylist(), dtype=object)
    grams = np.concatenate([np.frombuffer(g.as_py(), np.float32) for g in rows.column("grams")]).reshape(len(names), SIZE)
    del rows
    order = np.lexsort((grams.sum(axis=1), names.astype(str)))  # whatever order the rows came in
    names, grams = names[order], grams[order]
    weights = (np.log((1 + len(grams)) / (1 + (grams > 0).sum(axis=0))) + 0.05).astype(np.float32)
    languages = sorted(set(names))
    model = LanguageModel(languages, weights, np.empty((0, SIZE), np.float32), np.empty(0, np.int64), 1.0)
    vectors = model.vectors(grams)
    parts = [_cluster(vectors[names == name], CENTROIDS) for name in languages]
    model.centroids = np.concatenate(parts)
    model.owners = np.repeat(np.arange(len(languages)), [len(p) for p in parts])
    model.reject_beyond = float(np.quantile(1 - model.nearest(grams)[1], NEAR_SHARE))
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` from the whole text of every row.

    ``lang_pred`` is the nearest language, or ``und`` for a text that is null or
    has no letter. ``score`` is the cosine to its centroid. ``rejected`` marks
    texts without a language or too far from every centroid to trust it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = part.column(1).to_pylist()
                named = np.array([fitted is not None and has_letter(t) for t in texts])
                langs, scores, far = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), ~named
                if named.any():
                    best, cosines = fitted.nearest(np.stack([gram_weights(t) for t, n in zip(texts, named) if n]))
                    langs[named], scores[named] = np.array(fitted.languages, dtype=object)[best], cosines
                    far[named] = 1 - cosines > fitted.reject_beyond
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(far)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    rows = narrow(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(classify, "doc_id long, lang_pred string, score double, rejected boolean")

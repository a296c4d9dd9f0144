"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Both searches are threshold joins in the manner of L2AP. Vectors are dealt into parts of
bounded size, and every part meets every block of anchors. A part keeps an inverted
index: for each group of dimensions, the vectors that are listed there. A vector's last
dimensions are not listed if their norm alone can't lift any anchor to its threshold.
Partial scores are accumulated group by group, and a pair is dropped once its partial
score plus the product of the remaining norms stays under the threshold; what is left
gets its exact score. Thresholds start at the top of an anchor's score window and are
lowered until the window holds enough rows or its lower end is reached.

A part reports no more rows for a window than the window needs, however many are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import narrow, written

# Vectors of a part and anchors of a block: what one task holds at a time.
PART = 1 << 15
BLOCK = 1 << 14
# Anchors whose scores are accumulated together, and groups of dimensions.
TOGETHER = 64
GROUPS = 4


class _Part:
    """The inverted index of one part's vectors; all values are whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        # Dimensions with much weight come first, so that the rest is small.
        self.dims = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.dims]
        self.edges = np.unique(np.linspace(0, len(self.dims), GROUPS + 1).astype(int))
        self.rest = self.norms(self.vectors)
        self.longest = self.rest[:, 0].max()

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector from the start of every group on, and zero at the end."""
        squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))])[:, self.edges])

    def at_least(self, anchors: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(anchor, row, score)`` of all pairs whose score reaches the anchor's bar."""
        anchors = anchors[:, self.dims]
        rest = self.norms(anchors)
        # Scores are whole, so half a point leaves room for rounding of the norms.
        bars = bars - 0.5
        least = np.min(bars / np.maximum(rest[:, 0], 1e-9))
        listed = (self.rest[:, :-1] >= least).sum(axis=1)
        rows = np.argsort(-listed, kind="stable")
        rows = rows[listed[rows] > 0]
        partial, found = np.zeros((len(anchors), len(rows))), []
        for group, (first, last) in enumerate(zip(self.edges[:-1], self.edges[1:])):
            partial += anchors[:, first:last] @ self.vectors[rows, first:last].T
            over = partial + np.outer(rest[:, group + 1], self.rest[rows, group + 1]) >= bars[:, None]
            # Rows whose list ends here give their pairs; of the others, those stay that an anchor can still use.
            going_on = int((listed[rows] > group + 1).sum())
            anchor, place = np.nonzero(over[:, going_on:])
            place += going_on
            score = partial[anchor, place] + np.einsum("ij,ij->i", anchors[anchor, last:], self.vectors[rows[place], last:])
            kept = score >= bars[anchor]
            found.append((anchor[kept], rows[place[kept]], score[kept]))
            used = np.flatnonzero(over[:, :going_on].any(axis=0))
            rows, partial = rows[used], partial[:, used]
        return tuple(np.concatenate(c) for c in zip(*found))


def _fill_windows(part: _Part, ids, labels, anchors, low, high, count: int, same_label: bool):
    """Yield ``(anchor, window, row, score)`` arrays: the ``count`` best rows of each window in this part.

    ``low`` and ``high`` hold the windows of each anchor, one a column, with nan for none.
    """
    most = np.ceil(np.sqrt((anchors**2).sum(axis=1)) * part.longest)[:, None] + 1
    low, high = np.maximum(low, -most), np.minimum(high, most)
    unfilled = low <= high
    bar, step = high, np.ceil(most / 8)
    while unfilled.any():
        bar = np.where(bar > 0, np.maximum(low, bar - step), low)
        now = np.flatnonzero(unfilled.any(axis=1))
        anchor, row, score = part.at_least(anchors[now], np.where(unfilled, bar, np.inf)[now].min(axis=1))
        anchor = now[anchor]
        fits = ((labels[anchor] == part.labels[row]) == same_label) & (ids[anchor] != part.ids[row])
        anchor, row, score = anchor[fits], row[fits], score[fits]
        for window in range(low.shape[1]):
            inside = unfilled[anchor, window] & (score >= bar[anchor, window]) & (score <= high[anchor, window])
            a, r, s = anchor[inside], row[inside], score[inside]
            order = np.lexsort((part.ids[r], -s, a))
            a, r, s = a[order], r[order], s[order]
            done = (np.bincount(a, minlength=len(ids)) >= count) | (bar[:, window] <= low[:, window])
            best = (np.arange(len(a)) - np.searchsorted(a, a) < count) & done[a]
            yield a[best], window, r[best], s[best]
            unfilled[:, window] &= ~done


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    return np.floor(scale * flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(flat), -1)


def _met(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int):
    """Every part of ``rows`` together with every block of ``anchors`` of equal vector length."""
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dims", "part", "block"]
    return (
        rows.select("*", dealt(parts).alias("part"), all_of(blocks).alias("block")).groupBy(*key)
        .cogroup(anchors.select("*", dealt(blocks).alias("block"), all_of(parts).alias("part")).groupBy(*key))
    )


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` is a condition on ``vec_id`` that picks the anchors among ``vectors``
    (``vec_id, embedding, label``). Components are multiplied by ``scale`` and cut down to
    whole numbers; a score is the inner product of two such vectors, exact up to 2**53.
    An anchor's positives are its ``positives`` best rows of the same label. The negatives of
    each are the ``negatives`` best rows of other labels that score between ``low`` and ``high``
    percent of the positive's score. Equal scores rank by id; fewer rows are all returned.

    Rows with a null id or label, or a vector that is null, empty or holds null or
    non-finite components, take no part. Vectors of different lengths never meet. A row
    that repeats an id counts for itself, but not for an anchor with that id, and an anchor
    id that occurs more than once counts once, with its smallest label and vector.
    """
    usable = narrow(vectors, "vec_id", "embedding", "label").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0"
        " AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding",
        F.xxhash64(F.col("label").cast("string")).alias("label"), F.size("embedding").alias("dims"),
    )
    chosen = usable.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "dims")).alias("a")).select("vec_id", "a.*")
    n_rows, n_anchors = usable.agg(F.count(F.lit(1)), F.count_if(anchor)).first()
    parts, blocks = max(1, -(-n_rows // PART)), max(1, -(-n_anchors // BLOCK))

    def searched(count: int, same_label: bool, percent: tuple[int, int] | None):
        def search(rows: pa.Table, near: pa.Table) -> pa.Table:
            found = []
            if rows.num_rows and near.num_rows:
                part = _Part(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["embedding"], scale))
                ids, labels, queries = near["vec_id"].to_numpy(), near["label"].to_numpy(), _matrix(near["embedding"], scale)
                bottom, top = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
                if percent:
                    scores = near["scores"].to_pylist()
                    bottom, top = np.full((2, len(ids), max(map(len, scores))), np.nan)
                    for i, values in enumerate(scores):
                        # The window's ends in whole numbers: rounded up below, down above.
                        bottom[i, : len(values)] = [-(-percent[0] * v // 100) for v in values]
                        top[i, : len(values)] = [percent[1] * v // 100 for v in values]
                for first in range(0, len(ids), TOGETHER):
                    few = slice(first, first + TOGETHER)
                    for a, window, r, s in _fill_windows(
                        part, ids[few], labels[few], queries[few], bottom[few], top[few], count, same_label
                    ):
                        found.append((ids[few][a], np.full(len(a), window), part.ids[r], s.astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            return pa.table(dict(zip(("anchor_id", "place", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

        return search

    row = "anchor_id long, place long, vec_id long, score long"
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    near = _met(usable, chosen, parts, blocks).applyInArrow(searched(positives, True, None), row)
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    with_near = written(
        chosen.join(listed, chosen["vec_id"] == listed["anchor_id"]).select(
            "vec_id", "embedding", "label", "dims", F.col("near.vec_id").alias("positives"), F.col("near.score").alias("scores")
        ), "anchors",
    )
    far = _met(usable, with_near.drop("positives"), parts, blocks).applyInArrow(searched(negatives, False, (low, high)), row)
    far = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    pairs = with_near.select(F.col("vec_id").alias("anchor_id"), F.posexplode(F.arrays_zip("positives", "scores")).alias("place", "near"))
    return far.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", F.col("near.positives").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("near.scores").alias("positive_score"), F.col("score").alias("negative_score"),
    )

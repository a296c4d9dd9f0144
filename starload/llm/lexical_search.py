"""Ranked lexical search: the documents that score highest for each item, found exactly.

The score is BM25 in whole numbers, so that results don't depend on how the work is
divided. An item's term weights and a document's term scores are vectors without
negative coordinates, and their inner product is the document's score for the item.

Every task arranges its documents, and the items, as trees whose nodes hold the largest
value of each coordinate below them. The inner product of a document node and an item
node then bounds all scores between them. Where it lies under the lowest score that any
of those items still keeps among its best, the whole batch is left out; ties stay in.

Items are searched in blocks of bounded size, each against all documents. Documents are
read where they lie and never shuffled: tasks report counts and their best rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import narrow
from starload.session import scratch_root, unique_name

# Limits of one block of items: its size in the driver's and every task's memory.
BLOCK_ITEMS = 256
BLOCK_BYTES = 1 << 18
BATCH_DOCUMENTS = 512
FAN = 8

_FOUND = "item int, doc_id long, score long"
# ASCII letters and digits make up terms, with A-Z in lower case, and so does all other text.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return text.translate(_TERM_BYTES).split() if text else []


def _blocks(items: DataFrame) -> Iterator[list]:
    """Items in order of id, read one partition at a time, in blocks within the limits."""
    block, size = [], 0
    for row in items.orderBy("item_id").toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row.text or b"") > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text or b"")
    if block:
        yield block


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and in how many documents each vocabulary term occurs."""

    def count(batches):
        found, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1):
                spoken = terms(text.as_py())
                documents += bool(spoken)
                length += len(spoken)
                found.update(vocabulary.keys() & set(spoken))
        rows = [(-2, documents), (-1, length), *((vocabulary[t], n) for t, n in found.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["term", "n"])

    holding = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    return int(holding[-2]), int(holding[-1]), holding[:-2]


def _tree(leaves: np.ndarray) -> list[np.ndarray]:
    """The levels of a tree from its root to ``leaves``; each node has the coordinate maxima of up to ``FAN`` children."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN), axis=0))
    return levels


def _grouped(vectors: np.ndarray) -> np.ndarray:
    """An order that puts vectors with the same largest coordinate side by side, which keeps the maxima low."""
    return np.argsort(vectors.argmax(axis=1), kind="stable")


class _Best:
    """The ``k`` best documents of every item so far: highest score, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.items = k, items
        self.item, self.doc_id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        # The lowest score that can still enter; only scores above zero count.
        self.bar = np.ones(items)

    def add(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        item, doc_id, score = (
            np.concatenate(pair) for pair in ((self.item, item), (self.doc_id, doc_id), (self.score, score))
        )
        order = np.lexsort((doc_id, -score, item))
        item, doc_id, score = item[order], doc_id[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc_id, self.score = item[kept], doc_id[kept], score[kept]
        last = place == self.k - 1
        self.bar[item[last]] = score[last]


def _search(weights: np.ndarray, documents: np.ndarray, doc_ids: np.ndarray, best: _Best) -> None:
    """Offer ``best`` every document that can be among an item's best, going down both trees at once."""
    # Whole numbers stay exact in floating point up to 2**53.
    kind = np.float64 if weights.sum(axis=1).max() * 1e6 < 2**53 else np.int64
    by_item, by_doc = _grouped(weights), _grouped(documents * weights.max(axis=0))
    item_levels, doc_levels = _tree(weights[by_item].astype(kind)), _tree(documents[by_doc].astype(kind))
    bars = [best.bar[by_item]]
    while len(bars[0]) > 1:
        bars.insert(0, np.minimum.reduceat(bars[0], np.arange(0, len(bars[0]), FAN)))
    open_pairs = np.ones((1, 1), dtype=bool)
    for depth in range(max(len(item_levels), len(doc_levels))):
        # The shorter tree waits at its root until the other has as many levels left.
        at_item = max(0, depth - max(0, len(doc_levels) - len(item_levels)))
        at_doc = max(0, depth - max(0, len(item_levels) - len(doc_levels)))
        nodes, queries = doc_levels[at_doc], item_levels[at_item]
        if len(nodes) != open_pairs.shape[0]:
            open_pairs = np.repeat(open_pairs, FAN, axis=0)[: len(nodes)]
        if len(queries) != open_pairs.shape[1]:
            open_pairs = np.repeat(open_pairs, FAN, axis=1)[:, : len(queries)]
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        bounds = nodes[rows] @ queries[columns].T
        left = open_pairs[np.ix_(rows, columns)] & (bounds >= bars[at_item][columns])
        if not left.any():
            return
        open_pairs = np.zeros_like(open_pairs)
        open_pairs[np.ix_(rows, columns)] = left
    # At the leaves, the bounds are the scores.
    doc, item = np.nonzero(left)
    best.add(by_item[columns[item]], doc_ids[by_doc[rows[doc]]], bounds[doc, item].astype(np.int64))


def _search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    """``item, doc_id, score``: candidates for the best documents of each item of ``block``."""
    spoken = [Counter(terms(row.text)) for row in block]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*spoken)))}
    documents, length, holding = _statistics(docs, vocabulary)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
    entries = [(i, vocabulary[t], n * weight[vocabulary[t]]) for i, counts in enumerate(spoken) for t, n in counts.items()]

    def search(batches):
        weights = np.zeros((len(spoken), len(vocabulary)), dtype=np.int64)
        for item, term, value in entries:
            weights[item, term] = value
        best = _Best(len(spoken), k)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(first, BATCH_DOCUMENTS)
                places, saturation = [], np.zeros(part.num_rows, dtype=np.int64)
                for i, text in enumerate(part.column(1)):
                    words = terms(text.as_py())
                    if words:
                        saturation[i] = 8 * (25 + 75 * len(words) * documents // length)
                        known = [vocabulary[w] for w in words if w in vocabulary]
                        places.append(np.array(known, dtype=np.int64) + i * len(vocabulary))
                if not places:
                    continue
                cells, times = np.unique(np.concatenate(places), return_counts=True)
                if not len(cells):
                    continue
                doc, term = np.divmod(cells, len(vocabulary))
                used, column = np.unique(term, return_inverse=True)
                scores = np.zeros((part.num_rows, len(used)), dtype=np.int64)
                scores[doc, column] = 1_000_000_000 * times // (1000 * times + saturation[doc])
                _search(weights[:, used], scores, part.column(0).to_numpy(), best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item, pa.int32()), pa.array(best.doc_id), pa.array(best.score)], ["item", "doc_id", "score"]
        )

    return docs.mapInArrow(search, _FOUND)


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) of each item (``item_id, text``).

    Only scores above zero count; equal scores rank by document id. Documents without an
    id are left out, and rows that repeat an id count each for themselves. An item id that
    occurs more than once counts once, with its smallest text. An item without a term, or
    with terms that no document has, gives no row. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = narrow(documents, "doc_id", "text").where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    named = narrow(items, "item_id", "text").groupBy("item_id").agg(F.min("text").cast("binary").alias("text"))
    schema = named.schema["item_id"].dataType.simpleString()
    path = f"{scratch_root(spark).rstrip('/')}/{unique_name('lexical_search')}"
    names = f"item int, item_id {schema}"
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    out = f"item_id {schema}, rank int, doc_id long, score long"
    spark.createDataFrame([], out).write.parquet(path)
    for block in _blocks(named):
        if not any(terms(row.text) for row in block):
            continue
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], names)
        ranked = _search_block(docs, block, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(out).parquet(path)

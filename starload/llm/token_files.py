"""A compact file format for token ids: frequency-ranked, byte-aligned, decoded by table lookup.

Documents are stored in ascending id order, in blocks of about ``BLOCK_TOKENS``
tokens. Each block ranks its ids by frequency, so the most frequent 256 take one
byte. A rank takes one to four bytes; its length, less one, takes two bits in a
separate control byte shared by four ranks. A reader finds all lengths with one
table lookup on the control bytes and never branches on a value.

Blocks are rows of a Parquet folder, written and committed by Spark:

| column | contents |
| --- | --- |
| part, block | place in the order of documents |
| start | tokens before the block in its part |
| doc_ids, lengths | the block's documents and their token counts |
| ranked | ids by falling frequency, little-endian unsigned 32-bit |
| controls, data | the coded ranks |
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.encoding import batches_of, text_encoder
from starload.llm.frames import narrow

BLOCK_TOKENS = 2_000_000
SCHEMA = ("part int, block int, start long, doc_ids array<long>, lengths array<long>, "
          "ranked binary, controls binary, data binary")
# The four value lengths that a control byte stands for.
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8) & 3) + 1
_PLACES = np.arange(4, dtype=np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranked, controls, data`` of an array of unsigned 32-bit ids."""
    distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype="<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    values = rank[place]
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros((len(values) + 3) // 4 * 4, dtype=np.uint8)
    four[: len(values)] = more
    controls = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[_PLACES <= more[:, None]]
    return distinct[order].astype("<u4").tobytes(), controls.tobytes(), data.tobytes()


def decode_ids(ranked: bytes, controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` was given."""
    lengths = LENGTHS[np.frombuffer(controls, dtype=np.uint8)].ravel()[:count]
    values = np.zeros((count, 4), dtype=np.uint8)
    values[_PLACES < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(ranked, dtype="<u4")[values.view("<u4").ravel()]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the blocks to ``path``.

    A null or empty text is its end id alone. Documents with equal ids lie next
    to each other; a null id comes first. An empty table gives a folder without blocks.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        names, coded, size = [], [], 0

        def flushed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), dtype="<u4")
            row = [part, block, start, names, [len(c) // 4 for c in coded], *encode_ids(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, kinds)],
                ["part", "block", "start", "doc_ids", "lengths", "ranked", "controls", "data"],
            )

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, some in batches_of(texts):
                for key, ids in zip(keys[first:], encoder.encode(some)):
                    names.append(key)
                    coded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield flushed()
                        names, coded, block, start, size = [], [], block + 1, start + size, 0
        if names:
            yield flushed()

    rows = narrow(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids (little-endian unsigned 32-bit) and all ids before them."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = decode_ids(row["ranked"], row["controls"], row["data"], int(ends[-1])).tobytes()
                for first in range(0, len(ends), 1000):
                    some = range(first, min(first + 1000, len(ends)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(some), pa.int32()),
                        pa.array(row["doc_ids"][first : first + 1000], pa.int64()),
                        pa.array([row["start"] + int(ends[i] - lengths[i]) for i in some], pa.int64()),
                        pa.array([ids[4 * int(ends[i] - lengths[i]) : 4 * int(ends[i])] for i in some], pa.binary()),
                    ], ["part", "doc_id", "start", "ids"])

    stored = spark.read.schema(SCHEMA).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("part").alias("_part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_before"))
    decoded = stored.mapInArrow(documents, "part int, doc_id long, start long, ids binary")
    # One row per written part, so the offsets are bounded by the partition count.
    return decoded.join(F.broadcast(offsets), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "ids"
    )

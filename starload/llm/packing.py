"""Pack tokenized documents into sequences of fixed capacity, wasting as little as possible.

Only the counts of each length decide how sequences are filled, and there are at
most ``capacity`` lengths. They are planned in one small step, whatever the
number of documents:

1. Pieces longer than a third of the capacity fit at most twice into a
   sequence. From the longest down, each is matched with the longest other one
   that still fits.
2. Shorter pieces, longest first, go where they leave the smallest gap; new
   sequences open only when no gap is large enough.

The plan is a short list of runs: "the pieces of length n ranked r to r+k go to
sequences s, s+1, ...". Every piece finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.encoding import batches_of, text_encoder
from starload.llm.frames import narrow, written

# Ranks are counted in this many shares of each length, so that no task gets all
# pieces of a frequent length.
SHARES = 256


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every text's ids plus ``end_id``, cut only above ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers. A null or empty text is
    its end id alone; each repeated row gives its own pieces.
    """
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, some in batches_of(texts):
                rows = [
                    (key, at // width, at // 4, min(width, len(ids) - at) // 4, ids[at : at + width])
                    for key, ids in zip(keys[first:], (e + end for e in encoder.encode(some)))
                    for at in range(0, len(ids), width)
                ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    rows = narrow(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first_rank, per_sequence, first_sequence, offset)`` for ``counts`` pieces per length.

    Pieces of ``length`` from ``first_rank`` on, up to the next run, fill
    successive sequences with ``per_sequence`` each, starting at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, sequences; sorted
    sequences = 0

    def put(length: int, pieces: int, each: int, first: int, offset: int) -> None:
        runs.append((length, placed[length], each, first, offset))
        placed[length] += pieces
        left[length] -= pieces

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            insort(gaps, (gap, first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else 0
        many = left[longest] // 2 if partner == longest else min(left[longest], left.get(partner, left[longest]))
        if many == 0:  # one piece is left and would be its own partner
            partner = large[at - 1] if at > 0 else 0
            many = 1
        put(longest, many, 1, sequences, 0)
        if partner:
            put(partner, many, 1, sequences, longest)
        leave(capacity - longest - partner, sequences, many)
        sequences += many
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):  # no gap is large enough: open what the rest needs
                many = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, many))
                sequences += many
            gap, first, many = gaps.pop(at)
            each = gap // length
            full = min(many, left[length] // each)
            if full:
                put(length, full * each, each, first, capacity - gap)
                leave(gap - each * length, first, full)
            rest = left[length] if full < many else 0
            if rest:
                put(length, rest, each, first + full, capacity - gap)
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every row in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``capacity``, ``doc_id`` and
    ``piece`` (which only spread the work) and any others. Sequences have no
    gaps between their pieces. An empty table gives an empty result.
    """
    stored = written(pieces, "pieces")
    counts = {n: c for n, c in stored.groupBy("length").count().collect()}  # at most ``capacity`` rows
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 44) + runs[:, 1]

    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES))
    shared = stored.withColumn("_share", share)
    own = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shared.groupBy(F.col("length").alias("_length"), F.col("_share").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = shared.withColumn("_rank", F.row_number().over(own) - 1).join(
        offsets, (F.col("length") == F.col("_length")) & (F.col("_share") == F.col("_part"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
        ahead = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + ahead // run[:, 2], "offset": run[:, 4] + ahead % run[:, 2] * length})

    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")

"""Near-duplicate documents by SimHash, with a table of distances to reference fingerprints.

1. A document's fingerprint has a bit set where over half of its word shingles'
   hashes have it set.
2. For every distinct fingerprint, the Hamming distances to many reference
   fingerprints are computed once. By the triangle inequality, two fingerprints
   within ``max_distance`` bits differ by at most that much in every entry.
3. Fingerprints meet on shared bands: with ``max_distance + 2`` bands of bits,
   any linked pair agrees on two whole bands. Of the pairs that meet, the ones
   whose distance tables differ too much anywhere are dropped, and the
   survivors are verified bit by bit.
4. Links join fingerprints into groups, named by their smallest document id.

Only distinct fingerprints are compared, so any number of equal documents costs
one comparison, and one fingerprint has a bounded number of links (2,080 others
lie within 2 bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm.frames import narrow, restored, with_row, written
from starload.operators.graph import connected_labels

SEED = 42
REFERENCES = 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of UTF-8 ``text``; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle, len(words))
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[width:])),
        dtype="<u8", count=len(words) - width + 1,
    )
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long of the 64 bits) for every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = narrow(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def _masks(bands: int) -> list[int]:
    """One mask for each choice of two of ``bands`` equal bands of the 64 bits."""
    edges = [64 * i // bands for i in range(bands + 1)]
    band = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(a | b) for a, b in combinations(band, 2)]


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: names of distinct fingerprints at most ``max_distance`` bits apart, each pair at least once.

    ``prints`` has one row ``fingerprint, name`` per distinct fingerprint.
    """
    references = [F.xxhash64(F.lit(i)) for i in range(REFERENCES)]
    table = prints.select("name", "fingerprint", F.array(*[
        F.bit_count(F.col("fingerprint").bitwiseXOR(r)).cast("byte") for r in references
    ]).alias("distances"))
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(max_distance + 2)]))
    met = table.select("*", keys.alias("choice", "bits"))
    a, b = met.alias("a"), met.alias("b")
    off = F.greatest(*[
        F.abs(F.col("a.distances")[i].cast("int") - F.col("b.distances")[i].cast("int")) for i in range(REFERENCES)
    ])
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return a.join(
        b,
        (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (off <= max_distance) & (apart <= max_distance),
    ).select(F.col("a.name").alias("a"), F.col("b.name").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest
    id that links reach, the row's own included. Null and empty texts have
    fingerprint zero and link like any other. Rows with a null id join the
    group of their fingerprint, and have a null group if it has no id at all.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("name")), "distinct_fingerprints")
    pairs = linked_fingerprints(distinct.where("name IS NOT NULL"), max_distance)
    # Both ends of a link hang on its first end.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub"))
    groups = connected_labels(ends, "node", "hub").withColumnRenamed("node", "name")
    named = distinct.join(groups, "name", "left").select(
        "fingerprint", F.coalesce("group_id", "name").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id names their group: one document of each group stays.

    Of rows that share the id, all stay; rows with a null id go.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_kept")).distinct()
    rows = with_row(docs, "doc_id")
    return restored(rows.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi"), docs.columns)

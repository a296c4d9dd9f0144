"""Near-duplicate vectors by an exact metric range join.

Two unit vectors have a cosine of at least ``threshold`` exactly if their
distance is at most ``sqrt(2 - 2 * threshold)``, the radius. A few input vectors
serve as pivots. Each vector's home cell is its nearest pivot and the ring, one
radius wide, that holds its distance to it. The triangle inequality tells which
other cells can hold a neighbour; the vector is copied there and nowhere else:

- a neighbour's distance to any pivot differs by at most one radius, which
  leaves at most three rings of a pivot;
- a pivot further away than the nearest one by over two radii can't be the
  nearest of a neighbour.

Every cell then finds the neighbours of its home vectors on its own. Large cells
are compared in blocks, so a task holds two blocks at most, however many vectors
are alike. A block reports link counts and the groups its links form, not pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import narrow, written
from starload.operators.graph import connected_labels

PIVOTS = 12
BLOCK = 4096
# Rounding slack of the distance bounds; verification uses the cosine itself.
SLACK = 1e-9
_HOME = "vec_id long, label string, dims int, unit binary, pivot int, ring int, home boolean"


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one, or None if it is null, zero or holds null or non-finite components."""
    values = np.array(vector or [], dtype=np.float64)  # a null component becomes nan
    largest = np.abs(values).max(initial=0.0)
    if not np.isfinite(values).all() or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def _groups(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Connected groups of a boolean matrix: (rows, columns) of each group that has a link."""
    open_rows, open_columns, found = linked.any(axis=1), np.ones(linked.shape[1], dtype=bool), []
    for row in range(len(linked)):
        if not open_rows[row]:
            continue
        rows, columns, edge = [np.array([row])], [], np.array([row])
        open_rows[row] = False
        while len(edge):
            reached = np.flatnonzero(linked[edge].any(axis=0) & open_columns)
            open_columns[reached] = False
            columns.append(reached)
            edge = np.flatnonzero(linked[:, reached].any(axis=1) & open_rows)
            open_rows[edge] = False
            rows.append(edge)
        found.append((np.concatenate(rows), np.concatenate(columns)))
    return found


def near_vectors(vectors: DataFrame, threshold: float = 0.93, label: str | None = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Only vectors with equal non-null labels and equal length are compared
    (``label=None`` compares all). ``n_links`` counts rows with another id and a
    cosine of at least ``threshold``; ``component_id`` is the smallest id that
    links reach; ``kept`` is true for the row that names its component. Vectors
    that are null, zero or hold null or non-finite components have no links.
    """
    radius = float(np.sqrt(2 - 2 * threshold)) + SLACK
    rows = narrow(vectors, "vec_id", "embedding", *([label] if label else []))
    if label is None:
        rows = rows.withColumn("_label", F.lit(""))
    rows = rows.toDF("vec_id", "embedding", "label").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    )
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    # A fixed number of vectors, picked by hash; any choice gives the same links.
    picked = [_unit(r[0]) for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(PIVOTS).collect()]
    pivots: dict[int, np.ndarray] = {}
    for size in {len(p) for p in picked if p is not None}:
        pivots[size] = np.stack([p for p in picked if p is not None and len(p) == size])

    def cells(batches):
        for batch in batches:
            out = []
            for key, name, vector in zip(*(column.to_pylist() for column in batch.columns)):
                unit = _unit(vector)
                if unit is None:
                    continue
                head, tail = (key, name, len(unit), unit.tobytes()), []
                if len(unit) not in pivots:
                    tail = [(0, 0, True), (0, 0, False)]
                else:
                    away = np.sqrt(np.maximum(0, 2 - 2 * (pivots[len(unit)] @ unit)))
                    nearest = int(away.argmin())
                    tail = [(nearest, int(away[nearest] / radius), True)]
                    for pivot in np.flatnonzero(away <= away[nearest] + 2 * radius):
                        low, high = max(0.0, away[pivot] - radius - SLACK), away[pivot] + radius + SLACK
                        tail += [(int(pivot), ring, False) for ring in range(int(low / radius), int(high / radius) + 1)]
                out += [head + t for t in tail]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.bool_()]
            names = ["vec_id", "label", "dims", "unit", "pivot", "ring", "home"]
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    placed = written(usable.mapInArrow(cells, _HOME), "vector_cells")
    cell = ["label", "dims", "pivot", "ring"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("home_blocks"),
        F.ceil(F.count_if(~F.col("home")) / BLOCK).cast("int").alias("near_blocks"),
    ).where("home_blocks > 0")
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("home"), F.col("home_blocks")).otherwise(F.col("near_blocks"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("near_blocks")).otherwise(F.col("home_blocks")) - 1))
    blocks = placed.join(sizes, cell).select("*", own.alias("_own"), other.alias("_other")).select(
        *cell, "vec_id", "unit", "home",
        F.when(F.col("home"), F.col("_own")).otherwise(F.col("_other")).alias("home_block"),
        F.when(F.col("home"), F.col("_other")).otherwise(F.col("_own")).alias("near_block"),
    )

    def compare(table: pa.Table) -> pa.Table:
        """Per vector with a link: links found here (of home vectors only) and the smallest id of its group here."""
        home = table.column("home").to_numpy()
        ids = table.column("vec_id").to_numpy()
        if home.all() or not home.any():
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "hub": pa.array([], pa.int64())})
        units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
        mine, near, near_units = ids[home], ids[~home], units[~home].T
        linked = np.empty((len(mine), len(near)), dtype=bool)
        for first in range(0, len(mine), 256):  # 256 rows of cosines at a time
            part = slice(first, first + 256)
            linked[part] = (units[home][part] @ near_units >= threshold) & (mine[part, None] != near)
        counts = linked.sum(axis=1)
        hubs = [(np.unique(np.concatenate([mine[r], near[c]]))) for r, c in _groups(linked)]
        members = np.concatenate([np.empty(0, np.int64), *hubs])
        heads = np.concatenate([np.empty(0, np.int64), *[np.full(len(h), h[0]) for h in hubs]])
        has = counts > 0
        return pa.table({
            "vec_id": pa.array(np.concatenate([mine[has], members])),
            "links": pa.array(np.concatenate([counts[has], np.zeros(len(members), np.int64)])),
            "hub": pa.array(np.concatenate([mine[has], heads])),
        })

    found = written(
        blocks.groupBy(*cell, "home_block", "near_block").applyInArrow(compare, "vec_id long, links long, hub long"),
        "vector_links",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_labels(found, "vec_id", "hub")
    return narrow(vectors, "vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("group_id", "vec_id")).alias("kept"),
    )

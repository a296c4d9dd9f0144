"""The best items for every user by the inner product of their factors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most users and items that one task compares.
USERS_PER_TASK = 1 << 18
ITEMS_PER_TASK = 1 << 20
# Users and items compared at a time, which bounds a task's memory.
USERS_AT_ONCE = 1024
ITEMS_AT_ONCE = 4096


def _factors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    return flat.reshape(len(column), -1)


def best_unseen(users: np.ndarray, seen: list[np.ndarray], items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``items`` of the ``k`` best for each user without those ``seen``, and their scores.

    ``items`` come longest first. No score exceeds the product of both lengths, so a user is done once the
    items left are too short to beat the ``k`` found. Places without an item score minus infinity.
    """
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1) * 1.0001
    scores = np.full((len(users), k), -np.inf, dtype=np.float32)
    places = np.zeros((len(users), k), dtype=np.int64)
    row = np.repeat(np.arange(len(users)), [len(s) for s in seen])
    place = np.concatenate([*seen, np.empty(0, dtype=np.int64)]).astype(np.int64)
    for start in range(0, len(items), ITEMS_AT_ONCE):
        open_ = np.flatnonzero(reach * lengths[start] > scores[:, -1])
        if not len(open_):
            break
        found = users[open_] @ items[start : start + ITEMS_AT_ONCE].T
        at = np.full(len(users), -1)
        at[open_] = np.arange(len(open_))
        here = (place >= start) & (place < start + ITEMS_AT_ONCE) & (at[row] >= 0)
        found[at[row[here]], place[here] - start] = -np.inf
        better = found.max(axis=1) > scores[open_, -1]
        open_, found = open_[better], found[better]
        top = np.argpartition(-found, min(k, found.shape[1]) - 1, axis=1)[:, :k]
        both = np.hstack([scores[open_], np.take_along_axis(found, top, axis=1)])
        order = np.argsort(-both, axis=1, kind="stable")[:, :k]
        scores[open_] = np.take_along_axis(both, order, axis=1)
        places[open_] = np.take_along_axis(np.hstack([places[open_], top + start]), order, axis=1)
    return places, scores


def rank_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, item``: the ``k`` items of highest score for every user, without those in ``seen``.

    ``users`` and ``items`` hold ``id, features``, ``seen`` holds ``user_id, item``. Both sides are dealt into
    parts and every two parts meet in one task, which passes on at most ``k`` items for each of its users.
    """
    slots = users.sparkSession.sparkContext.defaultParallelism
    item_parts = max(1, -(-items.count() // ITEMS_PER_TASK))
    user_parts = max(-(-users.count() // USERS_PER_TASK), -(-slots // item_parts))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.hash("id"), F.lit(n))
    known = seen.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("item").alias("seen"))
    left = users.join(known, "id", "left").select(part(user_parts).alias("u"), every(item_parts).alias("i"), "id", "features", "seen")
    right = items.select(every(user_parts).alias("u"), part(item_parts).alias("i"), "id", "features")

    def best(some: pa.Table, others: pa.Table) -> pa.Table:
        out = {"user_id": [], "item": [], "score": []}
        if len(some) and len(others):
            ids, factors = others["id"].to_numpy(), _factors(others["features"])
            order = np.lexsort((ids, -np.linalg.norm(factors, axis=1)))
            ids, factors = ids[order], factors[order]
            by_id = np.argsort(ids)
            for start in range(0, len(some), USERS_AT_ONCE):
                few = some.slice(start, USERS_AT_ONCE)
                places = []
                for known_ids in few["seen"]:
                    wanted = np.array(known_ids.as_py() or [], dtype=ids.dtype)
                    at = by_id[np.minimum(np.searchsorted(ids, wanted, sorter=by_id), len(ids) - 1)]
                    places.append(at[ids[at] == wanted])
                found, scores = best_unseen(_factors(few["features"]), places, factors, k)
                row, rank = np.nonzero(scores > -np.inf)
                out["user_id"].append(few["id"].to_numpy()[row])
                out["item"].append(ids[found[row, rank]])
                out["score"].append(scores[row, rank])
        kinds = {"user_id": pa.int32(), "item": pa.int32(), "score": pa.float32()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in out.items()})

    found = left.groupBy("u", "i").cogroup(right.groupBy("u", "i")).applyInArrow(best, "user_id int, item int, score float")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "item")

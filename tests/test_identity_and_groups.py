"""Dense ids, identity groups and level periods, against brute-force versions.

All ids, names and levels are invented for the test.
"""

import collections
import random

from pyspark.sql import functions as F

from starload.operators import activity, graph, identity


def test_ids_are_dense_from_start_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1000).alias("k"), F.col("id").alias("v"))
    for parts in (1, 3, 17):
        out = identity.assign_identity(df.repartition(parts), "rid", start=1000).collect()
        assert sorted(r.rid for r in out) == list(range(1000, 6000))
        assert sorted(r.v for r in out) == list(range(5000))


def _groups_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = collections.defaultdict(list)
    for aid, name in pairs:
        find(aid)
        by_name[name].append(aid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for aid in parent:
        members[find(aid)].append(aid)
    return {aid: min(group) for group in members.values() for aid in group}


def test_identity_groups_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (A000-A001-A002-...) plus random links and loners.
    pairs = [(f"A{i:03d}", f"n{i}") for i in range(40)] + [(f"A{i + 1:03d}", f"n{i}") for i in range(39)]
    pairs += [(f"B{rng.randrange(30):02d}", f"m{rng.randrange(12)}") for _ in range(60)]
    pairs += [("C1", None), (None, "n1")]
    songs = spark.createDataFrame(pairs, "artist_id string, artist_name string")
    got = {r.artist_id: r.group_id for r in graph.artist_identity_groups(songs).collect()}
    want = _groups_brute([(a, n) for a, n in pairs if a is not None and n is not None])
    assert got == want


def _periods_brute(rows):
    rank = {"free": 0, "paid": 1}
    out = []
    by_user = collections.defaultdict(set)
    for u, ts, level in rows:
        if u is not None and ts is not None and level is not None:
            by_user[u].add((ts, level))
    for u, items in by_user.items():
        ordered = sorted(items, key=lambda x: (x[0], rank.get(x[1], 2), x[1]))
        starts = [ordered[0]] + [b for a, b in zip(ordered, ordered[1:]) if a[1] != b[1]]
        for i, (ts, level) in enumerate(starts):
            out.append((u, level, ts, starts[i + 1][0] if i + 1 < len(starts) else None))
    return sorted(out, key=repr)


def test_level_periods_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for u in range(1, 6):
        level = "free"
        for _ in range(300):
            if rng.random() < 0.03:
                level = "paid" if level == "free" else "free"
            rows.append((u, 1541000000000 + rng.randrange(10 * 86_400_000), level))
    rows += [(1, 1541000000000, "paid"), (1, 1541000000000, "free"), (7, None, "free"), (None, 5, "free")]
    events = spark.createDataFrame(rows, "user_id int, ts bigint, level string")
    got = sorted((tuple(r) for r in activity.level_periods(events).collect()), key=repr)
    assert got == _periods_brute(rows)

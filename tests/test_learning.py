"""Recommendations and churn scores: their rules, what they may know, and their quality on later events."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from starload.jobs import suggestions as jobs
from starload.operators import churn, ranking, star
from starload.operators.suggestions import recommend_songs

CUT = jobs.LEARN_BEFORE_MS


def test_recommendations_find_later_plays(spark, sf001):
    events, songs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("listen_events", "song_catalogue"))
    early = events["ts"] < CUT
    pairs = lambda rows: [tuple(r) for r in star.songplay_tuples(rows, songs).select("user_id", "song_id").dropna().distinct().collect()]
    heard, later = defaultdict(set), set(pairs(events.where(~early)))
    for user, song in pairs(events.where(early)):
        heard[user].add(song)
    fans = Counter(song for known in heard.values() for song in known)
    got = defaultdict(list)
    for r in jobs.recommend_songs(spark, sf001).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.rank, r.song_id))
    assert set(got) == set(heard)
    for user, ranked in got.items():
        given = {song for _, song in ranked}
        assert [r for r, _ in ranked] == list(range(1, 11)) and len(given) == 10 and given <= fans.keys() - heard[user]
    popular = sorted(fans, key=lambda song: (-fans[song], song))
    baseline = sum((u, s) in later for u in heard for s in [s for s in popular if s not in heard[u]][:10])
    hits = sum((u, s) in later for u, ranked in got.items() for _, s in ranked)
    assert baseline >= 100 and hits >= baseline / 2


def test_recommendations_where_few_songs_are_left(spark):
    # Made-up plays: listener 1 has heard all songs but one, listener 2 a single one.
    plays = spark.createDataFrame([(1, f"S{i}") for i in range(40)] + [(2, "S0"), (2, "S0"), (2, "T")], "user_id int, song_id string")
    got = recommend_songs(plays).collect()
    assert [r.song_id for r in got if r.user_id == 1] == ["T"]
    assert len({r.song_id for r in got if r.user_id == 2} - {"S0", "T"}) == 10
    assert recommend_songs(plays.limit(0)).count() == 0


def test_ranking_matches_all_scores(spark, monkeypatch):
    """Parts of users and items give what all scores give, however much a listener has heard."""
    monkeypatch.setattr(ranking, "ITEMS_PER_TASK", 1500)
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(60, 4)).astype("f"), (rng.normal(size=(4000, 4)) * rng.random((4000, 1)) ** 3).astype("f")
    seen = [rng.choice(4000, size=n, replace=False) for n in [0, 3998, 4000, *rng.integers(1, 900, 57)]]
    frame = lambda f: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(f)], "id int, features array<float>")
    pairs = spark.createDataFrame([(u, int(i)) for u, known in enumerate(seen) for i in known], "user_id int, item int")
    got = defaultdict(list)
    top = ranking.rank_unseen(frame(users), frame(items), pairs, 5)
    for r in top.orderBy("user_id", "rank").collect():
        got[r.user_id].append(r.item)
    for u, known in enumerate(seen):
        scores = users[u] @ items.T
        scores[known] = -np.inf
        want = np.sort(scores[scores > -np.inf])[::-1][:5]
        assert len(set(got[u])) == len(want) and np.allclose(scores[got[u]], want, atol=1e-5)


def test_churn_scores_beat_the_share(spark, sf001):
    rows = jobs.churn_scores(spark, sf001).collect()
    share = sum(r.churned for r in rows) / len(rows)
    loss = lambda score: sum(-math.log(score(r) if r.churned else 1 - score(r)) for r in rows) / len(rows)
    assert loss(lambda r: r.score) <= loss(lambda r: share) + 0.01
    mean = lambda churned: sum(r.score for r in rows if r.churned == churned) / sum(r.churned == churned for r in rows)
    assert mean(True) > mean(False)


def test_features_ignore_later_events(spark, sf001):
    events = spark.read.parquet(f"{sf001}/listen_events.parquet")
    known = lambda df: {r.user_id: tuple(r) for r in churn.listener_features(df, CUT).collect()}
    later = events.where(F.col("ts") >= CUT)
    changed = later.withColumns({"page": F.lit("Thumbs Down"), "level": F.lit("paid"), "ts": F.col("ts") + 5})
    assert known(events) == known(events.where(F.col("ts") < CUT).unionByName(changed)) != {}


def test_churn_rows_and_single_outcomes(spark):
    # Made-up events: 1 leaves early, 2 leaves later, 3 stays, 4 comes later, 5 has no times.
    leave = "Cancellation Confirmation"
    rows = [(1, leave, -5), (2, "Home", -9), (2, leave, 0), (3, "NextSong", -1), (4, leave, 3), (5, "Home", None), (None, leave, -1)]
    events = spark.createDataFrame(
        [(u, p, None if t is None else CUT + t, 1, None) for u, p, t in rows],
        "user_id int, page string, ts long, session_id int, level string",
    )
    scores = lambda df: {r.user_id: (r.churned, r.score) for r in churn.churn_scores(df, CUT).collect()}
    got = scores(events)
    assert {u: c for u, (c, _) in got.items()} == {2: True, 3: False} and got[2][1] > got[3][1]
    assert scores(events.where("user_id = 3")) == {3: (False, 0.0)}
    assert scores(events.limit(0)) == {}

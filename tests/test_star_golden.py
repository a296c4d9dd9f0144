"""Hand-written staging rows (the ``golden`` fixture) with their expected star tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starload.operators import star


def test_songplays(golden):
    events, songs = golden
    rows = star.build_songplays(events, songs).collect()
    ids = sorted(r.songplay_id for r in rows)
    assert ids == list(range(6))
    got = sorted(((r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id) for r in rows), key=repr)
    t = dt.datetime
    want = sorted([
        (t(2018, 11, 4, 0, 0, 0), 1, "free", "S1", "A1", 10),
        (t(2018, 11, 4, 0, 1, 0), 1, "paid", "S2", "A1", 10),
        (t(2018, 11, 4, 0, 1, 0), 1, "paid", "S3", "A1", 10),
        (t(2018, 11, 4, 0, 3, 0), 2, "free", None, "A2", 20),
        (t(2018, 11, 10, 23, 59, 59), 2, "free", None, None, 20),
        (t(2018, 12, 31, 0, 0, 0), None, "free", None, None, 30),
    ], key=repr)
    assert got == want


def test_times(golden):
    events, _ = golden
    got = sorted(tuple(r) for r in star.build_times(events).collect())
    t = dt.datetime
    assert got == [
        (t(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 1),
        (t(2018, 11, 4, 0, 1, 0), 0, 4, 44, 11, 2018, 1),
        (t(2018, 11, 4, 0, 2, 0), 0, 4, 44, 11, 2018, 1),
        (t(2018, 11, 4, 0, 3, 0), 0, 4, 44, 11, 2018, 1),
        (t(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, 7),
        (t(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 2),
    ]


def test_dimensions(golden):
    events, songs = golden
    users = sorted((r.user_id, r.level) for r in star.build_users(events).collect())
    assert users == [(1, "free"), (1, "paid"), (2, "free"), (3, "free")]
    song_rows = sorted(tuple(r) for r in star.build_songs(songs).collect())
    assert song_rows == [
        ("S1", "Alpha", "A1", 2001, Decimal(152)),
        ("S2", "Beta", "A1", 0, Decimal(200)),
        ("S3", "Beta", "A1", 2005, Decimal(201)),
    ]
    artists = sorted(tuple(r) for r in star.build_artists(songs).collect())
    assert artists == [
        ("A1", "Ann", "", None, None),
        ("A1", "Ann", "Oslo", Decimal(59), Decimal(10)),
        ("A2", "Bo", "Lima", Decimal(-12), Decimal(-77)),
    ]


def test_match_keeps_misses_and_fans_out(golden):
    events, songs = golden
    matched = star.match_songs(star.filter_plays(events), songs)
    beta = matched.where(F.col("song") == "Beta").select("song_id").collect()
    assert sorted(r.song_id for r in beta) == ["S2", "S3"]
    miss = matched.where(F.col("song") == "alpha").collect()
    assert len(miss) == 1 and miss[0].song_id is None and miss[0].artist_id is None
    gamma = matched.where(F.col("song") == "Gamma").collect()
    assert [(r.song_id, r.artist_id) for r in gamma] == [(None, "A2")]


def test_results_do_not_depend_on_partitioning(golden):
    events, songs = golden
    one = star.songplay_tuples(events.coalesce(1), songs.coalesce(1)).collect()
    many = star.songplay_tuples(events.repartition(7), songs.repartition(5)).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))

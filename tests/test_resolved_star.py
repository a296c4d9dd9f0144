"""Choices among repeated keys and several matches, against brute force. All names and lengths are made up for the tests."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starload.jobs import resolved
from starload.operators.graph import artist_identity_groups
from starload.operators.resolved import nearest_songs, resolved_artists
from starload.operators.suggestions import related_songs
from starload.plans.resolved import load_resolved_star, resolved_tables
from starload.plans.tables import Warehouse
from tests.conftest import bag, duck

CATALOGUE = "artist_id string, artist_name string, artist_location string, artist_latitude double, artist_longitude double"


@pytest.mark.parametrize("rows,name,place", [
    # Most rows win, and a later spelling doesn't.
    ([("b", "Oslo", 1.0), ("b", "Oslo", 1.2), ("a", "Rome", 2.0)], "b", ("Oslo", 1)),
    # A tie goes to the smallest name and the smallest place, nulls last.
    ([("b", "Rome", 1.0), ("a", "Oslo", None), ("a", "Oslo", 3.0), ("b", "Rome", 4.0)], "a", ("Oslo", 3)),
    # A place without a location counts only where there is no other, however frequent it is.
    ([("a", "", 1.0), ("a", None, 1.0), ("a", None, 2.0), ("a", "Rome", None)], "a", ("Rome", None)),
    ([("a", None, 1.0), ("a", "", 2.0), ("a", None, 1.9)], "a", (None, 1)),
])
def test_artist_choices(spark, rows, name, place):
    ids = itertools.count()
    songs = spark.createDataFrame([("A1", n, where, lat, float(next(ids)) / 100) for n, where, lat in rows], CATALOGUE)
    (got,) = resolved_artists(songs.unionByName(songs), artist_identity_groups(songs)).collect()
    assert (got.artist_id, got.name, got.location, got.lattitude) == ("A1", name, *place)


def test_nearest_songs_equal_brute_force(spark):
    rng = random.Random(8)
    lengths = [None, float("nan"), *[x / 4 for x in range(40)]]
    songs = [(f"S{rng.randrange(60):02}", f"t{rng.randrange(4)}", f"A{rng.randrange(3)}", "x", rng.choice(lengths)) for _ in range(90)]
    songs += [(None, "t0", "A1", "x", 5.0), ("S0", "t1", None, "x", 5.0), ("S1", "only", "A1", "x", None), ("S2", "only", "A0", "x", None)]
    plays = [(f"t{rng.randrange(6)}", "x", rng.choice(lengths)) for _ in range(200)] + [("only", "x", 3.0), (None, "x", 3.0)]

    def away(a, b):
        missing = a is None or b is None or a != a or b != b
        return float("inf") if missing else abs(a - b)

    known = lambda x: None if x is None or x != x else x
    want = {}
    for title, artist, length in plays:
        fits = [(away(length, s[4]), s[0], s[2]) for s in songs if s[1] == title and s[0] and s[2]]
        if fits:
            want[title, artist, known(length)] = min(fits)[1:]
    got = nearest_songs(
        spark.createDataFrame(plays, "song string, artist string, length double"),
        spark.createDataFrame(songs, "song_id string, title string, artist_id string, artist_name string, duration double"),
    ).collect()
    assert {(r.song, r.artist, r.length): (r.song_id, r.artist_id) for r in got} == want and len(got) == len(want)


def test_resolved_star_has_one_row_per_play_and_unique_keys(spark, sf001):
    events, songs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("listen_events", "song_catalogue"))
    untimed = events.where("page = 'NextSong'").limit(3).withColumn("ts", F.lit(None).cast("long"))
    wh = Warehouse(spark)
    wh.reset()
    load_resolved_star(wh, events.unionByName(untimed), songs)
    fact = wh.table("songplays")
    assert bag(fact.drop("songplay_id").collect()) == bag(duck(sf001).execute(resolved.RESOLVED_STAR_SQL).fetchall())
    assert sorted(r[0] for r in fact.select("songplay_id").collect()) == list(range(fact.count()))
    assert spark.table(wh.name("untimed_plays")).count() == 3
    # Joining all dimensions neither loses nor multiplies plays.
    tables = resolved_tables(wh)
    joined = fact.where("user_id IS NOT NULL AND song_id IS NOT NULL")
    n = joined.count()
    for table, key in (("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("times", "start_time")):
        joined = joined.join(tables[table].select(key), key)
    assert joined.count() == n > 0


def test_related_songs_with_large_sessions(spark):
    rng = random.Random(2)
    plays = [(rng.randrange(12), rng.randrange(2), rng.choice("ABa"), f"s{min(rng.randrange(30), rng.randrange(30))}") for _ in range(700)]
    events = spark.createDataFrame([(*p, "NextSong") for p in plays], "session_id int, user_id int, artist string, song string, page string")
    sessions, pairs = defaultdict(set), Counter()
    for session, user, *song in plays:
        sessions[session, user].add(tuple(song))
    for heard in sessions.values():
        pairs.update(itertools.permutations(heard, 2))
    ranked = defaultdict(list)
    for (song, other), n in pairs.items():
        ranked[song].append((-n, other))
    want = {(*song, i, *other, -n) for song, near in ranked.items() for i, (n, other) in enumerate(sorted(near)[:4], 1)}
    for share in (5, 500):
        assert {tuple(r) for r in related_songs(events, k=4, share=share).collect()} == want

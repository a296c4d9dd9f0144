"""Successive deliveries, loads that set bad records aside, and line numbers of split files.

All records below are made up for the tests, some deliberately malformed.
"""

import json

import pytest
from pyspark.sql import functions as F

from starload.plans import etl, increments
from starload.plans.tables import Warehouse
from starload.schemas import EVENT_JSON_KEYS
from starload.sources.files import read_log_files
from tests.conftest import bag

KEYS = list(EVENT_JSON_KEYS)
SECOND = 1541289600000


def _event(second, song, artist="Ann", user="1", **kv):
    return json.dumps({"page": "NextSong", "ts": SECOND + 1000 * second, "song": song, "artist": artist, "userId": user,
                       "firstName": "F", "lastName": "L", "gender": "F", "level": "free", "sessionId": 1} | kv)


def _song(song_id, title, artist_id="A1"):
    return json.dumps({"song_id": song_id, "title": title, "artist_id": artist_id, "artist_name": "Ann"}, indent=1)


def _put(folder, name, *records):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(r + "\n" for r in records))


def _plays(warehouse):
    rows = warehouse.table("songplays").collect()
    assert len({r.songplay_id for r in rows}) == len(rows)
    return {(r.start_time.minute * 60 + r.start_time.second, r.song_id) for r in rows}


def test_late_songs_match_earlier_plays(spark, tmp_path):
    logs, songs = tmp_path / "log data", tmp_path / "song_data"
    wh = Warehouse(spark, daily=True)
    run = lambda: increments.run_incremental_folders(wh, str(logs), KEYS, str(songs))

    # Two different songs start in second 1: without a match they share a row.
    _put(logs, "2018/11/2018-11-04 a.json", _event(0, "Alpha"), _event(1, "Beta"), _event(1, "Gamma"), _event(86400, "Beta"))
    _put(songs, "A/1.json", _song("S1", "Alpha"))
    run()
    assert _plays(wh) == {(0, "S1"), (1, None), (0, None)}

    # Beta arrives: its play leaves the shared row, which Gamma's play still needs.
    _put(songs, "B/2.json", _song("S2", "Beta"))
    run()
    assert _plays(wh) == {(0, "S1"), (1, None), (1, "S2"), (0, "S2")}

    # Gamma arrives together with new plays: the shared row goes.
    _put(songs, "C/3.json", _song("S3", "Gamma"))
    _put(logs, "2018/11/2018-11-05.json", _event(2, "Gamma"), _event(3, "Unknown"))
    run()
    assert _plays(wh) == {(0, "S1"), (1, "S3"), (1, "S2"), (0, "S2"), (2, "S3"), (3, None)}

    tables = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "times"]
    before = {t: bag(wh.table(t).collect()) for t in tables}
    assert [sum(before[t].values()) for t in tables] == [6, 3, 6, 1, 3, 1, 5]
    run()
    assert {t: bag(wh.table(t).collect()) for t in tables} == before


def test_a_refused_delivery_is_loaded_once_it_is_mended(spark, tmp_path):
    logs, songs = tmp_path / "logs", tmp_path / "songs"
    wh = Warehouse(spark, daily=True)
    run = lambda: increments.run_incremental_folders(wh, str(logs), KEYS, str(songs))
    _put(songs, "1.json", _song("S1", "Alpha"))
    _put(logs, "1.json", _event(0, "Alpha"))
    _put(logs, "2.json", _event(1, "Alpha"), '{"ts": 1')
    with pytest.raises(etl.LoadRejected):
        run()
    assert wh.table("staging_events").isEmpty()
    _put(logs, "2.json", _event(1, "Alpha"))
    run()
    assert _plays(wh) == {(0, "S1"), (1, "S1")}


def test_an_update_that_stopped_halfway_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    logs, songs = tmp_path / "logs", tmp_path / "songs"
    wh = Warehouse(spark, daily=True)
    run = lambda: increments.run_incremental_folders(wh, str(logs), KEYS, str(songs))
    _put(logs, "1.json", _event(0, "Alpha"))
    _put(songs, "1.json", _song("S9", "Other"))
    with monkeypatch.context() as broken:
        broken.setattr(increments, "replace_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    run()
    assert _plays(wh) == {(0, None)}
    assert [wh.table(t).count() for t in ("staging_events", "artists", "songs", "times", "users")] == [1] * 5


@pytest.fixture()
def split_logs(spark, tmp_path):
    """Two log files that several tasks read, with bad records at known lines and empty lines between."""
    faulty = {("a.json", 2): "no object", ("a.json", 700): _event(1, "x", gender="none"), ("b.json", 1999): _event(1, "x", user="u")}
    for name in ("a.json", "b.json"):
        lines = [faulty.get((name, n), _event(n, "x" * (n % 50)) if n % 9 else " ") for n in range(1, 2001)]
        _put(tmp_path, f"logs/{name}", *lines)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "40k")
    yield str(tmp_path / "logs"), {(*place, raw) for place, raw in faulty.items()}
    spark.conf.set(key, before)


def _listed(faults):
    return {(r.file.rsplit("/", 1)[1], r.line_no, r.raw) for r in faults.collect()}


def test_line_numbers_of_split_files(spark, split_logs):
    folder, _ = split_logs
    lines = read_log_files(spark, folder, numbered=True)
    assert read_log_files(spark, folder).rdd.getNumPartitions() > 8
    got = {(r.file[-6:], r.line_no): r.raw for r in lines.collect()}
    for name in ("a.json", "b.json"):
        with open(f"{folder}/{name}") as written:
            assert {n: raw for (f, n), raw in got.items() if f == name} == dict(enumerate(written.read().splitlines(), 1))


def test_faults_are_set_aside_and_the_rest_is_staged(spark, split_logs):
    folder, faults = split_logs
    wh = Warehouse(spark)
    wh.reset()
    lines = read_log_files(spark, folder)
    with pytest.raises(etl.LoadRejected):
        etl.stage_events(wh, lines, KEYS)
    assert wh.table("staging_events").isEmpty() and _listed(wh.table("load_errors")) == faults
    assert _listed(etl.quarantine_events(wh, lines, KEYS)) == faults
    assert wh.table("staging_events").count() == 2 * (2000 - 222) - 3
    assert wh.table("load_errors").where(F.col("column_name").isNull()).count() == 2

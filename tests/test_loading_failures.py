"""Loads and inserts that must fail, and what they leave behind.

All records below are invented for the test, some deliberately malformed.
"""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.plans import etl
from starload.plans.tables import Warehouse, append_rows
from starload.schemas import EVENT_JSON_KEYS
from starload.operators import constraints, star
from starload.sources.records import is_single_object, scan_song_documents

LINES = "file string, line_no int, raw string"
DOCS = "file string, body string"
KEYS = list(EVENT_JSON_KEYS)


def _event(**kv):
    import json

    base = {"artist": "Ann", "auth": "Logged In", "firstName": "F1", "gender": "F", "itemInSession": 0,
            "lastName": "L1", "length": 152.9, "level": "free", "location": "X", "method": "PUT",
            "page": "NextSong", "registration": 1540000000000.0, "sessionId": 10, "song": "Alpha",
            "status": 200, "ts": 1541289600100, "userAgent": "UA", "userId": "1"}
    base.update(kv)
    return json.dumps(base)


def test_bad_records_fail_the_load_and_are_listed(spark):
    wh = Warehouse(spark)
    wh.reset()
    lines = spark.createDataFrame([
        ("log_data/2018/11/2018-11-04-events.json", 1, _event()),
        ("log_data/2018/11/2018-11-04-events.json", 2, _event(userId="x")),
        ("log_data/2018/11/2018-11-04-events.json", 3, _event(gender="FF")),
        ("log_data/2018/11/2018-11-04-events.json", 4, '{"a":1} {"b":2}'),
        ("log_data/2018/11/2018-11-04-events.json", 5, '{"ts": 12'),
        ("log_data/2018/11/2018-11-04-events.json", 6, _event(userId=3000000000)),
    ], LINES)
    with pytest.raises(etl.LoadRejected):
        etl.stage_events(wh, lines, KEYS)
    assert wh.table("staging_events").count() == 0
    listed = sorted((r.line_no, r.column_name, r.reason) for r in wh.table("load_errors").collect())
    assert listed == [(2, "user_id", "convert"), (3, "gender", "width"), (4, None, "parse"),
                      (5, None, "parse"), (6, "user_id", "convert")]


def test_conversion_rules(spark):
    wh = Warehouse(spark)
    wh.reset()
    lines = spark.createDataFrame([
        ("f", 1, _event(userId="39", sessionId="", length=-90.9, registration="152.9", extra="ignored")),
        ("f", 2, '{"ts": 1541289600100, "page": "Home"}\r'),
        ("f", 3, "   "),
    ], LINES)
    etl.stage_events(wh, lines, KEYS)
    rows = sorted(wh.table("staging_events").collect(), key=lambda r: r.page)
    assert len(rows) == 2
    home, play = rows
    assert (play.user_id, play.session_id, int(play.length), int(play.registration)) == (39, None, -90, 152)
    assert home.ts == 1541289600100 and home.user_id is None and home.artist is None


def test_epoch_millis_column(spark):
    from starload.jobs.loading import SAMPLE_EVENTS

    wh = Warehouse(spark)
    wh.create_tables()
    wh.create_table(SAMPLE_EVENTS)
    lines = spark.createDataFrame([("f", 1, _event()), ("f", 2, _event(ts=""))], LINES)
    etl.stage_events(wh, lines, KEYS, epoch_millis=True, spec=SAMPLE_EVENTS)
    got = sorted(str(r.ts) for r in wh.table("sample_events").collect())
    assert got == ["2018-11-04 00:00:00.100000", "None"]


def test_documents_keep_every_object(spark):
    wh = Warehouse(spark)
    wh.reset()
    body = ('{\n  "song_id": "S1", "title": "T{1}", "artist_id": "A1", "year": "2001",\n'
            '  "duration": "152.9", "genre_hint": "x"\n}\r\n{"song_id": "S2", "artist_latitude": ""}\n')
    docs = spark.createDataFrame([("song_data/A/B/C/TRABC.json", body)], DOCS)
    etl.stage_songs(wh, docs)
    rows = sorted(wh.table("staging_songs").collect(), key=lambda r: r.song_id)
    assert [r.song_id for r in rows] == ["S1", "S2"]
    assert rows[0].title == "T{1}" and rows[0].year == 2001 and int(rows[0].duration) == 152
    assert rows[1].artist_latitude is None


def test_broken_document_fails(spark):
    wh = Warehouse(spark)
    wh.reset()
    docs = spark.createDataFrame([("d.json", '{"song_id": "S1"}\n{"song_id": ')], DOCS)
    with pytest.raises(etl.LoadRejected):
        etl.stage_songs(wh, docs)
    assert wh.table("staging_songs").count() == 0
    assert [r.reason for r in wh.table("load_errors").collect()] == ["parse"]


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id int, first_name string, last_name string, gender string, level string")


def test_null_required_column_leaves_table_unchanged(spark):
    wh = Warehouse(spark)
    wh.reset()
    append_rows(_users(spark, [(1, "F", "L", "F", "free")]), wh, "users")
    with pytest.raises(Exception, match="users.first_name"):
        append_rows(_users(spark, [(2, None, "L", "F", "free")]), wh, "users")
    with pytest.raises(Exception, match="users.level"):
        append_rows(_users(spark, [(3, "F", "L", "F", "x" * 51)]), wh, "users")
    assert [r.user_id for r in wh.table("users").collect()] == [1]


def test_rerun_appends_and_ids_continue(spark, golden):
    events, songs = golden
    wh = Warehouse(spark)
    wh.reset()
    etl.load_star(wh, events, songs)
    once = {r.table_name: r.n for r in etl.counts(wh).collect()}
    etl.load_star(wh, events, songs)
    twice = {r.table_name: r.n for r in etl.counts(wh).collect()}
    assert once["songplays"] == 6 and once["times"] == 6 and once["users"] == 4
    assert {t: 2 * n for t, n in once.items()} == twice
    assert sorted(r.songplay_id for r in wh.table("songplays").collect()) == list(range(12))


def test_reset_gives_zero_counts(spark):
    wh = Warehouse(spark)
    wh.reset()
    counts = {r.table_name: r.n for r in etl.counts(wh).collect()}
    assert counts == {t: 0 for t in ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "times"]}


def test_orphan_is_counted(spark):
    fact = spark.createDataFrame(
        [(0, "A2", "S9")], "songplay_id int, artist_id string, song_id string"
    ).select("songplay_id", F.lit(None).cast("timestamp_ntz").alias("start_time"),
             F.lit(None).cast("int").alias("user_id"), "song_id", "artist_id")
    artists = spark.createDataFrame([("A1",)], "artist_id string")
    songs = spark.createDataFrame([("S9", "A1")], "song_id string, artist_id string")
    times = spark.createDataFrame([], "start_time timestamp_ntz")
    users = spark.createDataFrame([], "user_id int")
    out = {r.constraint_name: r.orphans for r in constraints.audit_foreign_keys(
        {"songplays": fact, "artists": artists, "songs": songs, "times": times, "users": users}).collect()}
    assert out == {"fk_start_time_log": 0, "fk_user_log": 0, "fk_song_log": 0, "fk_artist_log": 1,
                   "fk_artist_song": 0}


def test_build_fails_on_null_required_value(spark):
    events = spark.createDataFrame(
        [(1, None, "L", "F", "free")], "user_id int, first_name string, last_name string, gender string, level string"
    )
    with pytest.raises(Exception, match="users.first_name"):
        star.build_users(events).collect()


def test_merge_adds_only_missing_tuples(spark, sf001):
    from starload.jobs import loading, star as star_jobs

    merged = loading.merge_songplays(spark, sf001)
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    built = star_jobs.build_songplays(spark, sf001).select(*cols)
    assert merged.select(*cols).exceptAll(built).count() == 0
    assert built.exceptAll(merged.select(*cols)).count() == 0
    ids = [r.songplay_id for r in merged.select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_reset_schema_by_database_name(spark):
    from starload.plans import tables
    from starload.session import unique_name

    name = unique_name("reset")
    wh = tables.create_tables(spark, name)
    append_rows(_users(spark, [(1, "F", "L", "F", "free")]), wh, "users")
    again = tables.reset_schema(spark, name)
    assert again.table("users").count() == 0
    tables.drop_tables(spark, name)
    assert not spark.catalog.tableExists(f"{name}.users")


GLUED = [
    '{"ts":1}],[{"ts":2}', '{"ts":1}] trailing junk', "{'ts':1}", '{"ts":1},{"ts":2}', '{"ts":1}{"ts":2}', '{"ts":1} "x"',
    '["ts"]', '{"ts":1', '"ts"', '{"ts":1}]', '{"a":"b"},"',
]


def test_only_a_single_object_is_a_record(spark):
    good = ['{"ts":1}', '{}', '{"a":"}] {","b":[{"c":[1,{}]}]}', '{"a":"\\"]"}', '{"a":1 , "b" : null}']
    rows = spark.createDataFrame([(r,) for r in GLUED + good], "raw string")
    found = {r.raw: r.ok for r in rows.select("raw", is_single_object("raw").alias("ok")).collect()}
    assert found == {**dict.fromkeys(GLUED, False), **dict.fromkeys(good, True)}


def test_glued_records_fail_the_load_and_are_listed(spark):
    wh = Warehouse(spark)
    wh.reset()
    lines = spark.createDataFrame([("f", i, raw) for i, raw in enumerate([_event(), *GLUED])], LINES)
    with pytest.raises(etl.LoadRejected):
        etl.stage_events(wh, lines, KEYS)
    assert wh.table("staging_events").count() == 0
    listed = wh.table("load_errors").collect()
    assert sorted(r.line_no for r in listed) == list(range(1, len(GLUED) + 1)) and {r.reason for r in listed} == {"parse"}


def test_objects_split_at_any_depth(spark):
    deep = '{"a":' * 9 + '{"b":"} {"}' + "}" * 9
    documents = spark.createDataFrame([("f", f'{deep}\n{{"song_id":"S"}}\r\n{deep}{deep}\n'), ("g", '{"a":1} junk')], DOCS)
    found = [(r.file, r.raw) for r in scan_song_documents(documents).collect()]
    assert found == [("f", deep), ("f", '{"song_id":"S"}'), ("f", deep), ("f", deep), ("g", '{"a":1} junk')]


def test_blank_and_whole_number_text(spark):
    wh = Warehouse(spark)
    wh.reset()
    etl.stage_events(wh, spark.createDataFrame([("f", 1, _event(ts=1541289600100.0, userId="39.0", sessionId=""))], LINES), KEYS)
    assert [(r.ts, r.user_id, r.session_id) for r in wh.table("staging_events").collect()] == [(1541289600100, 39, None)]
    bad = spark.createDataFrame([("f", 1, _event(sessionId="  ")), ("f", 2, _event(ts=1.5)), ("f", 3, _event(userId="1e400"))], LINES)
    with pytest.raises(etl.LoadRejected):
        etl.stage_events(wh, bad, KEYS)
    listed = sorted((r.line_no, r.column_name, r.reason) for r in wh.table("load_errors").collect())
    assert listed == [(1, "session_id", "convert"), (2, "ts", "convert"), (3, "user_id", "convert")]


def test_other_failures_keep_their_cause(spark):
    wh = Warehouse(spark)
    wh.reset()
    with pytest.raises(etl.LoadRejected):
        etl.stage_events(wh, spark.createDataFrame([("f", 1, "{")], LINES), KEYS)
    spark.sql(f"DROP TABLE {wh.name('staging_events')}")
    with pytest.raises(AnalysisException, match="staging_events"):
        etl.stage_events(wh, spark.createDataFrame([("f", 1, _event())], LINES), KEYS)
    assert wh.table("load_errors").count() == 1


def test_fact_ids_continue_from_the_stored_maximum(spark, golden):
    events, songs = golden
    wh = Warehouse(spark)
    wh.reset()
    tuples = star.songplay_tuples(events, songs)
    first = tuples.limit(1).withColumn("songplay_id", F.lit(999)).select("songplay_id", *tuples.columns)
    append_rows(first, wh, "songplays")
    etl.append_songplays(wh, tuples)
    ids = sorted(r.songplay_id for r in wh.table("songplays").collect())
    assert ids == list(range(999, 1000 + tuples.count()))

"""Files that arrive again, erased listeners, and compaction. All records are made up for the tests."""

import glob
import json

from pyspark.sql import functions as F

from starload.functions.timeparts import start_time
from starload.plans import corrections, etl
from starload.plans.increments import missing_rows
from starload.plans.tables import Warehouse, append_rows, join_side
from starload.schemas import ALL_TABLES, EVENT_JSON_KEYS, SONGPLAYS
from tests.conftest import bag

KEYS = list(EVENT_JSON_KEYS)
LINES = "file string, line_no int, raw string"
START, DAY = 1541289600000, 86_400_000


def _event(day, second, user, page="NextSong", level="free", song="Alpha"):
    return json.dumps({"page": page, "ts": START + DAY * day + 1000 * second, "userId": user, "firstName": "F", "lastName": "L",
                       "gender": "F", "level": level, "song": song, "artist": "Ann", "sessionId": 1})


def _lines(spark, files):
    return spark.createDataFrame([(f, i, raw) for f, raws in files.items() for i, raw in enumerate(raws, 1)], LINES)


def _loaded(spark, files):
    wh = Warehouse(spark, daily=True)
    wh.reset()
    etl.stage_event_files(wh, _lines(spark, files), KEYS)
    song = '{"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Ann"}'
    etl.stage_songs(wh, spark.createDataFrame([("s.json", song)], "file string, body string"))
    etl.load_star(wh)
    return wh


def _contents(wh):
    return {t.name: bag(wh.table(t.name).drop("songplay_id").collect()) for t in ALL_TABLES}


def _ids(wh):
    return {tuple(r)[1:]: r.songplay_id for r in wh.table("songplays").collect()}


FIRST = {
    "1.json": [_event(0, 1, "1"), _event(0, 1, "1", song="None"), _event(0, 2, "2"), _event(1, 5, "3")],
    "2.json": [_event(0, 2, "2"), _event(0, 9, "1", page="Home"), _event(2, 1, "4", level="paid")],
    "3.json": [_event(3, 1, "5")],
}


def test_a_file_that_arrives_again_replaces_its_old_version(spark):
    wh = _loaded(spark, FIRST)
    ids = _ids(wh)
    # Plays go, come and change their level; one play is also in the second file, and the third file is now empty.
    corrected = {"1.json": [_event(0, 1, "1"), _event(0, 3, "2", level="paid"), _event(4, 4, "6")], "3.json": [" "]}
    want = _contents(_loaded(spark, FIRST | corrected))
    for _ in range(2):
        corrections.replace_log_files(wh, _lines(spark, corrected), KEYS)
        assert _contents(wh) == want
        now = _ids(wh)
        assert {play: now[play] for play in ids.keys() & now} == {play: ids[play] for play in ids.keys() & now}
        assert len(set(now.values())) == len(now) and not set(ids.values()) & {now[p] for p in now.keys() - ids}


def test_erased_listeners_leave_no_trace(spark):
    wh = _loaded(spark, FIRST)
    before = _contents(wh)
    gone = spark.createDataFrame([(1,), (3,), (5,), (99,), (1,)], "user_id int")
    kept = {f: [raw for raw in raws if json.loads(raw)["userId"] not in ("1", "3", "5")] for f, raws in FIRST.items()}
    removed = {r.table_name: (r.removed, r.n) for r in corrections.erase_listeners(wh, gone).collect()}
    want = _contents(_loaded(spark, kept))
    assert _contents(wh) == want
    assert removed == {t: (sum(before[t].values()) - sum(want[t].values()), sum(want[t].values())) for t in want}
    for table in ("staging_events", "songplays", "users"):
        path = spark.sql(f"DESCRIBE FORMATTED {wh.name(table)}").where("col_name = 'Location'").first().data_type
        files = glob.glob(path.removeprefix("file:") + "/**/*.parquet", recursive=True)
        assert spark.read.parquet(*files).where("user_id IN (1, 3, 5)").isEmpty()
    assert {r.removed for r in corrections.erase_listeners(wh, gone).collect()} == {0}


def _plays(spark, low, high):
    n = F.col("id").cast("int")
    return spark.range(low, high).select(
        n.alias("songplay_id"), start_time(F.lit(START) + F.when(n % 4 > 0, DAY).otherwise(0) + n * 1000).alias("start_time"),
        n.alias("user_id"), F.lit("free"), F.lit("S1"), F.lit("A1"), n, F.lit("X"), F.lit("UA"),
    ).toDF(*SONGPLAYS.names)


def test_stored_tables_and_large_corrections_are_not_sent_to_every_task(spark, monkeypatch):
    """Both look small in compressed files, so the planner alone would gather them in the driver."""
    wh = _loaded(spark, FIRST)
    times = wh.table("times").limit(2).checkpoint()
    lacking = missing_rows(times.unionByName(times), wh.table("times"))
    ids = wh.table("songplays").select("songplay_id").checkpoint()
    sent = lambda df: "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
    assert not sent(lacking) and lacking.isEmpty()
    assert not sent(corrections._unused_times(wh, times)) and corrections._unused_times(wh, times).isEmpty()
    assert "merge" not in join_side(ids)._jdf.queryExecution().logical().toString()
    monkeypatch.setattr("starload.plans.tables.MOST_SENT", 1)
    assert not sent(wh.table("songplays").join(join_side(ids), "songplay_id", "left_anti"))


def test_erased_plays_are_found_by_their_listener(spark, monkeypatch):
    """A listener has many plays; looking for each by its id would shuffle all plays that stay."""
    wh, sides = _loaded(spark, FIRST), []
    monkeypatch.setattr("starload.plans.tables.join_side", lambda rows: sides.append(rows.columns) or rows)
    user = wh.table("songplays").select("user_id").limit(1).checkpoint()
    corrections.erase_listeners(wh, user)
    assert ["user_id"] in sides and ["songplay_id"] not in sides
    assert wh.table("songplays").join(user, "user_id").isEmpty()

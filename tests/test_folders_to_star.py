"""The whole load from nested folders of JSON files, the play details, and joins with replicated dimensions."""

from starload.jobs import reports
from starload.jobs.star import SONGPLAY_TUPLES_SQL
from starload.operators.star import build_users
from starload.plans.tables import Warehouse, write_replicated
from starload.sources.files import read_document_files, read_log_files
from tests.conftest import bag, duck


def test_play_details_match_sql(spark, sf0001):
    sql = f"""
    WITH p AS ({SONGPLAY_TUPLES_SQL}),
    u AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE user_id IS NOT NULL),
    s AS (SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue WHERE song_id IS NOT NULL),
    a AS (SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
          FROM song_catalogue WHERE artist_id IS NOT NULL)
    SELECT p.start_time, p.user_id, u.first_name, u.last_name, u.level, p.song_id, s.title, p.artist_id, a.artist_name,
           hour(p.start_time), dayofweek(p.start_time) + 1
    FROM p LEFT JOIN u USING (user_id) LEFT JOIN s USING (song_id) LEFT JOIN a ON p.artist_id = a.artist_id
    """
    got = reports.songplay_details(spark, sf0001).drop("songplay_id")
    assert bag(got.collect()) == bag(duck(sf0001).execute(sql).fetchall())


def test_a_fact_join_broadcasts_a_replicated_dimension(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/listen_events.parquet")
    wh = Warehouse(spark)
    write_replicated(build_users(events), wh, "users_small", "user_id")
    joined = events.join(spark.table(wh.name("users_small")), "user_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

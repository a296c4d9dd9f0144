"""Report jobs over a folder of input tables (``listen_events``, ``song_catalogue``).

Star reports group the song-play fact as built from the inputs; they use the
distinct play tuples directly, since none of them reads ``songplay_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.star import SONGPLAY_TUPLES_SQL
from starload.operators import activity, graph, reports, star
from starload.plans.history import merge_level_history
from starload.plans.tables import Warehouse
from starload.plans.upsert import read_current_users, upsert_current_users
from starload.session import read_input


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "listen_events")


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "song_catalogue")


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.songplay_tuples(_events(spark, folder), _songs(spark, folder))


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and users per (page, auth)."""
    return activity.page_counts(_events(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners per UTC date."""
    return activity.daily_active_users(_events(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per UTC date."""
    return activity.approx_daily_listeners(_events(spark, folder))


def new_listeners_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners per date of their first event."""
    return activity.new_listeners_by_day(_events(spark, folder))


def error_events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events, 404 errors and error share."""
    return activity.error_events_by_day(_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listening session."""
    return activity.session_summary(_events(spark, folder))


def listening_time_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and seconds listened per listener."""
    return activity.listening_time_by_user(_events(spark, folder))


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions split after 30 idle minutes, compared with the logged session ids."""
    return activity.session_gaps(_events(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners of each first week who come back in each later week."""
    return activity.weekly_retention(_events(spark, folder))


def cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """First cancellation confirmation per listener."""
    return activity.cancellations(_events(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of play lengths."""
    return activity.approx_length_quantiles(_events(spark, folder))


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Free and paid periods of each listener, merged into a stored history."""
    warehouse, events = Warehouse(spark), _events(spark, folder)
    merge_level_history(warehouse, events, events)
    return warehouse.table("level_history")


def upgrades_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily upgrades to paid and downgrades to free."""
    return activity.upgrades_by_day(activity.level_periods(_events(spark, folder)))


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids grouped through shared names."""
    return graph.artist_identity_groups(_songs(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs."""
    return reports.top_played(_fact(spark, folder), "song_id")


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists."""
    return reports.top_played(_fact(spark, folder), "artist_id")


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs with at least one percent of all fact rows."""
    return reports.heavy_hitters(_fact(spark, folder), "song_id", 0.01)


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per artist."""
    return reports.artist_reach(_fact(spark, folder))


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per hour of day."""
    return reports.plays_by_hour(_fact(spark, folder))


def plays_by_weekday_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per weekday and level."""
    return reports.plays_by_weekday_level(_fact(spark, folder))


def daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays by level, with listeners."""
    return reports.daily_plays(_fact(spark, folder))


def user_play_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: plays, distinct songs, first and last play."""
    return reports.user_play_stats(_fact(spark, folder))


def plays_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per listener location."""
    return reports.plays_by_location(_fact(spark, folder))


def repeat_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Listener and song pairs played at least twice."""
    return reports.repeat_listens(_fact(spark, folder))


def songs_never_played(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids of the song dimension with no play."""
    return reports.songs_never_played(star.build_songs(_songs(spark, folder)), _fact(spark, folder))


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Reported songs without a catalogue match, with play counts."""
    return reports.unmatched_plays(_events(spark, folder), _songs(spark, folder))


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of plays that match the catalogue."""
    return reports.match_rate_by_day(_events(spark, folder), _songs(spark, folder))


def catalogue_match_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Missed plays that match the catalogue when case, trailing blanks and Unicode form are ignored."""
    return reports.catalogue_match_variants(_events(spark, folder), _songs(spark, folder))


def songplay_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each play joined to its user, song, artist and time rows."""
    events, songs = _events(spark, folder), _songs(spark, folder)
    return reports.songplay_details(
        star.build_songplays(events, songs), star.build_users(events), star.build_songs(songs),
        star.build_artists(songs), star.build_times(events),
    )


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listener, merged into a users table."""
    warehouse = Warehouse(spark)
    current = activity.current_users(_events(spark, folder))
    upsert_current_users(warehouse, current)
    # A second merge of the same rows must change nothing.
    upsert_current_users(warehouse, current)
    return read_current_users(warehouse)


# Reference SQL (DuckDB) over the input tables, as views named after them -----

SONGPLAY_TUPLES_CTE = f"WITH songplays AS ({SONGPLAY_TUPLES_SQL})"

SESSION_GAPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS begun FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(begun) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM b),
l AS (SELECT user_id, session_id FROM s WHERE session_id IS NOT NULL GROUP BY user_id, session_id HAVING count(DISTINCT k) > 1)
SELECT s.user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(DISTINCT s.session_id) AS logged_sessions, count(DISTINCT l.session_id) AS split_sessions
FROM s LEFT JOIN l ON s.user_id = l.user_id AND s.session_id = l.session_id GROUP BY s.user_id, k
"""

WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners, any_value(cohort_size)
FROM w JOIN c USING (user_id) JOIN z USING (cohort_week) GROUP BY cohort_week, week
"""

PAGE_COUNTS_SQL = """
SELECT page, auth, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY page, auth
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS activity_date, count(DISTINCT user_id) AS users
FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

NEW_LISTENERS_BY_DAY_SQL = """
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS first_date, count(*) AS listeners
FROM (SELECT user_id, min(ts) AS first_ts FROM listen_events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id)
GROUP BY 1
"""

ERROR_EVENTS_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM listen_events) WHERE ts IS NOT NULL GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, user_id, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms
FROM (SELECT DISTINCT * FROM listen_events)
WHERE ts IS NOT NULL AND session_id IS NOT NULL GROUP BY session_id, user_id
"""

LISTENING_TIME_BY_USER_SQL = """
SELECT user_id, count(*) AS plays, CAST(sum(CAST(length AS DECIMAL(38,10))) AS DOUBLE) AS seconds
FROM (SELECT DISTINCT * FROM listen_events)
WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY user_id
"""

CANCELLATIONS_SQL = """
SELECT user_id, ts AS first_cancel_ts, level FROM (
  SELECT user_id, ts, level, row_number() OVER (
    PARTITION BY user_id ORDER BY ts ASC NULLS LAST, CASE WHEN level = 'paid' THEN 0 ELSE 1 END, level NULLS FIRST
  ) AS rn
  FROM listen_events WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL
) WHERE rn = 1
"""

LEVEL_PERIODS_CTE = """
WITH r AS (
  SELECT DISTINCT user_id, ts, level FROM listen_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), o AS (
  SELECT *, CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END AS rk,
         lag(level) OVER (PARTITION BY user_id
                          ORDER BY ts, CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level) AS prev
  FROM r
), s AS (
  SELECT user_id, level, ts AS valid_from, rk FROM o WHERE prev IS NULL OR prev <> level
), periods AS (
  SELECT user_id, level, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, rk, level) AS valid_to, rk
  FROM s
)
"""

USER_LEVEL_HISTORY_SQL = LEVEL_PERIODS_CTE + "SELECT user_id, level, valid_from, valid_to FROM periods"

UPGRADES_BY_DAY_SQL = LEVEL_PERIODS_CTE + """
, changes AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, rk, level) AS prev FROM periods
)
SELECT CAST(make_timestamp(valid_from * 1000) AS DATE) AS change_date,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM changes WHERE prev IS NOT NULL GROUP BY 1
"""

UPSERT_USERS_SQL = """
SELECT user_id, first_name, last_name, gender, level, ts AS updated_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC,
      CASE level WHEN 'paid' THEN 2 WHEN 'free' THEN 1 ELSE 0 END DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST
  ) AS rn
  FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
) WHERE rn = 1
"""

ARTIST_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT artist_id, artist_name FROM song_catalogue
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst FROM e a JOIN e b ON a.artist_name = b.artist_name
), reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
)
SELECT src AS artist_id, min(dst) AS group_id FROM reach GROUP BY src
"""


def _top_sql(key: str) -> str:
    return SONGPLAY_TUPLES_CTE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY plays DESC, {key}) AS INTEGER) AS rank, {key}, plays
  FROM (SELECT {key}, count(*) AS plays FROM songplays WHERE {key} IS NOT NULL GROUP BY {key})
) WHERE rank <= 10
"""


TOP_SONGS_SQL = _top_sql("song_id")
TOP_ARTISTS_SQL = _top_sql("artist_id")

ARTIST_REACH_SQL = SONGPLAY_TUPLES_CTE + """
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

PLAYS_BY_HOUR_SQL = SONGPLAY_TUPLES_CTE + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY 1
"""

PLAYS_BY_WEEKDAY_LEVEL_SQL = SONGPLAY_TUPLES_CTE + """
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, level, count(*) AS plays
FROM songplays GROUP BY 1, 2
"""

DAILY_PLAYS_SQL = SONGPLAY_TUPLES_CTE + """
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY 1
"""

USER_PLAY_STATS_SQL = SONGPLAY_TUPLES_CTE + """
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM songplays WHERE user_id IS NOT NULL GROUP BY user_id
"""

PLAYS_BY_LOCATION_SQL = SONGPLAY_TUPLES_CTE + """
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM songplays GROUP BY location
"""

REPEAT_LISTENS_SQL = SONGPLAY_TUPLES_CTE + """
SELECT user_id, song_id, count(*) AS plays FROM songplays
WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id HAVING count(*) >= 2
"""

SONGS_NEVER_PLAYED_SQL = SONGPLAY_TUPLES_CTE + """
SELECT DISTINCT song_id FROM song_catalogue
WHERE song_id IS NOT NULL
  AND song_id NOT IN (SELECT song_id FROM songplays WHERE song_id IS NOT NULL)
"""

UNMATCHED_PLAYS_SQL = """
SELECT song, artist, count(*) AS plays FROM listen_events e
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY song, artist
"""

MATCH_RATE_BY_DAY_SQL = """
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate
FROM (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
         EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = e.song AND s.artist_name = e.artist) AS matched
  FROM listen_events e WHERE page = 'NextSong' AND ts IS NOT NULL
) GROUP BY play_date
"""

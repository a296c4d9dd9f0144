"""Star-schema jobs over a folder of input tables.

Each job takes a session and the folder holding the Parquet inputs, where
``listen_events`` has the staging_events columns and ``song_catalogue`` the
staging_songs columns, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import star
from starload.plans import etl
from starload.plans.tables import Warehouse, append_rows
from starload.schemas import SPECS
from starload.session import read_input


def inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "listen_events"), read_input(spark, folder, "song_catalogue")


def _appended(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``table`` of a fresh database, and read the table back."""
    wh = Warehouse(spark)
    wh.create_table(SPECS[table])
    append_rows(rows, wh, table)
    return wh.table(table)


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The song-play fact, appended to an empty table: ids 0 to n-1."""
    events, songs = inputs(spark, folder)
    wh = Warehouse(spark)
    wh.create_table(SPECS["songplays"])
    etl.append_songplays(wh, star.songplay_tuples(events, songs))
    return wh.table("songplays")


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension: distinct listener tuples, level included."""
    return _appended(spark, "users", star.build_users(read_input(spark, folder, "listen_events")))


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The song dimension: distinct song tuples of catalogue rows with a song id."""
    return _appended(spark, "songs", star.build_songs(read_input(spark, folder, "song_catalogue")))


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The artist dimension: distinct artist tuples of catalogue rows with an artist id."""
    return _appended(spark, "artists", star.build_artists(read_input(spark, folder, "song_catalogue")))


def build_times(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension: one row per distinct event second."""
    return _appended(spark, "times", star.build_times(read_input(spark, folder, "listen_events")))


def match_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each play with every catalogue match, or one row of null ids when none."""
    events, songs = inputs(spark, folder)
    return star.match_songs(star.filter_plays(events), songs).select(
        "ts", "user_id", "session_id", "item_in_session", "song", "artist", "song_id", "artist_id"
    )


# Reference SQL (DuckDB) over the input tables, as views named after them -----

# The song-play fact without ids: distinct play tuples, seconds truncated.
SONGPLAY_TUPLES_SQL = """
SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.user_id, e.level,
       s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM listen_events e LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

BUILD_USERS_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE user_id IS NOT NULL
"""

BUILD_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalogue WHERE song_id IS NOT NULL
"""

BUILD_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS lattitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalogue WHERE artist_id IS NOT NULL
"""

# One row per distinct event second; DuckDB counts weekdays from Sunday 0.
BUILD_TIMES_SQL = """
WITH s AS (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events WHERE ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM s
"""

MATCH_SONGS_SQL = """
SELECT e.ts, e.user_id, e.session_id, e.item_in_session, e.song, e.artist, s.song_id, s.artist_id
FROM listen_events e LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

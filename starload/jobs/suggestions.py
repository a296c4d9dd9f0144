"""Jobs that learn from what listeners do, over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.star import inputs
from starload.operators import churn, star, suggestions
from starload.session import read_input, scratch_root

# Models learn from what happened before this time: 2018-11-21 00:00 UTC.
LEARN_BEFORE_MS = 1542758400000


def related_songs(spark: SparkSession, folder: str) -> DataFrame:
    """For each song, the ten songs most often heard in the same session."""
    return suggestions.related_songs(read_input(spark, folder, "listen_events"))


def recommend_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Ten songs for every listener, none heard before, learned from plays before a cut."""
    events, songs = inputs(spark, folder)
    scratch_root(spark)
    plays = star.songplay_tuples(events.where(F.col("ts") < LEARN_BEFORE_MS), songs)
    return suggestions.recommend_songs(plays.select("user_id", "song_id").dropna())


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener's risk of cancelling after a cut, from what they did before it."""
    scratch_root(spark)
    return churn.churn_scores(read_input(spark, folder, "listen_events"), LEARN_BEFORE_MS)


# Reference SQL (DuckDB) over the input tables, as views named after them -----

RELATED_SONGS_SQL = """
WITH plays AS (SELECT DISTINCT session_id, user_id, artist, song FROM listen_events
               WHERE page = 'NextSong' AND session_id IS NOT NULL AND user_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL),
pairs AS (SELECT a.artist, a.song, b.artist AS related_artist, b.song AS related_song, count(*) AS sessions
          FROM plays a JOIN plays b USING (session_id, user_id) WHERE (a.artist, a.song) <> (b.artist, b.song) GROUP BY ALL)
SELECT artist, song, CAST(rank AS INTEGER) AS rank, related_artist, related_song, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, related_artist, related_song) AS rank FROM pairs)
WHERE rank <= 10
"""

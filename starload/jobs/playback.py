"""Playback reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.resolved import RESOLVED_STAR_SQL
from starload.jobs.star import inputs
from starload.operators import playback
from starload.operators.graph import artist_identity_groups
from starload.operators.resolved import resolved_plays
from starload.session import read_input


def song_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Per song, the plays that another play cut short."""
    return playback.song_skips(read_input(spark, folder, "listen_events"))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The most songs playing at one moment of each hour."""
    return playback.peak_concurrent_plays(read_input(spark, folder, "listen_events"))


def artist_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's subscription money by artist, over plays matched to one song each."""
    events, songs = inputs(spark, folder)
    return playback.artist_payouts(resolved_plays(events, songs, artist_identity_groups(songs)))


# Reference SQL (DuckDB) over the input tables, as views named after them -----

SONG_SKIPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND session_id IS NOT NULL),
n AS (SELECT *, (SELECT min(o.ts) FROM p o WHERE o.session_id = p.session_id AND o.user_id IS NOT DISTINCT FROM p.user_id
                 AND o.ts > p.ts) AS next FROM p)
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE next < ts + 1000 * CAST(trunc(length) AS BIGINT)) AS skipped,
       skipped / plays AS skip_rate
FROM n WHERE length IS NOT NULL AND next IS NOT NULL GROUP BY artist, song
"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT ts AS a, ts + 1000 * CAST(trunc(length) AS BIGINT) AS b FROM (SELECT DISTINCT * FROM listen_events)
           WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1),
moments AS (SELECT a AS t FROM p UNION
            SELECT unnest(range(a - a % 3600000 + 3600000, b, 3600000)) FROM p),
running AS (SELECT t, count(*) AS n FROM moments JOIN p ON a <= t AND t < b GROUP BY t)
SELECT make_timestamp((t - t % 3600000) * 1000) AS window_start, max(n) AS peak, arg_min(t, (-n, t)) AS peak_ts
FROM running GROUP BY window_start
"""

ARTIST_PAYOUTS_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id FROM ({RESOLVED_STAR_SQL})
           WHERE level = 'paid' AND user_id IS NOT NULL),
n AS (SELECT *, 1 / count(*) OVER (PARTITION BY month, user_id) AS part FROM p)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(part) AS payout
FROM n GROUP BY month, artist_id
"""

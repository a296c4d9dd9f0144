"""Jobs that resolve repeated keys, over a folder of input tables (``listen_events``, ``song_catalogue``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.reports import ARTIST_IDENTITY_GROUPS_SQL
from starload.jobs.star import inputs
from starload.operators.graph import artist_identity_groups
from starload.operators.resolved import resolved_artists
from starload.plans.resolved import load_resolved_star
from starload.plans.tables import Warehouse


def artist_dimension_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """One artist row per identity group, with its most frequent name and place."""
    _, songs = inputs(spark, folder)
    return resolved_artists(songs, artist_identity_groups(songs))


def resolved_star(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a star with unique keys: one row per play, matched to its nearest song."""
    warehouse = Warehouse(spark)
    warehouse.reset()
    load_resolved_star(warehouse, *inputs(spark, folder))
    return warehouse.table("songplays")


# Reference SQL (DuckDB) over the input tables, as views named after them -----

ARTIST_DIMENSION_RESOLVED_SQL = f"""
WITH g AS ({ARTIST_IDENTITY_GROUPS_SQL}),
r AS (SELECT g.group_id, c.artist_name AS name, c.artist_location AS location, trunc(c.artist_latitude) AS lat,
             trunc(c.artist_longitude) AS lon
      FROM (SELECT DISTINCT * FROM song_catalogue) c JOIN g USING (artist_id) WHERE c.artist_name IS NOT NULL),
names AS (SELECT group_id, name, row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, name) AS place
          FROM r GROUP BY group_id, name),
places AS (SELECT group_id, location, lat, lon, row_number() OVER (
             PARTITION BY group_id ORDER BY coalesce(location, '') = '', count(*) DESC, location NULLS LAST, lat NULLS LAST,
             lon NULLS LAST) AS place
           FROM r GROUP BY group_id, location, lat, lon)
SELECT n.group_id AS artist_id, n.name, p.location, p.lat AS lattitude, p.lon AS longitude
FROM names n JOIN places p USING (group_id) WHERE n.place = 1 AND p.place = 1
"""

# All columns but the id, which may fall on any row.
RESOLVED_STAR_SQL = f"""
WITH g AS ({ARTIST_IDENTITY_GROUPS_SQL}),
plays AS (SELECT row_number() OVER () AS play, * FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)),
matched AS (
  SELECT p.*, c.song_id, c.artist_id, row_number() OVER (
    PARTITION BY play ORDER BY abs(c.duration - p.length) NULLS LAST, c.song_id, c.artist_id) AS place
  FROM plays p LEFT JOIN song_catalogue c
    ON c.title = p.song AND c.artist_name = p.artist AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL)
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, user_id, level, song_id, g.group_id AS artist_id, session_id,
       location, user_agent
FROM matched LEFT JOIN g USING (artist_id) WHERE place = 1
"""

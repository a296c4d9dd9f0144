"""Loading, table and quality jobs over a folder of input tables.

The raw delivery arrives as tables shaped like the files: ``log_lines``
(``file, line_no, raw``: one row per line of a daily log file), ``song_docs``
(``file, body``: one row per catalogue file) and ``log_jsonpaths`` (the path
list). The typed delivery, ``listen_events`` and ``song_catalogue``, stands in
for already staged tables. Jobs that write create a fresh database under the
session's shared scratch folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.timeparts import utc_date
from starload.jobs.star import SONGPLAY_TUPLES_SQL
from starload.operators import constraints, star
from starload.operators.identity import assign_identity
from starload.plans import etl
from starload.plans.tables import Warehouse, append_rows as append_to, write_colocated as colocate
from starload.plans.tables import clear_table as truncate, copy_table as ctas, write_replicated as replicate
from starload.plans.tables import scan_table as scan
from starload.schemas import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from starload.session import read_input
from starload.sources import extract, profile, records

SAMPLE_EVENTS = replace(
    STAGING_EVENTS,
    name="sample_events",
    columns=tuple((c, "timestamp_ntz" if c == "ts" else k) for c, k in STAGING_EVENTS.columns),
)


def _raw(spark: SparkSession, folder: str):
    lines = read_input(spark, folder, "log_lines")
    keys = extract.read_jsonpaths(read_input(spark, folder, "log_jsonpaths"))
    docs = read_input(spark, folder, "song_docs")
    return lines, keys, docs


def _typed(spark: SparkSession, folder: str):
    return read_input(spark, folder, "listen_events"), read_input(spark, folder, "song_catalogue")


def _input_table(spark: SparkSession, folder: str, name: str) -> str:
    """Register an input file as a table of a fresh database, in place and without copying it."""
    table = Warehouse(spark).name(name)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder.rstrip('/')}/{name}.parquet'")
    return table


# Framing and extraction ------------------------------------------------------

def scan_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank log line as a record, with its file."""
    return records.scan_log_records(read_input(spark, folder, "log_lines")).select("file", "raw")


def scan_song_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level object of every catalogue file, with its file."""
    return records.scan_song_documents(read_input(spark, folder, "song_docs"))


def load_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 event columns of each log record as text, through the path list."""
    lines, keys, _ = _raw(spark, folder)
    return extract.load_json_paths(records.spread(records.scan_log_records(lines)), keys)


def load_json_auto(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 catalogue columns of each song object as text, by key name."""
    return extract.load_json_auto(records.spread(records.scan_song_documents(read_input(spark, folder, "song_docs"))))


def late_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: records, records dated before the file's day, and the largest delay in days."""
    recs = records.spread(records.scan_log_records(read_input(spark, folder, "log_lines")))
    parsed = recs.select("file", "raw", F.from_json("raw", extract.text_schema(["ts"])).alias("_j"))
    ts_text = extract.member_text(F.col("_j"), F.col("raw"), "ts")
    dated = parsed.select(
        "file",
        F.to_date(F.regexp_extract("file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)).alias("file_date"),
        utc_date(ts_text.try_cast("bigint")).alias("ts_date"),
    )
    return dated.groupBy("file", "file_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("ts_date") < F.col("file_date")).alias("late"),
        F.min("ts_date").alias("earliest"),
    ).select(
        "file", "file_date", "records", "late",
        F.greatest(F.coalesce(F.datediff("file_date", "earliest"), F.lit(0)), F.lit(0)).alias("max_days_late"),
    )


def profile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of both raw deliveries with the kinds of its values."""
    return profile.profile_deliveries(*_raw(spark, folder))


# Staging --------------------------------------------------------------------

def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """staging_events read back after loading every log record into an empty table."""
    lines, keys, _ = _raw(spark, folder)
    wh = Warehouse(spark)
    wh.reset()
    etl.stage_events(wh, lines, keys)
    return wh.table("staging_events")


def stage_songs(spark: SparkSession, folder: str) -> DataFrame:
    """staging_songs read back after loading every song object into an empty table."""
    wh = Warehouse(spark)
    wh.reset()
    etl.stage_songs(wh, read_input(spark, folder, "song_docs"))
    return wh.table("staging_songs")


def sample_load_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Log records staged into a table whose ts is a timestamp read from epoch milliseconds."""
    lines, keys, _ = _raw(spark, folder)
    wh = Warehouse(spark)
    wh.create_tables()
    wh.create_table(SAMPLE_EVENTS)
    etl.stage_events(wh, lines, keys, epoch_millis=True, spec=SAMPLE_EVENTS)
    return wh.table(SAMPLE_EVENTS.name)


def load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that would fail staging, appended to a rejects table and read newest first."""
    lines, keys, docs = _raw(spark, folder)
    wh = Warehouse(spark)
    wh.create_tables()
    return etl.record_rejects(wh, etl.load_errors(lines, keys, docs))


# Tables ---------------------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored listen_events table, read whole by name."""
    return scan(spark, _input_table(spark, folder, "listen_events"))


def copy_table(spark: SparkSession, folder: str) -> DataFrame:
    """A new table created as a copy of song_catalogue, read back."""
    source = _input_table(spark, folder, "song_catalogue")
    wh = Warehouse(spark)
    return ctas(spark, source, wh.name("song_catalogue_copy"))


def clear_table(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of song_catalogue, cleared: its row count and column count afterwards."""
    source = _input_table(spark, folder, "song_catalogue")
    wh = Warehouse(spark)
    ctas(spark, source, wh.name("song_catalogue_copy"))
    cleared = truncate(spark, wh.name("song_catalogue_copy"))
    return cleared.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.lit(len(cleared.columns)).cast("int").alias("column_count")
    )


def write_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension stored sorted on user_id, read back in key order."""
    events, _ = _typed(spark, folder)
    return replicate(star.build_users(events), Warehouse(spark), "users_sorted", "user_id")


def write_colocated(spark: SparkSession, folder: str) -> DataFrame:
    """songplays and times bucketed on start_time, joined without a shuffle."""
    events, songs = _typed(spark, folder)
    wh = Warehouse(spark)
    names = colocate(
        wh, {"songplays": star.build_songplays(events, songs), "times": star.build_times(events)}, "start_time"
    )
    fact, times = spark.table(names["songplays"]), spark.table(names["times"])
    return fact.join(times, "start_time").select(
        "start_time", "user_id", "session_id", "song_id", "hour", "day", "week", "month", "year", "weekday"
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension appended by position to a users table already holding it once."""
    events, _ = _typed(spark, folder)
    wh = Warehouse(spark)
    wh.create_tables()
    rows = star.build_users(events)
    append_to(rows, wh, "users")
    append_to(rows, wh, "users")
    return wh.table("users")


# The job ----------------------------------------------------------------------

def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Star tables filled from the typed delivery after a reset: ``table_name, n``."""
    events, songs = _typed(spark, folder)
    wh = Warehouse(spark)
    wh.reset()
    etl.load_star(wh, events, songs)
    return constraints.row_counts(wh.tables([t.name for t in STAR_TABLES]))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job over the raw delivery: ``table_name, n`` for all seven tables."""
    lines, keys, docs = _raw(spark, folder)
    wh = Warehouse(spark)
    wh.reset()
    return etl.run_etl(wh, lines, keys, docs)


def rerun_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job run twice without a reset: every count doubles."""
    lines, keys, docs = _raw(spark, folder)
    wh = Warehouse(spark)
    wh.reset()
    etl.run_etl(wh, lines, keys, docs)
    return etl.run_etl(wh, lines, keys, docs)


MERGE_CUTOFF_MS = 1542240000000  # 2018-11-15 00:00 UTC


def merge_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """A fact loaded from events before a cutoff, then merged with the whole delivery."""
    events, songs = _typed(spark, folder)
    wh = Warehouse(spark)
    wh.reset()
    etl.append_songplays(wh, star.songplay_tuples(events.where(F.col("ts") < MERGE_CUTOFF_MS), songs))
    etl.merge_songplays(wh, events, songs)
    # Merging the same delivery again must add nothing.
    etl.merge_songplays(wh, events, songs)
    return wh.table("songplays")


# Quality ----------------------------------------------------------------------

def _built(events: DataFrame, songs: DataFrame, with_ids: bool = False) -> dict[str, DataFrame]:
    # Candidate rows before any guard: the reports describe what an insert would meet.
    fact = star.songplay_tuples(events, songs)
    if with_ids:
        fact = assign_identity(fact, "songplay_id")
    return {
        "staging_events": events,
        "staging_songs": songs,
        "songplays": fact,
        "users": star.build_users(events, guard=False),
        "songs": star.build_songs(songs, guard=False),
        "artists": star.build_artists(songs, guard=False),
        "times": star.build_times(events, guard=False),
    }


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name, n`` for the two staging tables and the five built star tables."""
    return constraints.row_counts(_built(*_typed(spark, folder)))


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per required star column, the candidate rows that would put a null into it."""
    tables = _built(*_typed(spark, folder))
    tables["songplays"] = tables["songplays"].withColumn("songplay_id", F.lit(0))
    return constraints.not_null_violations(tables, list(STAR_TABLES))


def enforce_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Per string column of the seven tables, the values over its byte width."""
    return constraints.width_violations(_built(*_typed(spark, folder)), list(ALL_TABLES))


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values found on more than one row of the star tables."""
    tables = _built(*_typed(spark, folder), with_ids=True)
    return constraints.audit_primary_keys(tables, list(STAR_TABLES))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts of the five declared foreign keys."""
    return constraints.audit_foreign_keys(_built(*_typed(spark, folder)))


def one(df: DataFrame, **aggs) -> DataFrame:
    return df.agg(*[v.alias(k) for k, v in aggs.items()])


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling a star load."""
    events, songs = _typed(spark, folder)
    t = _built(events, songs)
    count = F.count(F.lit(1))
    parts = [
        one(events, staged_events=count, staged_plays=F.count_if(F.col("page") == star.PLAY_PAGE)),
        one(songs, staged_songs=count),
        one(t["songplays"], songplays=count, no_song=F.count_if(F.col("song_id").isNull()),
            no_user=F.count_if(F.col("user_id").isNull())),
        one(t["users"], users=count),
        one(t["songs"], songs=count),
        one(t["artists"], artists=count),
        one(t["times"], times=count),
        one(t["users"].groupBy("user_id").count().where("count > 1"), repeated_user_keys=count),
        one(t["artists"].groupBy("artist_id").count().where("count > 1"), repeated_artist_keys=count),
    ]
    order = ["staged_events", "staged_songs", "staged_plays", "songplays", "users", "songs", "artists",
             "times", "no_song", "no_user", "repeated_user_keys", "repeated_artist_keys"]
    tall = None
    for p in parts:
        rows = p.unpivot([], p.columns, "metric", "n").select("metric", F.col("n").cast("bigint").alias("n"))
        tall = rows if tall is None else tall.unionByName(rows)
    wide = tall.groupBy().pivot("metric", order).agg(F.first("n"))
    return wide.select(*order)


# Reference SQL (DuckDB) over the input tables, as views named after them -----

SCAN_LOG_RECORDS_SQL = r"""
SELECT file, raw FROM (
  SELECT file, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS raw FROM log_lines
) WHERE raw <> ''
"""

# Top-level objects of a document, values nested at most two levels deep.
_DOC_OBJECT = r"""\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*\})*\}"""

SCAN_SONG_DOCUMENTS_SQL = f"""
SELECT file, unnest(regexp_extract_all(body, '{_DOC_OBJECT}')) AS raw FROM song_docs
"""

LATE_LOG_RECORDS_SQL = r"""
WITH rec AS (
  SELECT file, CAST(regexp_extract(file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_date,
         CAST(make_timestamp(TRY_CAST(json_extract_string(trim(raw, E' \t\r\n'), '$.ts') AS BIGINT) * 1000) AS DATE)
           AS ts_date
  FROM log_lines WHERE trim(raw, E' \t\r\n') <> ''
)
SELECT file, file_date, count(*) AS records, count(*) FILTER (WHERE ts_date < file_date) AS late,
       CAST(greatest(coalesce(date_diff('day', min(ts_date), file_date), 0), 0) AS INTEGER) AS max_days_late
FROM rec GROUP BY file, file_date
"""

# Records of both deliveries are valid JSON objects here, and so are all documents.
PROFILE_DELIVERIES_SQL = f"""
WITH records AS (
  SELECT 'log_data' AS delivery, file, trim(raw, E' \\t\\r\\n') AS raw FROM log_lines WHERE trim(raw, E' \\t\\r\\n') <> ''
  UNION ALL SELECT 'song_data', file, unnest(regexp_extract_all(body, '{_DOC_OBJECT}')) FROM song_docs
), staged AS (
  SELECT 'log_data' AS delivery, regexp_extract(unnest(json_extract_string(body, '$.jsonpaths[*]')), '[A-Za-z]+') AS key FROM log_jsonpaths
  UNION ALL SELECT 'song_data', unnest(string_split('{" ".join(STAGING_SONGS.names)}', ' '))
), present AS (
  SELECT delivery, file, raw, key, json_type(raw, '$."' || key || '"') AS type FROM (SELECT *, unnest(json_keys(raw)) AS key FROM records)
), kinds AS (
  SELECT delivery, key, file, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind FROM present
  UNION ALL SELECT r.delivery, s.key, r.file, 'missing' FROM records r JOIN staged s USING (delivery)
  WHERE NOT list_contains(json_keys(r.raw), s.key)
)
SELECT delivery, key, kind, count(*) AS records, min(file) AS first_file, (delivery, key) IN (SELECT (delivery, key) FROM staged) AS staged
FROM kinds GROUP BY delivery, key, kind
"""

SCAN_TABLE_SQL = "SELECT * FROM listen_events"
COPY_TABLE_SQL = "SELECT * FROM song_catalogue"
CLEAR_TABLE_SQL = "SELECT CAST(0 AS BIGINT) AS n, 10 AS column_count"

_USERS = "SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE user_id IS NOT NULL"
APPEND_ROWS_SQL = f"SELECT * FROM ({_USERS}) UNION ALL SELECT * FROM ({_USERS})"
WRITE_REPLICATED_SQL = f"SELECT * FROM ({_USERS}) ORDER BY user_id"

_TIMES = """
SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events WHERE ts IS NOT NULL
"""

WRITE_COLOCATED_SQL = f"""
SELECT p.start_time, p.user_id, p.session_id, p.song_id,
       CAST(hour(p.start_time) AS INTEGER) AS hour, CAST(day(p.start_time) AS INTEGER) AS day,
       CAST(weekofyear(p.start_time) AS INTEGER) AS week, CAST(month(p.start_time) AS INTEGER) AS month,
       CAST(year(p.start_time) AS INTEGER) AS year, CAST(dayofweek(p.start_time) + 1 AS INTEGER) AS weekday
FROM ({SONGPLAY_TUPLES_SQL}) p
"""

_STAR_COUNTS = f"""
SELECT 'songplays' AS table_name, (SELECT count(*) FROM ({SONGPLAY_TUPLES_SQL})) AS n
UNION ALL SELECT 'users', (SELECT count(*) FROM ({_USERS}))
UNION ALL SELECT 'songs', (SELECT count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue WHERE song_id IS NOT NULL))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
  FROM song_catalogue WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'times', (SELECT count(*) FROM ({_TIMES}))
"""

LOAD_STAR_SQL = _STAR_COUNTS

ROW_COUNTS_SQL = f"""
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM listen_events) AS n
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_catalogue)
UNION ALL {_STAR_COUNTS}
"""

LOAD_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM listen_events) AS staged_events,
       (SELECT count(*) FROM song_catalogue) AS staged_songs,
       (SELECT count(*) FROM listen_events WHERE page = 'NextSong') AS staged_plays,
       (SELECT count(*) FROM ({SONGPLAY_TUPLES_SQL})) AS songplays,
       (SELECT count(*) FROM ({_USERS})) AS users,
       (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, trunc(duration)
                              FROM song_catalogue WHERE song_id IS NOT NULL)) AS songs,
       (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude),
                              trunc(artist_longitude) FROM song_catalogue WHERE artist_id IS NOT NULL)) AS artists,
       (SELECT count(*) FROM ({_TIMES})) AS times,
       (SELECT count(*) FROM ({SONGPLAY_TUPLES_SQL}) WHERE song_id IS NULL) AS no_song,
       (SELECT count(*) FROM ({SONGPLAY_TUPLES_SQL}) WHERE user_id IS NULL) AS no_user,
       (SELECT count(*) FROM (SELECT user_id FROM ({_USERS}) GROUP BY user_id HAVING count(*) > 1))
         AS repeated_user_keys,
       (SELECT count(*) FROM (SELECT artist_id FROM (
          SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
          FROM song_catalogue WHERE artist_id IS NOT NULL) GROUP BY artist_id HAVING count(*) > 1))
         AS repeated_artist_keys
"""

AUDIT_FOREIGN_KEYS_SQL = f"""
WITH p AS ({SONGPLAY_TUPLES_SQL}), u AS ({_USERS}),
s AS (SELECT DISTINCT song_id, artist_id FROM song_catalogue WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id FROM song_catalogue WHERE artist_id IS NOT NULL),
t AS ({_TIMES})
SELECT 'fk_start_time_log' AS constraint_name,
       (SELECT count(*) FROM p WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t)) AS orphans
UNION ALL SELECT 'fk_user_log',
       (SELECT count(*) FROM p WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'fk_song_log',
       (SELECT count(*) FROM p WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s))
UNION ALL SELECT 'fk_artist_log',
       (SELECT count(*) FROM p WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a))
UNION ALL SELECT 'fk_artist_song',
       (SELECT count(*) FROM s WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a))
"""

AUDIT_PRIMARY_KEYS_SQL = f"""
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n
FROM ({_USERS}) GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue WHERE song_id IS NOT NULL)
GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
  FROM song_catalogue WHERE artist_id IS NOT NULL)
GROUP BY artist_id HAVING count(*) > 1
"""

ENFORCE_NOT_NULL_SQL = f"""
WITH p AS ({SONGPLAY_TUPLES_SQL}), u AS ({_USERS}),
s AS (SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
      FROM song_catalogue WHERE artist_id IS NOT NULL),
t AS ({_TIMES})
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM p
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM u
UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM u
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM s
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM s
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE artist_name IS NULL) FROM a
UNION ALL SELECT 'times', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'times', 'hour', 0 UNION ALL SELECT 'times', 'day', 0 UNION ALL SELECT 'times', 'week', 0
UNION ALL SELECT 'times', 'month', 0 UNION ALL SELECT 'times', 'year', 0 UNION ALL SELECT 'times', 'weekday', 0
"""

# Staged records of the raw delivery: trimmed lines, and top-level objects of each document.
STAGED_RECORDS_SQL = r"""
WITH rec AS (
  SELECT trim(raw, E' \t\r\n') AS r FROM log_lines WHERE trim(raw, E' \t\r\n') <> ''
), ev AS (
  SELECT json_extract_string(r, '$.artist') AS artist, json_extract_string(r, '$.firstName') AS first_name,
         json_extract_string(r, '$.lastName') AS last_name, json_extract_string(r, '$.gender') AS gender,
         json_extract_string(r, '$.level') AS level, json_extract_string(r, '$.location') AS location,
         json_extract_string(r, '$.page') AS page, json_extract_string(r, '$.song') AS song,
         json_extract_string(r, '$.userAgent') AS user_agent,
         TRY_CAST(json_extract_string(r, '$.sessionId') AS INTEGER) AS session_id,
         TRY_CAST(json_extract_string(r, '$.ts') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(r, '$.userId') AS INTEGER) AS user_id
  FROM rec
), obj AS (
  SELECT unnest(regexp_extract_all(body, 'OBJECT')) AS o FROM song_docs
), sg AS (
  SELECT json_extract_string(o, '$.artist_id') AS artist_id, json_extract_string(o, '$.artist_name') AS artist_name,
         json_extract_string(o, '$.artist_location') AS artist_location,
         json_extract_string(o, '$.song_id') AS song_id, json_extract_string(o, '$.title') AS title,
         trunc(TRY_CAST(json_extract_string(o, '$.artist_latitude') AS DOUBLE)) AS lat,
         trunc(TRY_CAST(json_extract_string(o, '$.artist_longitude') AS DOUBLE)) AS lon,
         trunc(TRY_CAST(json_extract_string(o, '$.duration') AS DOUBLE)) AS duration,
         TRY_CAST(json_extract_string(o, '$.year') AS INTEGER) AS year
  FROM obj
)
""".replace("OBJECT", _DOC_OBJECT)

_RAW_COUNTS = """
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM ev) AS n
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM sg)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM (
  SELECT DISTINCT e.ts // 1000, e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
  FROM ev e LEFT JOIN sg s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'))
UNION ALL SELECT 'users', (SELECT count(*) FROM (
  SELECT DISTINCT user_id, first_name, last_name, gender, level FROM ev WHERE user_id IS NOT NULL))
UNION ALL SELECT 'songs', (SELECT count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM sg WHERE song_id IS NOT NULL))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, lat, lon FROM sg WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'times', (SELECT count(*) FROM (SELECT DISTINCT ts // 1000 FROM ev WHERE ts IS NOT NULL))
"""

RUN_ETL_SQL = STAGED_RECORDS_SQL + _RAW_COUNTS
RERUN_ETL_SQL = STAGED_RECORDS_SQL + f"SELECT table_name, 2 * n AS n FROM ({_RAW_COUNTS})"

_WIDTH_SOURCES = {
    "staging_events": "listen_events",
    "staging_songs": "song_catalogue",
    "songplays": f"({SONGPLAY_TUPLES_SQL})",
    "users": f"({_USERS})",
    "songs": "(SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue"
             " WHERE song_id IS NOT NULL)",
    "artists": "(SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,"
               " trunc(artist_latitude), trunc(artist_longitude) FROM song_catalogue WHERE artist_id IS NOT NULL)",
}


def _widths_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        for column in spec.string_columns:
            width = spec.width(column)
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{column}' AS column_name, {width} AS max_bytes,"
                f" count(*) FILTER (WHERE strlen({column}) > {width}) AS violations"
                f" FROM {_WIDTH_SOURCES[spec.name]}"
            )
    return "\nUNION ALL ".join(parts)


# Values longer in UTF-8 bytes than their column allows, per string column of the seven tables.
ENFORCE_WIDTHS_SQL = _widths_sql()

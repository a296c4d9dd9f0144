"""Star-schema transforms: the song-play fact and its four dimensions.

All five take staging-shaped DataFrames (``staging_events`` and
``staging_songs`` columns) and return rows in the target table's column order.
Duplicates are removed over whole rows with nulls equal, never by key, so a
listener seen as both free and paid keeps two user rows.

Required columns carry a guard that fails the job on a null (see
:mod:`starload.operators.constraints`); the guard runs wherever the rows are
produced in full, such as an insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.timeparts import calendar_fields, start_time
from starload.operators.constraints import enforce_not_null
from starload.schemas import ARTISTS, SONGPLAYS, SONGS, TIMES, USERS

PLAY_PAGE = "NextSong"

# The eight columns that identify a song play, in fact-table order.
PLAY_TUPLE = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
# Events whose plays one task compares to remove repeats; each play takes about 1 KB of memory there.
EVENTS_PER_TASK = 200_000


def filter_plays(events: DataFrame) -> DataFrame:
    """Events of the play page only."""
    return events.where(F.col("page") == PLAY_PAGE)


def _catalogue_keys(songs: DataFrame) -> DataFrame:
    # Only the match keys and the two ids travel to the join.
    return songs.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("song_id").alias("_song_id"),
        F.col("artist_id").alias("_artist_id"),
    )


def match_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join of plays to the catalogue on (song = title, artist = artist_name).

    Comparison is exact (binary collation); a null on either side matches
    nothing. Unmatched plays keep one row with null ids, and a play matching k
    catalogue rows gives k rows. The join strategy is left to the planner:
    the catalogue is broadcast only when its measured size is under the
    broadcast threshold, and adaptive execution splits skewed song keys.
    """
    cat = _catalogue_keys(songs)
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
    return plays.join(cat, cond, "left").drop("_title", "_artist_name").withColumnsRenamed(
        {"_song_id": "song_id", "_artist_id": "artist_id"}
    )


def songplay_tuples(events: DataFrame, songs: DataFrame, most: int | None = None) -> DataFrame:
    """Distinct play tuples to the second, without ids, in fact-column order.

    ``most`` is an upper bound for the number of events, where counting them would repeat costly work.
    """
    # The result is distinct, so repeated catalogue rows can go before they multiply plays.
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    matched = match_songs(filter_plays(events), catalogue)
    tuples = matched.select(
        start_time("ts").alias("start_time"),
        F.col("user_id").cast("int").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("session_id").cast("int").alias("session_id"),
        "location", "user_agent",
    )
    # Dealt out first: few plays repeat, so removing repeats while scanning would hold nearly all
    # rows of a well compressed file in one task's memory. The number of tasks follows the events:
    # adaptive execution would join tasks by compressed size, which says little about memory.
    size = events.count() if most is None else most
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-size // EVENTS_PER_TASK))
    return tuples.repartition(tasks, *PLAY_TUPLE).distinct()


def build_songplays(events: DataFrame, songs: DataFrame, start: int = 0) -> DataFrame:
    """The fact: distinct play tuples, each with a dense id from ``start``."""
    from starload.operators.identity import assign_identity

    tuples = enforce_not_null(songplay_tuples(events, songs), SONGPLAYS)
    return assign_identity(tuples, "songplay_id", start=start).select(*SONGPLAYS.names)


def build_users(events: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of events with a user id."""
    rows = (
        events.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").cast("int").alias("user_id"), "first_name", "last_name", "gender", "level")
        .distinct()
    )
    return enforce_not_null(rows, USERS) if guard else rows


def build_songs(songs: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of catalogue rows with a song id."""
    rows = (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                whole_part(F.col("duration")).alias("duration"))
        .distinct()
    )
    return enforce_not_null(rows, SONGS) if guard else rows


def build_artists(songs: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct artist tuples of catalogue rows with an artist id."""
    rows = (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            whole_part(F.col("artist_latitude")).alias("lattitude"),
            whole_part(F.col("artist_longitude")).alias("longitude"),
        )
        .distinct()
    )
    return enforce_not_null(rows, ARTISTS) if guard else rows


def build_times(events: DataFrame, guard: bool = True) -> DataFrame:
    """One row per distinct second with any event, plus six calendar fields.

    Seconds are deduplicated first, so only one column is shuffled; the
    calendar fields are computed once per distinct second afterwards.
    """
    seconds = events.where(F.col("ts").isNotNull()).select(start_time("ts").alias("start_time")).distinct()
    rows = seconds.select("start_time", *calendar_fields("start_time"))
    return enforce_not_null(rows, TIMES) if guard else rows


def whole_part(value):
    """Whole part of a number, truncated toward zero, as ``decimal(18,0)``.

    A plain cast to decimal rounds (152.9 would become 153), so integral
    division by one comes first.
    """
    return F.call_function("div", value.cast("decimal(38,18)"), F.lit(1)).cast("decimal(18,0)")

"""The batch job: stage both JSON deliveries, fill the star, count the rows.

Every step appends; nothing clears a table, so running the job twice without
:meth:`Warehouse.reset` doubles every table (ids keep growing from the current
maximum). Each load and insert is its own Spark job and commits alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.constraints import row_counts
from starload.operators.identity import assign_identity, next_id
from starload.functions.timeparts import start_time
from starload.operators.star import (
    PLAY_TUPLE, build_artists, build_songs, build_times, build_users, filter_plays, songplay_tuples,
)
from starload.plans.tables import LOAD_ID, Warehouse, append_rows, write_load
from starload.schemas import ALL_TABLES, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TableSpec
from starload.session import scratch_root, unique_name
from starload.sources.convert import check_records, fail_on_issues, issue_rows, rejected_rows
from starload.sources.extract import extract_members
from starload.sources.files import number_lines
from starload.sources.records import scan_log_records, scan_song_documents, spread


class LoadRejected(RuntimeError):
    """A load found records it cannot stage; they are listed in ``load_errors``."""


def _event_text(lines: DataFrame, keys: list[str]) -> DataFrame:
    records = spread(scan_log_records(lines))
    return extract_members(records, keys, STAGING_EVENTS.names, ["file", "line_no", "raw"], with_check=True)


def _song_text(documents: DataFrame) -> DataFrame:
    records = spread(scan_song_documents(documents))
    return extract_members(records, STAGING_SONGS.names, STAGING_SONGS.names, ["file", "raw"], with_check=True)


def checked_events(lines: DataFrame, keys: list[str], epoch_millis: bool = False) -> DataFrame:
    """Log records with typed staging columns and their blocking issues."""
    return check_records(
        _event_text(lines, keys), STAGING_EVENTS, ["file", "line_no", "raw"], ("ts",) if epoch_millis else ()
    )


def checked_songs(documents: DataFrame) -> DataFrame:
    """Song objects with typed staging columns and their blocking issues."""
    return check_records(_song_text(documents), STAGING_SONGS, ["file", "raw"])


def event_rejects(lines: DataFrame, keys: list[str], epoch_millis: bool = False, spec: TableSpec = STAGING_EVENTS):
    """Rejects of the log records, one row per blocked (record, column), with line numbers."""
    if "part_start" in lines.columns:
        lines = number_lines(lines)
    return rejected_rows(
        _event_text(lines, keys), spec, ["file", "line_no", "raw"], F.localtimestamp(),
        ("ts",) if epoch_millis else (),
    )


def song_rejects(documents: DataFrame) -> DataFrame:
    """Rejects of the song objects, one row per blocked (record, column)."""
    return rejected_rows(_song_text(documents), STAGING_SONGS, ["file", "raw"], F.localtimestamp())


def load_errors(lines: DataFrame | None, keys: list[str] | None, documents: DataFrame | None) -> DataFrame:
    """Every (record, column) that would block staging, in the rejects layout."""
    parts = []
    if lines is not None:
        parts.append(event_rejects(lines, keys))
    if documents is not None:
        parts.append(song_rejects(documents))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_rejects(warehouse: Warehouse, rejects: DataFrame) -> DataFrame:
    """Append rejects to the warehouse's ``load_errors`` table; read it newest first."""
    rejects.write.insertInto(warehouse.name("load_errors"))
    warehouse.refresh("load_errors")
    return warehouse.table("load_errors").orderBy(F.col("load_time").desc())


def explain_failure(warehouse: Warehouse, rejects: DataFrame, what: str, cause: Exception) -> None:
    """After a failed load, list its rejected records and raise :class:`LoadRejected`.

    Returns if this load has none: then something else failed, and ``cause`` tells what.
    """
    scratch_root(warehouse.spark)
    found = rejects.checkpoint()
    if not found.isEmpty():
        record_rejects(warehouse, found)
        raise LoadRejected(f"{what}: records rejected; see {warehouse.name('load_errors')}") from cause


def _load(warehouse: Warehouse, checked: DataFrame, spec: TableSpec, where: list[str], rejects, load_id: str | None = None) -> None:
    keep = tuple(c for c in checked.columns if c == LOAD_ID)
    try:
        write_load(fail_on_issues(checked, spec, where, keep), warehouse, spec.name, load_id or unique_name("load"))
    except Exception as exc:
        explain_failure(warehouse, rejects(), spec.name, exc)
        raise


def stage_events(
    warehouse: Warehouse, lines: DataFrame, keys: list[str], epoch_millis: bool = False,
    spec: TableSpec = STAGING_EVENTS, load_id: str | None = None,
) -> None:
    """Append every log record to ``spec`` (``staging_events``) through the path list, all or nothing.

    ``epoch_millis`` reads ``ts`` as epoch milliseconds into a timestamp column. A
    load that is repeated under one ``load_id`` counts once; without one, it adds rows.
    """
    _load(warehouse, checked_events(lines, keys, epoch_millis), spec, ["file", "line_no"],
          lambda: event_rejects(lines, keys, epoch_millis, spec), load_id)


def file_load(file: str = "file") -> Column:
    """The load that holds the rows of one log file, if each file is a load of its own."""
    return F.concat(F.lit("file_"), F.md5(file))


def stage_event_files(warehouse: Warehouse, lines: DataFrame, keys: list[str]) -> None:
    """:func:`stage_events` with each file as a load of its own: a file that arrives again replaces its old rows."""
    checked = checked_events(lines, keys).withColumn(LOAD_ID, file_load()).hint("rebalance", F.col(LOAD_ID))
    _load(warehouse, checked, STAGING_EVENTS, ["file", "line_no"], lambda: event_rejects(lines, keys))


def quarantine_events(warehouse: Warehouse, lines: DataFrame, keys: list[str], load_id: str | None = None) -> DataFrame:
    """Stage every log record without a fault and set the others aside; returns this load's faults.

    The records are parsed and checked once. Faults are appended to ``load_errors``, one row
    for each blocked (record, column); a record with any fault isn't staged.
    """
    if "part_start" in lines.columns:
        lines = number_lines(lines)
    clean = F.size("issues") == 0
    checked = checked_events(lines, keys).withColumn("clean", clean).withColumn("raw", F.when(~F.col("clean"), F.col("raw")))
    path = f"{warehouse.location}/{unique_name('checked_events')}"
    checked.write.partitionBy("clean").parquet(path)
    stored = warehouse.spark.read.schema(checked.schema).parquet(path)
    faults = issue_rows(stored.where(~F.col("clean")), STAGING_EVENTS, _now(warehouse))
    record_rejects(warehouse, faults)
    good = stored.where("clean").select(*STAGING_EVENTS.names)
    write_load(good, warehouse, STAGING_EVENTS.name, load_id or unique_name("load"))
    return faults


def _now(warehouse: Warehouse) -> Column:
    # As text: the time is fixed for this load, and no zone is applied on the way.
    text = warehouse.spark.range(1).select(F.localtimestamp().cast("string")).first()[0]
    return F.lit(text).cast("timestamp_ntz")


def stage_songs(warehouse: Warehouse, documents: DataFrame, load_id: str | None = None) -> None:
    """Append every song object to ``staging_songs`` by key name, all or nothing; ``load_id`` as for events."""
    _load(warehouse, checked_songs(documents), STAGING_SONGS, ["file"], lambda: song_rejects(documents), load_id)


def stage(warehouse: Warehouse, lines: DataFrame, keys: list[str], documents: DataFrame) -> None:
    """Stage events, then songs."""
    stage_events(warehouse, lines, keys)
    stage_songs(warehouse, documents)


def load_star(warehouse: Warehouse, events: DataFrame | None = None, songs: DataFrame | None = None) -> None:
    """Append artists, songs, times, users, then songplays, from staging (or the given rows).

    Ids of the new fact rows continue from the table's current maximum plus one.
    """
    events = warehouse.table("staging_events") if events is None else events
    songs = warehouse.table("staging_songs") if songs is None else songs
    append_rows(build_artists(songs), warehouse, "artists")
    append_rows(build_songs(songs), warehouse, "songs")
    append_rows(build_times(events), warehouse, "times")
    append_rows(build_users(events), warehouse, "users")
    append_songplays(warehouse, songplay_tuples(events, songs))


def append_songplays(warehouse: Warehouse, tuples: DataFrame) -> None:
    """Give play tuples ids after the current maximum and append them to ``songplays``."""
    start = next_id(warehouse.table("songplays"), "songplay_id")
    rows = assign_identity(tuples, "songplay_id", start=start).select(*SONGPLAYS.names)
    append_rows(rows, warehouse, "songplays", size=rows.count())


def merge_songplays(warehouse: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append only the play tuples not already in ``songplays`` (nulls equal).

    The stored fact is read only over the time range of the new tuples, which
    its sorted, bucketed files let the scan skip to; a second run adds nothing.
    """
    tuples = songplay_tuples(events, songs)
    # start_time rises with ts, so the bounds come from the plays alone, without the join.
    bounds = time_range(filter_plays(events).select(start_time("ts").alias("start_time")), "start_time")
    if bounds is None:
        return
    stored = warehouse.between("songplays", *bounds).select(*PLAY_TUPLE)
    cond = [tuples[c].eqNullSafe(stored[c]) for c in PLAY_TUPLE]
    append_songplays(warehouse, tuples.join(stored, cond, "left_anti"))


def time_range(df: DataFrame, column: str):
    """Smallest and largest value of a ``timestamp_ntz`` column as literals, or None when empty.

    The bounds travel as text: a Python datetime would come back as a
    zone-adjusted timestamp and shift the range by the session's offset.
    """
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    low, high = df.agg(F.date_format(F.min(column), fmt), F.date_format(F.max(column), fmt)).first()
    if low is None:
        return None
    return F.lit(low).cast("timestamp_ntz"), F.lit(high).cast("timestamp_ntz")


def run_etl(warehouse: Warehouse, lines: DataFrame, keys: list[str], documents: DataFrame) -> DataFrame:
    """Stage both deliveries, fill the star, and return ``table_name, n`` for all seven tables."""
    stage(warehouse, lines, keys, documents)
    load_star(warehouse)
    return counts(warehouse)


def counts(warehouse: Warehouse) -> DataFrame:
    return row_counts(warehouse.tables([t.name for t in ALL_TABLES]))

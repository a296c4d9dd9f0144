"""Keep the star current from successive deliveries.

Each run stages only files that no earlier run has staged, and then brings the star up to
date with what is new. Songs may arrive after their plays: those plays get their ids
then, and rows without ids that no play gives any more are taken back.

Three things are remembered, so that a run can die anywhere and be repeated:

* ``staged_files`` names the files of each load. It is written before the load, and a file
  counts as staged only once the load's partition exists in the staging table;
* each load is a partition of its staging table;
* ``star_loads`` names the loads that the star has seen. A load that was staged but not
  named there is brought into the star by the next run.

A repeated run finds no new file and no unseen load, and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.timeparts import start_time
from starload.operators.identity import assign_identity, next_id
from starload.operators.star import (
    PLAY_TUPLE, build_artists, build_songs, build_times, build_users, filter_plays, songplay_tuples,
)
from starload.plans import etl
from starload.plans.tables import LOAD_ID, Warehouse, append_rows, join_side, replace_rows
from starload.schemas import SONGPLAYS
from starload.session import scratch_root, unique_name
from starload.sources.files import list_files, read_document_files, read_log_files

# What a play tells about itself, without the ids that the catalogue adds.
PLAY = [c for c in PLAY_TUPLE if c not in ("song_id", "artist_id")]


def create_records(warehouse: Warehouse) -> None:
    """Create the seven tables and the two that remember deliveries, if absent."""
    warehouse.create_tables()
    for name, columns in (("staged_files", "table_name STRING, file STRING, load_id STRING"),
                          ("star_loads", "table_name STRING, load_id STRING")):
        warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(name)} ({columns}) USING parquet")


def _loads(warehouse: Warehouse, table: str) -> DataFrame:
    """``load_id`` of every load in a staging table, from its partitions alone."""
    found = warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.name(table)}")
    return found.select(F.substring_index("partition", "=", -1).alias(LOAD_ID))


def unstaged(warehouse: Warehouse, table: str, files: DataFrame) -> DataFrame:
    """The rows of ``files`` whose ``file`` has not been staged into ``table``.

    Works on file contents as well as on the list of :func:`starload.sources.files.list_files`.
    """
    # Read by name: the listing also has the load ids, which Warehouse.table leaves out.
    known = warehouse.spark.table(warehouse.name("staged_files")).where(F.col("table_name") == table)
    staged = known.join(_loads(warehouse, table), LOAD_ID, "left_semi").select("file")
    return files.join(staged, "file", "left_anti")


def _stage_new(warehouse: Warehouse, table: str, records: DataFrame, stage) -> None:
    new = unstaged(warehouse, table, records)
    if new.isEmpty():
        return
    load_id = unique_name("load")
    named = new.select(F.lit(table), "file", F.lit(load_id)).distinct()
    # The list of new files is fixed before it is written into the table it was derived from.
    scratch_root(warehouse.spark)
    named.checkpoint().write.insertInto(warehouse.name("staged_files"))
    stage(new, load_id)


def _unseen(warehouse: Warehouse, table: str) -> list[str]:
    seen = warehouse.spark.table(warehouse.name("star_loads")).where(F.col("table_name") == table)
    return [r[0] for r in _loads(warehouse, table).join(seen, LOAD_ID, "left_anti").collect()]


def update_star(warehouse: Warehouse) -> None:
    """Bring the star up to date with all staged loads that it hasn't seen; nothing is added twice."""
    spark = warehouse.spark
    unseen = {table: _unseen(warehouse, table) for table in ("staging_events", "staging_songs")}
    if not any(unseen.values()):
        return
    events, songs = (spark.table(warehouse.name(t)).where(F.col(LOAD_ID).isin(loads)) for t, loads in unseen.items())
    for table, rows in (("artists", build_artists(songs)), ("songs", build_songs(songs)),
                        ("times", build_times(events)), ("users", build_users(events))):
        append_rows(missing_rows(rows, warehouse.table(table)), warehouse, table)
    _update_songplays(warehouse, events, songs)
    names = [(table, load) for table, loads in unseen.items() for load in loads]
    spark.createDataFrame(names, "table_name string, load_id string").write.insertInto(warehouse.name("star_loads"))
    warehouse.refresh("star_loads")


def same_rows(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``columns``, where nulls are equal."""
    other = right.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return left.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], how)


def missing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The different ``rows`` that the table ``stored`` doesn't hold, nulls equal.

    The join sorts both sides. By the size of its compressed files a table can look small enough to be
    sent to every task, and then take many times that in the driver's memory.
    """
    return same_rows(rows, stored.hint("merge"), rows.columns, "left_anti").distinct()


def timed_plays(events: DataFrame) -> DataFrame:
    return filter_plays(events).withColumn("start_time", start_time("ts"))


def _update_songplays(warehouse: Warehouse, new_events: DataFrame, new_songs: DataFrame) -> None:
    """Add the plays of new events, and match earlier plays again where a new song asks for it."""
    late = new_songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    changed = timed_plays(warehouse.table("staging_events")).join(late, ["song", "artist"], "left_semi")
    rematch_plays(warehouse, changed, new_events)


def rematch_plays(warehouse: Warehouse, changed: DataFrame, new_events: DataFrame) -> None:
    """Make ``songplays`` hold what staging gives for the plays ``changed`` and for ``new_events``.

    Rows of changed plays that nothing in staging gives any more go. All other rows stay, with their ids.
    """
    scratch_root(warehouse.spark)
    changed = join_side(changed.select(*PLAY).distinct().checkpoint())
    again = same_rows(timed_plays(warehouse.table("staging_events")), changed, PLAY, "left_semi").drop("start_time")
    fresh = filter_plays(new_events).select(*again.columns)
    staged = warehouse.table("staging_events").count()
    due = songplay_tuples(again.unionByName(fresh), warehouse.table("staging_songs"), most=staged).checkpoint()
    stored = warehouse.table("songplays")
    gone = same_rows(same_rows(stored, changed, PLAY, "left_semi"), join_side(due), PLAY_TUPLE, "left_anti").checkpoint()
    missing = missing_rows(due, stored.select(*PLAY_TUPLE))
    added = assign_identity(missing, "songplay_id", start=next_id(stored, "songplay_id")).select(*SONGPLAYS.names)
    replace_rows(warehouse, "songplays", gone, added.checkpoint())


def run_incremental(
    warehouse: Warehouse, lines: DataFrame | None, keys: list[str], documents: DataFrame | None
) -> None:
    """Stage the new files among ``lines`` and ``documents`` and bring the star up to date.

    Either may be None, for a delivery without such files. The warehouse keeps its plays by
    day (``daily=True``), as rows may have to be taken back.
    """
    create_records(warehouse)
    if lines is not None:
        _stage_new(warehouse, "staging_events", lines, lambda new, load: etl.stage_events(warehouse, new, keys, load_id=load))
    if documents is not None:
        _stage_new(warehouse, "staging_songs", documents, lambda new, load: etl.stage_songs(warehouse, new, load_id=load))
    update_star(warehouse)


def run_incremental_folders(warehouse: Warehouse, log_path: str, keys: list[str], song_path: str) -> None:
    """:func:`run_incremental` for the folders that deliveries land in; files staged earlier are not opened."""
    create_records(warehouse)

    def read_new(table: str, folder: str, read) -> DataFrame | None:
        # The paths of one delivery pass through the driver, where Spark's readers need them anyway.
        paths = [r.path for r in unstaged(warehouse, table, list_files(warehouse.spark, folder)).collect()]
        return read(warehouse.spark, paths) if paths else None

    run_incremental(
        warehouse, read_new("staging_events", log_path, read_log_files), keys,
        read_new("staging_songs", song_path, read_document_files),
    )

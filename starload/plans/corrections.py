"""Correct a loaded star: files that arrive again, and listeners who must be erased.

Both need a warehouse with ``daily=True``. Only loads and days that hold a changed row are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.timeparts import start_time
from starload.operators.constraints import row_counts
from starload.operators.star import build_times, build_users
from starload.plans.etl import file_load, stage_event_files
from starload.plans.increments import missing_rows, rematch_plays, same_rows, timed_plays
from starload.plans.tables import LOAD_ID, Warehouse, append_rows, overwrite_partitions, replace_rows, rewrite_table
from starload.schemas import ALL_TABLES, STAGING_EVENTS, USERS
from starload.session import scratch_root
from starload.sources.records import scan_log_records


def _names(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.distinct().collect()]


def _drop_loads(warehouse: Warehouse, loads: set[str]) -> None:
    for load in loads:
        warehouse.spark.sql(f"ALTER TABLE {warehouse.name('staging_events')} DROP IF EXISTS PARTITION ({LOAD_ID} = '{load}')")
    warehouse.refresh("staging_events")


def _unused_times(warehouse: Warehouse, times: DataFrame) -> DataFrame:
    """Those of ``times`` in which no staged event happened."""
    staged = warehouse.table("staging_events").select(start_time("ts").alias("start_time"))
    # Sorted, as the seconds of all events would not fit the driver's memory.
    return times.join(staged.hint("merge"), "start_time", "left_anti")


def replace_log_files(warehouse: Warehouse, lines: DataFrame, keys: list[str]) -> None:
    """Load log files that were staged before by :func:`starload.plans.etl.stage_event_files`, in place of their old rows.

    Star rows that only the old versions gave go, and those that only the new ones give come;
    all others stay as they are. The old versions are kept in ``replaced_events`` until the star is
    up to date, so a run that stops halfway can simply be repeated.
    """
    spark, name = warehouse.spark, warehouse.name("replaced_events")
    scratch_root(spark)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STAGING_EVENTS.ddl_columns()}) USING parquet")
    loads = _names(lines.select(file_load()))
    staged = lambda: spark.table(warehouse.name("staging_events")).where(F.col(LOAD_ID).isin(loads)).drop(LOAD_ID)
    staged().write.insertInto(name)
    stage_event_files(warehouse, lines, keys)
    _drop_loads(warehouse, set(loads) - set(_names(scan_log_records(lines).select(file_load()))))

    old, new = spark.table(name), staged()
    replace_rows(warehouse, "times", _unused_times(warehouse, build_times(old)).checkpoint(), _missing(warehouse, "times", build_times(new)))
    users = same_rows(build_users(old), build_users(warehouse.table("staging_events")), USERS.names, "left_anti").checkpoint()
    if users.isEmpty():
        append_rows(_missing(warehouse, "users", build_users(new)), warehouse, "users")
    else:
        kept = same_rows(warehouse.table("users"), users, USERS.names, "left_anti")
        rewrite_table(kept.unionByName(_missing(warehouse, "users", build_users(new))), warehouse, "users")
    rematch_plays(warehouse, timed_plays(old), new)
    spark.sql(f"TRUNCATE TABLE {name}")


def _missing(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    return missing_rows(rows, warehouse.table(table)).checkpoint()


def erase_listeners(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Erase the listeners ``user_ids`` from all tables: ``table_name, removed, n`` for each of the seven.

    The tables then hold what they would without these listeners' events, and their files are
    deleted with them. Folders that an earlier :func:`starload.plans.compaction.compact_days` left behind, and
    checkpoints, are not searched. Running it again removes nothing.
    """
    scratch_root(warehouse.spark)
    count = lambda: row_counts(warehouse.tables([t.name for t in ALL_TABLES])).checkpoint()
    erased, before = user_ids.select("user_id").distinct().checkpoint(), count()
    staging = warehouse.spark.table(warehouse.name("staging_events"))
    theirs = staging.join(erased, "user_id", "left_semi")
    times = build_times(theirs).checkpoint()
    loads = _names(theirs.select(LOAD_ID))
    kept = staging.where(F.col(LOAD_ID).isin(loads)).join(erased, "user_id", "left_anti").select(*staging.columns)
    emptied = set(loads) - set(_names(kept.select(LOAD_ID)))
    if loads:
        overwrite_partitions(kept, warehouse.name("staging_events"))
    _drop_loads(warehouse, emptied)
    replace_rows(warehouse, "times", _unused_times(warehouse, times).checkpoint())
    plays = warehouse.table("songplays").select("start_time", "user_id").join(erased, "user_id", "left_semi").distinct()
    replace_rows(warehouse, "songplays", plays.checkpoint(), key="user_id")
    users = warehouse.table("users")
    if not users.join(erased, "user_id", "left_semi").isEmpty():
        rewrite_table(users.join(erased, "user_id", "left_anti").select(*USERS.names), warehouse, "users")
    after = count().withColumnRenamed("n", "left")
    return before.join(after, "table_name").select("table_name", (F.col("n") - F.col("left")).alias("removed"), F.col("left").alias("n"))

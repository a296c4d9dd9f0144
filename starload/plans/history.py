"""Merge deliveries of events into a stored level history.

A late event can split a period that is already stored, and periods alone don't say
where the rest of it begins. So what each active hour of a listener says about levels is
stored too: one row for most hours. A delivery renews the hours that it has events for,
and its listeners get their periods anew from the stored hours; everyone else's
stay as they are. Each table is written to a new folder and switched to it in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.activity import HOUR_MS, in_hours, level_points, periods_between
from starload.plans.tables import Warehouse
from starload.session import scratch_root, unique_name

TABLE, POINTS = "level_history", "level_points"
COLUMNS = {
    TABLE: "user_id INT, level STRING, valid_from BIGINT, valid_to BIGINT",
    POINTS: "user_id INT, bucket BIGINT, level STRING, ts BIGINT",
}


def _switch(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    path = f"{warehouse.location}/{unique_name(table)}"
    rows.write.parquet(path)
    warehouse.spark.sql(f"ALTER TABLE {warehouse.name(table)} SET LOCATION '{path}'")
    warehouse.refresh(table)


def merge_level_history(warehouse: Warehouse, events: DataFrame, delivery: DataFrame) -> None:
    """Bring the stored history up to date with ``delivery``; ``events`` are all events so far, it included.

    Of ``events``, only the time that the delivery covers is read. A merge that stopped halfway can be repeated.
    """
    for table, columns in COLUMNS.items():
        warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({columns}) USING parquet")
    scratch_root(warehouse.spark)
    hours = in_hours(delivery).select("user_id", "bucket").distinct().checkpoint()
    first, last = hours.agg(F.min("bucket"), F.max("bucket")).first()
    if first is None:
        return
    # An hour's number is cut toward zero, so hour 0 reaches to both sides.
    covered = events.where(F.col("ts").between((first - 1) * HOUR_MS, (last + 1) * HOUR_MS))
    # Checkpointed, as the points read these events twice.
    renewed = level_points(in_hours(covered).join(hours, ["user_id", "bucket"], "left_semi").checkpoint())
    kept = warehouse.table(POINTS).join(hours, ["user_id", "bucket"], "left_anti")
    _switch(warehouse, POINTS, kept.unionByName(renewed).select("user_id", "bucket", "level", "ts"))

    listeners = hours.select("user_id").distinct()
    periods = periods_between(warehouse.table(POINTS).join(listeners, "user_id", "left_semi"))
    _switch(warehouse, TABLE, warehouse.table(TABLE).join(listeners, "user_id", "left_anti").unionByName(periods))

"""Keep one current row per listener in a table that merges only append to.

Parquet tables have no ``MERGE``. A merge appends its rows, and a read picks the
winning row of each listener, so nothing stored is ever rewritten in place: a
merge that dies leaves the table as it was, and one that is repeated changes no
result. ``compact_current_users`` replaces the collected rows by one per listener now
and then; it writes them to a new folder and switches the table to it in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.operators.activity import merge_current_users
from starload.plans.tables import Warehouse
from starload.session import unique_name

CURRENT_USERS_COLUMNS = {
    "user_id": "INT", "first_name": "STRING", "last_name": "STRING", "gender": "STRING", "level": "STRING", "updated_at": "BIGINT",
}


def upsert_current_users(warehouse: Warehouse, updates: DataFrame, table: str = "current_users") -> None:
    """Merge ``updates`` (one row per user) into ``table`` by ``user_id``."""
    columns = ", ".join(f"{name} {kind}" for name, kind in CURRENT_USERS_COLUMNS.items())
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({columns}) USING parquet")
    updates.select(*CURRENT_USERS_COLUMNS).write.insertInto(warehouse.name(table))
    warehouse.refresh(table)


def read_current_users(warehouse: Warehouse, table: str = "current_users") -> DataFrame:
    """The winning row of each listener over all merges."""
    warehouse.refresh(table)
    stored = warehouse.table(table)
    return merge_current_users(stored, stored.limit(0))


def compact_current_users(warehouse: Warehouse, table: str = "current_users") -> None:
    """Store one row per listener. Run it while no merge is running; readers see the old rows or the new."""
    path = f"{warehouse.location}/{unique_name(table)}"
    read_current_users(warehouse, table).write.parquet(path)
    warehouse.spark.sql(f"ALTER TABLE {warehouse.name(table)} SET LOCATION '{path}'")
    warehouse.refresh(table)

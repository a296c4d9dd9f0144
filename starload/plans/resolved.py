"""Fill a star whose keys are unique and whose fact has one row per play."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.operators.activity import current_users
from starload.operators.constraints import audit_primary_keys
from starload.operators.graph import artist_identity_groups
from starload.operators.identity import assign_identity
from starload.operators.resolved import resolved_artists, resolved_plays, resolved_songs
from starload.operators.star import build_times, filter_plays
from starload.plans.tables import Warehouse, append_rows
from starload.plans.upsert import read_current_users, upsert_current_users
from starload.schemas import SONGPLAYS, STAR_TABLES


class RepeatedKeys(RuntimeError):
    """A table that should have unique keys has not."""


def resolved_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The five tables of a resolved star by name; ``users`` is kept by merges and read as such."""
    return warehouse.tables(["songplays", "songs", "artists", "times"]) | {"users": read_current_users(warehouse)}


def load_resolved_star(warehouse: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Fill the empty star tables of ``warehouse`` from staged rows and check their five keys.

    ``users`` go to the merged table ``current_users``. Plays without a time have no place in the
    fact and are set aside in ``untimed_plays``.
    """
    groups = artist_identity_groups(songs)
    append_rows(resolved_artists(songs, groups), warehouse, "artists")
    append_rows(resolved_songs(songs, groups), warehouse, "songs")
    append_rows(build_times(events), warehouse, "times")
    upsert_current_users(warehouse, current_users(events))
    filter_plays(events).where("ts IS NULL").write.format("parquet").saveAsTable(warehouse.name("untimed_plays"))
    plays = assign_identity(resolved_plays(events, songs, groups), "songplay_id")
    append_rows(plays.select(*SONGPLAYS.names), warehouse, "songplays")
    repeated = audit_primary_keys(resolved_tables(warehouse), list(STAR_TABLES)).first()
    if repeated:
        raise RepeatedKeys(f"{repeated.table_name} has {repeated.n} rows with key {repeated.key_value}")

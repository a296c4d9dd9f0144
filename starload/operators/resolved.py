"""Rows with unique keys: one artist per identity group, one row per song, one fact row per play.

The plain star keeps every distinct tuple, so its declared keys repeat and a play may match
several catalogue rows. The functions here choose one, by rules that don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.timeparts import start_time
from starload.operators.star import filter_plays, whole_part
from starload.schemas import SONGPLAYS

PLACE = ("location", "lattitude", "longitude")


def most_frequent(rows: DataFrame, key: str, values: list[str], last: Column | None = None) -> DataFrame:
    """One row for each ``key``: the combination of ``values`` that stands on most of its rows.

    Ties go to the smallest values, in order, with nulls last. Combinations for which
    ``last`` is true are only chosen where a key has no others. Rows are counted before a key's
    combinations meet, so a key with very many rows is no burden.
    """
    counted = rows.groupBy(key, *values).agg(F.count(F.lit(1)).alias("_n"))
    in_order = [part for v in values for part in (F.col(v).isNull().alias(f"_no_{v}"), F.col(v))]
    best = F.min(F.struct((F.lit(False) if last is None else last).alias("_last"), (-F.col("_n")).alias("_n"), *in_order))
    return counted.groupBy(key).agg(best.alias("b")).select(key, *[F.col(f"b.{v}").alias(v) for v in values])


def _named(songs: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct catalogue rows of artists with an id and a name, with the artist's ``group_id``."""
    return songs.distinct().where("artist_id IS NOT NULL AND artist_name IS NOT NULL").join(groups, "artist_id")


def resolved_artists(songs: DataFrame, groups: DataFrame) -> DataFrame:
    """One artist row per identity group: its most frequent name, and its most frequent place.

    ``groups`` are those of :func:`starload.operators.graph.artist_identity_groups`. A place is a
    location with its coordinates, and one without a location counts only if there is no other.
    """
    rows = _named(songs, groups).select(
        F.col("group_id").alias("artist_id"), F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        whole_part(F.col("artist_latitude")).alias("lattitude"), whole_part(F.col("artist_longitude")).alias("longitude"),
    )
    names = most_frequent(rows, "artist_id", ["name"])
    places = most_frequent(rows, "artist_id", list(PLACE), last=F.coalesce(F.col("location") == "", F.lit(True)))
    return names.join(places, "artist_id").select("artist_id", "name", *PLACE)


def resolved_songs(songs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per song id, its most frequent one; artists are named by their identity group.

    Catalogue rows without a title or a named artist can't stand in the ``songs`` table and are left out.
    """
    rows = _named(songs, groups).where("song_id IS NOT NULL AND title IS NOT NULL").select(
        "song_id", "title", F.col("group_id").alias("artist_id"), "year", whole_part(F.col("duration")).alias("duration"),
    )
    return most_frequent(rows, "song_id", ["title", "artist_id", "year", "duration"])


def _seconds(length: str) -> Column:
    return F.when(~F.isnan(length), F.col(length))


def nearest_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """``song, artist, length, song_id, artist_id``: one catalogue row for each song and length that plays report.

    It is the row of that title and artist whose duration is nearest to the length; a missing
    length or duration is farthest, and ties go to the smallest song id, then artist id.
    Lengths and durations of a song are put in one order, where the nearest durations are the
    neighbours of a length, so plays and catalogue rows never meet in pairs.
    """
    key = ["song", "artist"]
    catalogue = songs.where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), _seconds("duration").alias("length"),
        F.struct("song_id", "artist_id").alias("match"),
    )
    known = catalogue.groupBy(*key, "length").agg(F.min("match").alias("match"))
    first = known.groupBy(*key).agg(F.min("match").alias("first"))
    asked = plays.select(*key, _seconds("length").alias("length")).distinct().join(first, key)
    both = asked.unionByName(known.where("length IS NOT NULL"), allowMissingColumns=True)

    def neighbour(order: Column) -> Column:
        line = Window.partitionBy(*key).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        near = F.last(F.when(F.col("match").isNotNull(), F.struct("length", "match")), ignorenulls=True).over(line)
        return F.when(near.isNotNull(), F.struct(F.abs(F.col("length") - near["length"]).alias("away"), near["match"].alias("match")))

    placed = both.withColumns({"_below": neighbour(F.asc("length")), "_above": neighbour(F.desc("length"))})
    nearest = F.when(F.col("length").isNotNull(), F.array_min(F.array("_below", "_above"))["match"])
    return placed.where(F.col("match").isNull()).select(*key, "length", F.coalesce(nearest, "first").alias("m")).select(
        *key, "length", "m.*"
    )


def resolved_plays(events: DataFrame, songs: DataFrame, groups: DataFrame) -> DataFrame:
    """One fact row for each distinct play event with a time, without its id; equal rows all stay."""
    plays = filter_plays(events).where("ts IS NOT NULL").distinct()
    chosen = nearest_songs(plays, songs).join(groups, "artist_id").select(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), F.col("length").alias("_length"),
        "song_id", F.col("group_id").alias("artist_id"),
    )
    same = (F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist")) & _seconds("length").eqNullSafe(F.col("_length"))
    return plays.join(chosen, same, "left").withColumn("start_time", start_time("ts")).select(*SONGPLAYS.names[1:])

"""Reports on how songs are played: skips, simultaneous plays, and what artists earn by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.timeparts import start_time
from starload.operators.star import filter_plays

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def _end(ts: Column, length: Column) -> Column:
    """When a play ends: only whole seconds of its length count."""
    return ts + 1000 * length.cast("long")


def song_skips(events: DataFrame) -> DataFrame:
    """``artist, song, plays, skipped, skip_rate``: how often another play starts before a song's end.

    Only plays with a later play in their session (``session_id, user_id``) count, since the last
    one may have run to its end. Plays with the same ``ts`` don't skip each other; exact repeats
    of a row are one event. Sessions are ordered day by day, so that one endless session
    is spread over tasks.
    """
    session = ["session_id", "user_id"]
    plays = filter_plays(events.distinct()).where("ts IS NOT NULL AND session_id IS NOT NULL").withColumn(
        "day", F.floor(F.col("ts") / DAY_MS)
    )
    firsts = plays.groupBy(*session, "day").agg(F.min("ts").alias("first"))
    following = firsts.select(
        F.col("session_id").alias("_session"), F.col("user_id").alias("_user"), F.col("day").alias("_day"),
        F.lead("first").over(Window.partitionBy(*session).orderBy("day")).alias("next_day"),
    )
    # In falling order, all rows at least 1 ms later stand before a play.
    later = Window.partitionBy(*session, "day").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = (F.col("session_id") == F.col("_session")) & F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("day") == F.col("_day"))
    followed = (
        plays.select(*session, "day", "ts", "artist", "song", "length", F.min("ts").over(later).alias("next"))
        .join(following, same_day).withColumn("next", F.coalesce("next", "next_day"))
        .where("length IS NOT NULL AND next IS NOT NULL")
    )
    skipped = F.count_if(F.col("next") < _end(F.col("ts"), F.col("length")))
    return followed.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"), skipped.alias("skipped")).withColumn(
        "skip_rate", F.col("skipped") / F.col("plays")
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """``window_start, peak, peak_ts``: for every UTC hour with a running play, the most that run at one moment.

    ``peak_ts`` is the first millisecond of the hour at which that many run. Plays are first
    reduced to the change of their number at each millisecond, and each hour starts from the sum
    of all changes before it, so hours are worked out apart from each other, however many plays they have.
    """
    plays = filter_plays(events).distinct().select("ts", _end(F.col("ts"), F.col("length")).alias("end")).where("end > ts")
    change = lambda at, by: F.struct(F.col(at).alias("ts"), F.lit(by).alias("by"))
    changes = plays.select(F.explode(F.array(change("ts", 1), change("end", -1))).alias("c")).groupBy("c.ts").agg(F.sum("c.by").alias("by"))
    changes = changes.withColumn("hour", F.col("ts") - F.pmod("ts", F.lit(HOUR_MS)))
    # One row per hour: its rows are bounded by time, not by the number of plays.
    in_order = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("by").alias("by")).select(
        "hour", F.coalesce(F.sum("by").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("by").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"), F.lead("hour").over(in_order).alias("next"),
    )
    starts = hours.select("hour", F.col("hour").alias("ts"), F.col("before").alias("by"))
    # At one moment, the hour's start and a change count together.
    so_far = Window.partitionBy("hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select("hour", "ts", "by").unionByName(starts).select("hour", "ts", F.sum("by").over(so_far).alias("n"))
    # Between two hours with changes, the number of plays stays.
    still = hours.where(F.col("after") > 0).select(
        F.explode(F.sequence(F.col("hour"), F.col("next") - HOUR_MS, F.lit(HOUR_MS))).alias("ts"), F.col("hour").alias("_from"), F.col("after").alias("n")
    ).where("ts > _from").select(F.col("ts").alias("hour"), "ts", "n")
    best = F.max(F.struct("n", (-F.col("ts")).alias("ts")))
    return running.unionByName(still).groupBy("hour").agg(best.alias("b")).where("b.n > 0").select(
        start_time("hour").alias("window_start"), F.col("b.n").alias("peak"), (-F.col("b.ts")).alias("peak_ts")
    )


def artist_payouts(plays: DataFrame) -> DataFrame:
    """``month, artist_id, plays, listeners, payout``: each paying listener's month, shared among the artists played.

    ``plays`` are fact rows, one per play (``start_time, user_id, level, artist_id``). A listener with
    paid plays in a month gives 1, split evenly over them. Plays of unknown artists form
    a row of their own, so the payouts of a month sum to its paying listeners.
    """
    paid = plays.where("level = 'paid' AND user_id IS NOT NULL").withColumn("month", F.trunc("start_time", "month"))
    heard = paid.groupBy("month", "user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    all_plays = F.sum("plays").over(Window.partitionBy("month", "user_id"))
    return heard.withColumn("part", F.col("plays") / all_plays).groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("payout")
    )

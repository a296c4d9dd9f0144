"""Activity reports over staged events (``staging_events`` columns).

Every grouping here is a hash aggregation with map-side partial aggregation,
so a listener who owns a large share of the events (a hot ``user_id``) is
combined inside each map task before anything is shuffled. Distinct counts
are planned by Spark as a two-step aggregation on (group, value), which keeps
a hot group's work proportional to its distinct values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.timeparts import utc_date
from starload.operators.star import PLAY_PAGE

CANCEL_PAGE = "Cancellation Confirmation"
HOUR_MS = 3_600_000


def _distinct_events(events: DataFrame) -> DataFrame:
    # An exact repeated row is one redelivered event.
    return events.distinct()


def page_counts(events: DataFrame) -> DataFrame:
    """Per (page, auth): distinct events and distinct non-null users."""
    return _distinct_events(events).groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


def _dated_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        utc_date("ts").alias("activity_date"), "user_id"
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct listeners with any event, per UTC date."""
    return _dated_users(events).groupBy("activity_date").agg(F.countDistinct("user_id").alias("users"))


def approx_daily_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per UTC date, estimated with HyperLogLog++.

    Each day's sketch has a fixed size, so the cost does not grow with the
    number of listeners; ``rsd`` is the relative standard deviation.
    """
    return _dated_users(events).groupBy("activity_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def new_listeners_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date, the listeners whose earliest event falls on it."""
    first = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    )
    return first.groupBy(utc_date("first_ts").alias("first_date")).agg(F.count(F.lit(1)).alias("listeners"))


def error_events_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct events, failed requests (status 404) and their share."""
    daily = (
        _distinct_events(events).where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == 404).alias("errors"))
    )
    return daily.withColumn("error_rate", F.col("errors") / F.col("events"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (session_id, user_id): events, plays, first and last ts, duration."""
    return (
        _distinct_events(events)
        .where(F.col("ts").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))
    )


def listening_time_by_user(events: DataFrame) -> DataFrame:
    """Per listener: distinct plays and the sum of their reported lengths."""
    return (
        _distinct_events(events)
        .where((F.col("page") == PLAY_PAGE) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            # Summed as exact decimals, so the total does not depend on the order
            # in which partitions combine.
            F.sum(F.col("length").cast("decimal(38,10)")).cast("double").alias("seconds"),
        )
    )


def cancellations(events: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: first confirmation time and its level.

    The earliest row is picked by one aggregate over a struct: rows with a ts
    before rows without, then the smallest ts, then ``paid`` before others.
    """
    rows = events.where((F.col("page") == CANCEL_PAGE) & F.col("user_id").isNotNull())
    pick = F.min(
        F.struct(
            F.col("ts").isNull().alias("no_ts"),
            F.col("ts").alias("ts"),
            F.when(F.col("level") == "paid", 0).otherwise(1).alias("rank"),
            F.col("level").alias("level"),
        )
    )
    return rows.groupBy("user_id").agg(pick.alias("p")).select(
        "user_id", F.col("p.ts").alias("first_cancel_ts"), F.col("p.level").alias("level")
    )


def approx_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of play lengths, from a mergeable sketch.

    The rank error is at most ``1 / accuracy`` of the value count.
    """
    values = _distinct_events(events).where(
        (F.col("page") == PLAY_PAGE) & F.col("length").isNotNull()
    ).select(F.col("length").cast("double").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return values.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# Level history -------------------------------------------------------------

def _level_rank():
    # Order of levels on equal ts: free before paid, then any other text.
    return F.when(F.col("level") == "free", 0).when(F.col("level") == "paid", 1).otherwise(2)


def in_hours(events: DataFrame) -> DataFrame:
    """``user_id, ts, level, bucket`` of the events that tell a listener's level; ``bucket`` numbers the hour."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    return rows.select("user_id", "ts", "level").withColumn("bucket", F.call_function("div", F.col("ts"), F.lit(HOUR_MS)))


def level_points(rows: DataFrame) -> DataFrame:
    """What the rows of :func:`in_hours` say about levels: ``user_id, bucket, level, ts``.

    An hour with a single level becomes one row at its first event, and only hours that mix
    levels keep their rows. Each hour depends on its own rows alone.
    """
    per_level = rows.groupBy("user_id", "bucket", "level").agg(F.min("ts").alias("ts"))
    hour = Window.partitionBy("user_id", "bucket")
    counted = per_level.withColumn("levels", F.count(F.lit(1)).over(hour))
    pure = counted.where(F.col("levels") == 1).select("user_id", "bucket", "level", "ts")
    mixed_hours = counted.where(F.col("levels") > 1).select("user_id", "bucket").distinct()
    mixed = (
        rows.join(mixed_hours, ["user_id", "bucket"], "left_semi")
        .select("user_id", "bucket", "level", "ts").distinct()
    )
    return pure.unionByName(mixed)


def periods_between(points: DataFrame) -> DataFrame:
    """``user_id, level, valid_from, valid_to`` from the rows of :func:`level_points`."""
    by_user = Window.partitionBy("user_id").orderBy("ts", "rank", "level")
    starts = (
        points.withColumn("rank", _level_rank()).withColumn("prev", F.lag("level").over(by_user))
        .where(F.col("prev").isNull() | (F.col("prev") != F.col("level")))
        .select("user_id", "level", F.col("ts").alias("valid_from"), "rank")
    )
    by_start = Window.partitionBy("user_id").orderBy("valid_from", "rank", "level")
    return starts.select(
        "user_id", "level", "valid_from", F.lead("valid_from").over(by_start).alias("valid_to")
    )


def level_periods(events: DataFrame) -> DataFrame:
    """Each listener's level history: ``user_id, level, valid_from, valid_to``.

    A period is a maximal run of rows with one level, in ts order (free before
    paid on equal ts). The ordered scan per user runs over at most one row
    per active hour plus the rows around level changes, so a listener with a
    huge share of the events still yields a small group.
    """
    return periods_between(level_points(in_hours(events)))


def upgrades_by_day(periods: DataFrame) -> DataFrame:
    """Per UTC date: level changes to paid from free, and to free from paid."""
    by_user = Window.partitionBy("user_id").orderBy("valid_from", _level_rank(), "level")
    changes = periods.withColumn("prev", F.lag("level").over(by_user)).where(F.col("prev").isNotNull())
    return changes.groupBy(utc_date("valid_from").alias("change_date")).agg(
        F.count_if((F.col("prev") == "free") & (F.col("level") == "paid")).alias("upgrades"),
        F.count_if((F.col("prev") == "paid") & (F.col("level") == "free")).alias("downgrades"),
    )


# Current user rows ------------------------------------------------------------

USER_COLUMNS = ["first_name", "last_name", "gender", "level"]


def _user_candidate(ts, level, first, last, gender) -> "F.Column":
    # Greatest wins: newest ts, then paid over free, then names and gender in
    # byte order with nulls lowest.
    rank = F.when(level == "paid", 2).when(level == "free", 1).otherwise(0)
    return F.struct(
        ts.alias("ts"), rank.alias("rank"), first.alias("first_name"), last.alias("last_name"),
        gender.alias("gender"), level.alias("level"),
    )


def current_users(events: DataFrame) -> DataFrame:
    """One row per listener from its newest event: ``user_id, first_name, last_name, gender, level, updated_at``."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    best = F.max(_user_candidate(F.col("ts"), F.col("level"), F.col("first_name"),
                                 F.col("last_name"), F.col("gender")))
    return rows.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", *[F.col(f"b.{c}").alias(c) for c in USER_COLUMNS], F.col("b.ts").alias("updated_at")
    )


def merge_current_users(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two sets of current-user rows by ``user_id``, keeping the winning row of each."""
    both = stored.unionByName(updates)
    best = F.max(_user_candidate(F.col("updated_at"), F.col("level"), F.col("first_name"),
                                 F.col("last_name"), F.col("gender")))
    return both.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", *[F.col(f"b.{c}").alias(c) for c in USER_COLUMNS], F.col("b.ts").alias("updated_at")
    )


# Idle gaps and return visits ----------------------------------------------------

def session_gaps(events: DataFrame, idle_ms: int = 1_800_000) -> DataFrame:
    """Sessions split where a listener is idle for over ``idle_ms``, compared with the logged session ids.

    ``user_id, first_ts, last_ts, events, logged_sessions, split_sessions``. Events are
    first counted in slots of ``idle_ms``, which no session break can fall into, so the
    ordered scan of even the busiest listener covers one row per active slot.
    """
    rows = _distinct_events(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = rows.withColumn("slot", F.col("ts") - F.pmod("ts", F.lit(idle_ms)))
    slots = rows.groupBy("user_id", "slot").agg(F.min("ts").alias("low"), F.max("ts").alias("high"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("high").over(in_order)
    begun = slots.withColumn("begun", F.when(before.isNull() | (F.col("low") - before > idle_ms), F.col("low")))
    placed = begun.withColumn("first_ts", F.last("begun", ignorenulls=True).over(in_order))
    sessions = placed.groupBy("user_id", "first_ts").agg(F.max("high").alias("last_ts"), F.sum("n").alias("events"))
    logged = (
        rows.where(F.col("session_id").isNotNull()).select("user_id", "slot", "session_id").distinct()
        .join(placed.select("user_id", "slot", "first_ts"), ["user_id", "slot"])
        .select("user_id", "first_ts", "session_id").distinct()
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("user_id", "session_id")) > 1
    counts = logged.withColumn("shared", shared).groupBy("user_id", "first_ts").agg(
        F.count(F.lit(1)).alias("logged_sessions"), F.count_if("shared").alias("split_sessions")
    )
    return sessions.join(counts, ["user_id", "first_ts"], "left").fillna(0, ["logged_sessions", "split_sessions"])


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of first appearance and later week, how many listeners are back: ``cohort_week, weeks_later, listeners, cohort_size``."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    weeks = rows.select("user_id", F.trunc(utc_date("ts"), "week").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.join(cohorts, "user_id").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    # Everyone in a cohort is there in its first week.
    return counts.withColumn("cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week")))

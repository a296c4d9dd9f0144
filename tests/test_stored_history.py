"""Merges into stored tables: interrupted, repeated and late deliveries. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from starload.operators.activity import level_periods
from starload.plans.history import merge_level_history
from starload.plans.tables import Warehouse
from starload.plans.upsert import compact_current_users, read_current_users, upsert_current_users
from tests.conftest import bag

USERS = "user_id int, first_name string, last_name string, gender string, level string, updated_at long"


def test_user_merges_keep_stored_rows(spark):
    wh = Warehouse(spark)
    upsert_current_users(wh, spark.createDataFrame([(i, "A", "B", "F", "free", 10) for i in range(50)], USERS))
    broken = spark.createDataFrame([(1, "X", "Y", "F", "paid", 20)], USERS)
    with pytest.raises(Exception, match="stopped"):
        upsert_current_users(wh, broken.withColumn("level", F.raise_error(F.lit("stopped")).cast("string")))
    assert bag(read_current_users(wh).collect()) == bag([(i, "A", "B", "F", "free", 10) for i in range(50)])

    files = {r[0] for r in spark.table(wh.name("current_users")).select(F.input_file_name()).distinct().collect()}
    for _ in range(2):  # the second one is a repeat after a lost commit
        upsert_current_users(wh, spark.createDataFrame([(1, "X", "Y", "F", "paid", 20), (2, "old", "B", "F", "free", 5)], USERS))
    assert files < {r[0] for r in spark.table(wh.name("current_users")).select(F.input_file_name()).distinct().collect()}
    expected = bag([(i, "A", "B", "F", "free", 10) for i in range(50) if i != 1] + [(1, "X", "Y", "F", "paid", 20)])
    assert bag(read_current_users(wh).collect()) == expected
    compact_current_users(wh)
    assert spark.table(wh.name("current_users")).count() == 50
    upsert_current_users(wh, spark.createDataFrame([(99, "N", "B", None, "free", 1)], USERS))
    assert read_current_users(wh).count() == 51


def test_level_history_merges_late_events(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(6), rng.choice(["free", "paid"]), rng.randrange(40) * 1_000_000) for _ in range(150)]
    events = spark.createDataFrame(rows, "user_id int, level string, ts long")
    first, late = spark.createDataFrame(rows[:100], events.schema), spark.createDataFrame([r for r in rows[100:] if r[0] < 3], events.schema)
    so_far = first.unionByName(late)
    wh = Warehouse(spark)
    merge_level_history(wh, first, first)
    assert bag(wh.table("level_history").collect()) == bag(level_periods(first).collect())
    merge_level_history(wh, so_far, late)
    assert bag(wh.table("level_history").collect()) == bag(level_periods(so_far).collect()) != bag(level_periods(first).collect())


def test_a_merge_needs_only_the_hours_of_its_delivery(spark):
    rng = random.Random(9)
    hour, schema = 3_600_000, "user_id int, level string, ts long"
    rows = [(rng.randrange(3), rng.choice(["free", "free", "paid"]), rng.randrange(-5 * hour, 90 * hour)) for _ in range(200)]
    wh, so_far = Warehouse(spark), []
    merge_level_history(wh, spark.createDataFrame([], schema), spark.createDataFrame([], schema))
    for late in (rows[:90], rows[90:180], rows[180:]):
        so_far += late
        hours = {(user, int(ts / hour)) for user, _, ts in late}
        recent = [r for r in so_far if (r[0], int(r[2] / hour)) in hours]
        merge_level_history(wh, spark.createDataFrame(recent, schema), spark.createDataFrame(late, schema))
        want = level_periods(spark.createDataFrame(so_far, schema).checkpoint())
        assert bag(wh.table("level_history").collect()) == bag(want.collect())

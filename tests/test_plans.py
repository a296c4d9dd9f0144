"""Physical plans: no Python in the hot path, pushdown to the scan, no shuffle in the co-located join."""

import contextlib
import io

import pytest

from starload.jobs import loading, reports, star
from starload.plans import etl
from starload.schemas import EVENT_JSON_KEYS


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    star.match_songs, star.build_times, star.build_users, loading.load_json_paths, loading.scan_song_documents,
    reports.session_summary, reports.user_level_history, reports.top_songs, reports.match_rate_by_day,
])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_play_filter_and_columns_reach_the_scan(spark, sf001):
    events, songs = star.inputs(spark, sf001)
    from starload.operators.star import songplay_tuples

    text = plan(songplay_tuples(events, songs))
    assert "EqualTo(page,NextSong)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "page" in line][0]
    assert "registration" not in scan and "item_in_session" not in scan


def test_colocated_join_moves_no_rows(spark, sf001):
    # Without broadcasting, the join of the two bucketed tables must still not shuffle.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(loading.write_colocated(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text
    assert "Exchange" not in text


def test_ids_join_a_bounded_offsets_table(spark, sf001):
    from starload.operators.identity import assign_identity

    text = plan(assign_identity(spark.range(1000).repartition(5), "rid"))
    assert "BroadcastHashJoin" in text


def test_foreign_key_audit_builds_the_fact_once(spark, sf001):
    assert plan(loading.audit_foreign_keys(spark, sf001)).count("EqualTo(page,NextSong)") == 1


def test_heavy_hitters_reuse_the_counts_for_their_total(spark, sf001):
    df = reports.approx_top_songs(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("LeftOuter") == 1, final


def test_replicated_dimension_is_stored_in_key_order(spark, sf001):
    from pyspark.sql import functions as F

    from starload.operators.star import build_users
    from starload.plans.tables import Warehouse, write_replicated

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        wh = Warehouse(spark)
        out = write_replicated(build_users(spark.read.parquet(f"{sf001}/listen_events.parquet")), wh, "u", "user_id")
    finally:
        spark.conf.set(key, before)
    ids = [r.user_id for r in out.collect()]
    assert ids == sorted(ids)
    files = spark.table(wh.name("u")).groupBy(F.input_file_name().alias("f")).agg(
        F.min("user_id").alias("lo"), F.max("user_id").alias("hi")
    ).orderBy("lo").collect()
    assert len(files) > 1
    assert all(a.hi <= b.lo for a, b in zip(files, files[1:]))


def test_hot_song_partition_is_split(spark):
    """One (song, artist) holding half of all plays: the join splits its partition at run time."""
    from pyspark.sql import functions as F

    from starload.operators import star as ops

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = F.col("id")
        plays = spark.range(200_000).select(
            F.when(ids % 2 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("s"), (ids % 5000).cast("string"))).alias("song"),
            F.lit("Ann").alias("artist"), F.lit("NextSong").alias("page"),
            (F.lit(1541000000000) + ids * 1000).alias("ts"), (ids % 97).cast("int").alias("user_id"),
            F.lit("free").alias("level"), F.lit(1).alias("session_id"), F.lit("X").alias("location"),
            F.lit("UA").alias("user_agent"),
        )
        songs = spark.range(5000).select(
            F.concat(F.lit("s"), ids.cast("string")).alias("title"), F.lit("Ann").alias("artist_name"),
            F.concat(F.lit("SO"), ids.cast("string")).alias("song_id"), F.lit("AR1").alias("artist_id"),
        ).unionByName(spark.createDataFrame(
            [("Hot", "Ann", "SOHOT", "AR1")], "title string, artist_name string, song_id string, artist_id string"
        ))
        counted = ops.match_songs(ops.filter_plays(plays), songs).groupBy().count()
        assert counted.collect()[0][0] == 200_000
        text = plan(counted)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in text


def test_fact_duplicates_are_combined_before_the_shuffle(spark, sf001):
    from starload.operators.star import songplay_tuples

    events, songs = star.inputs(spark, sf001)
    tree = plan(songplay_tuples(events, songs)).split("\n\n")[0].splitlines()
    nodes = [line.split("- ")[-1].split(" (")[0].strip() for line in tree]
    # Both aggregates stand above the shuffle: beneath it, a task would hold all plays of its part of a file.
    first = nodes.index("Exchange")
    assert nodes[first - 2 : first] == ["HashAggregate", "HashAggregate"] and nodes[first + 1] != "HashAggregate"


def test_tasks_that_remove_repeated_plays_follow_the_number_of_events(spark, sf0001, monkeypatch):
    from starload.operators import star as ops

    events, songs = star.inputs(spark, sf0001)
    monkeypatch.setattr(ops, "EVENTS_PER_TASK", 50)
    tuples = ops.songplay_tuples(events, songs)
    assert tuples.rdd.getNumPartitions() == -(-events.count() // 50)
    assert ops.songplay_tuples(events, songs, most=1000).rdd.getNumPartitions() == 20


def test_large_buckets_get_several_files(spark, sf0001, monkeypatch):
    from pyspark.sql import functions as F

    from starload.plans import tables

    events, songs = star.inputs(spark, sf0001)
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10)
    warehouse = tables.Warehouse(spark, buckets=4)
    warehouse.reset()
    etl.load_star(warehouse, events, songs)
    plays = warehouse.table("songplays")
    files = plays.select(F.col("_metadata.file_path").alias("file")).groupBy("file").count()
    assert files.count() > 8
    # Each file belongs to one bucket, so the join by bucket finds every play.
    joined = plays.join(warehouse.table("times").hint("merge"), "start_time")
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == plays.count() > 100


def test_listing_load_errors_parses_each_record_once(spark, sf0001):
    lines, documents = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("log_lines", "song_docs"))
    rejects = etl.load_errors(lines, list(EVENT_JSON_KEYS), documents)
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    # For both deliveries: one parse for the values and one for the check that a record is a single object.
    assert 2 <= plan.lower().count("from_json(") <= 6, plan.lower().count("from_json(")

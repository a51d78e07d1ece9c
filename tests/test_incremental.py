"""Incremental loads: a second run changes nothing, a re-written game replaces
only its own rows, and the first run of an append loads everything."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from huckline.operators import incremental
from huckline.plans import lake_jobs, warehouse_jobs
from huckline.sources.lake import read_partitioned, write_partitioned


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_refresh_twice_processes_nothing_the_second_time(spark):
    lake = os.path.join(_fresh(), "lake")
    # A window covering no schedule date processes nothing at all.
    assert lake_jobs.refresh_recent_games_job(spark, _root(), "2030-01-01", lake=lake).count() == 0
    from huckline.functions.columns import game_date
    from huckline.sources.tables import read_table
    last = read_table(spark, _root(), "season_games").agg(F.max(game_date("gameID"))).first()[0]
    as_of = (last + dt.timedelta(days=1)).isoformat()
    first = {r[0] for r in lake_jobs.refresh_recent_games_job(
        spark, _root(), as_of, lake=lake).collect()}
    second = lake_jobs.refresh_recent_games_job(spark, _root(), as_of, lake=lake)
    assert second.count() == 0
    stored = {r[0] for r in read_partitioned(spark, lake, "games").select("game_id").distinct()
              .collect()}
    assert first == stored


def test_each_window_processes_exactly_its_own_games(spark):
    from huckline.functions.columns import game_date
    from huckline.sources.tables import read_table
    lake = os.path.join(_fresh(), "lake")
    landed = read_table(spark, _root(), "game_events").select("game_id").join(
        read_table(spark, _root(), "game_summaries").select("game_id"), "game_id")
    scheduled = read_table(spark, _root(), "season_games").select(F.col("gameID").alias("game_id"))
    days = {r[0]: r[1] for r in landed.join(scheduled, "game_id").select("game_id", game_date("game_id")).distinct().collect()}
    done = set()
    for as_of in (max(days.values()) + dt.timedelta(days=1), min(days.values()) + dt.timedelta(days=7)):
        window = {g for g, day in days.items() if as_of - dt.timedelta(days=14) <= day < as_of}
        found = {r[0] for r in lake_jobs.refresh_recent_games_job(spark, _root(), as_of.isoformat(), lake=lake).collect()}
        assert window and found == window
        done |= window
    assert {r[0] for r in read_partitioned(spark, lake, "games").select("game_id").distinct().collect()} == done


def test_a_processed_game_without_rows_loses_its_old_ones(spark):
    root = _fresh()
    rows = [("2024-05-01-AAA-BBB", 1), ("2024-05-09-CCC-DDD", 3), ("2024-06-01-AAA-CCC", 4)]
    write_partitioned(spark.createDataFrame(rows, "game_id string, v int"), root, "facts")
    corrected = spark.createDataFrame([(rows[0][0],), (rows[2][0],)], "game_id string")
    write_partitioned(spark.createDataFrame([], "game_id string, v int"), root, "facts", games=corrected)
    # June has no rows any more, May keeps the other game's.
    assert [r["v"] for r in read_partitioned(spark, root, "facts").collect()] == [3]
    write_partitioned(spark.createDataFrame([rows[2]], "game_id string, v int"), root, "facts")
    assert sorted(r["v"] for r in read_partitioned(spark, root, "facts").collect()) == [3, 4]


def test_overriding_keeps_the_partitioning(spark):
    target = os.path.join(_fresh(), "records")
    rows = spark.createDataFrame([(1, 2024), (2, 2025)], "id int, season int")
    for override in (False, True):
        incremental.write_skip_existing(rows, target, ["season"], override=override, partition_by=["season"])
        assert sorted(x for x in os.listdir(target) if "=" in x) == ["season=2024", "season=2025"]
        assert spark.read.parquet(target).count() == 2


def test_listing_a_lake_adds_nothing_to_it(spark):
    lake = os.path.join(_fresh(), "lake")
    lake_jobs.archive_raw(spark.read.parquet(f"{_root()}/game_events.parquet").limit(3), f"{lake}/game_events")
    ids = [lake_jobs.list_lake_games_job(spark, _root(), lake).count() for _ in range(2)]
    assert ids[0] == ids[1] and spark.read.parquet(f"{lake}/game_events").count() == 3


def test_rewriting_a_game_replaces_only_its_rows(spark):
    root = _fresh()
    rows = [("2024-05-01-AAA-BBB", 1), ("2024-05-01-AAA-BBB", 2), ("2024-05-09-CCC-DDD", 3),
            ("2024-06-01-AAA-CCC", 4)]
    df = spark.createDataFrame(rows, "game_id string, v int")
    write_partitioned(df, root, "facts")
    again = spark.createDataFrame([("2024-05-01-AAA-BBB", 9)], "game_id string, v int")
    write_partitioned(again, root, "facts")
    got = sorted((r["game_id"], r["v"], r["month"])
                 for r in read_partitioned(spark, root, "facts").collect())
    assert got == [("2024-05-01-AAA-BBB", 9, "05"), ("2024-05-09-CCC-DDD", 3, "05"),
                   ("2024-06-01-AAA-CCC", 4, "06")]


def test_append_new_games_first_and_later_runs(spark):
    target = os.path.join(_fresh(), "stg")
    src = spark.createDataFrame([("2024-05-01-AAA-BBB", 1), ("2025-05-01-AAA-BBB", 2)],
                                "game_id string, v int")
    first = sorted(r[0] for r in incremental.append_new_games(src, target, "2025-06-01").collect())
    assert first == ["2024-05-01-AAA-BBB", "2025-05-01-AAA-BBB"]
    later = spark.createDataFrame([("2024-07-01-AAA-BBB", 3), ("2025-05-01-AAA-BBB", 5),
                                   ("2025-07-01-CCC-DDD", 6)], "game_id string, v int")
    added = sorted(r[0] for r in incremental.append_new_games(later, target, "2025-06-01")
                   .collect())
    assert added == ["2025-07-01-CCC-DDD"]
    stored = sorted((r[0], r[1]) for r in spark.read.parquet(target).collect())
    assert stored == [("2024-05-01-AAA-BBB", 1), ("2025-05-01-AAA-BBB", 2),
                      ("2025-07-01-CCC-DDD", 6)]


def test_upsert_and_replace_are_idempotent(spark):
    target = os.path.join(_fresh(), "schedule")
    once = sorted(map(tuple, warehouse_jobs.upsert_by_key_job(spark, _root(), target).collect()))
    twice = sorted(map(tuple, warehouse_jobs.upsert_by_key_job(spark, _root(), target).collect()))
    assert once == twice
    assert len({r[0] for r in once}) == len(once)
    teams = os.path.join(_fresh(), "teams")
    a = sorted(map(tuple, warehouse_jobs.replace_by_key_job(spark, _root(), target=teams).collect()))
    b = sorted(map(tuple, warehouse_jobs.replace_by_key_job(spark, _root(), target=teams).collect()))
    assert a == b


def test_missing_games_needs_an_ordered_range(spark):
    import pytest
    sched = spark.createDataFrame([("2024-05-01-AAA-BBB",)], "gameID string")
    with pytest.raises(ValueError):
        incremental.missing_games(sched, sched.withColumnRenamed("gameID", "game_id"),
                                  "2024-05-02", "2024-05-01")

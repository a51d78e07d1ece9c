"""The warehouse run adds what is new and nothing else; views keep every fact row."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from huckline.plans import game_jobs, lake_jobs, warehouse_run
from huckline.sources.tables import current_documents, read_table

TABLES = ["game_events", "game_summaries", "season_games", "season_teams", "season_players"]


def fresh():
    return tempfile.mkdtemp(prefix="run-")


def counts(df):
    return {r["table_name"]: r["n_rows"] for r in df.collect()}


def test_a_run_adds_only_new_games(spark, sf001):
    landed = read_table(spark, sf001, "game_events").select("game_id").join(
        read_table(spark, sf001, "game_summaries").select("game_id"), "game_id", "left_semi")
    late = landed.agg(F.max("game_id")).first()[0]
    before = fresh()
    for name in TABLES:
        rows = read_table(spark, sf001, name)
        if name in ("game_events", "game_summaries"):
            rows = rows.where(F.col("game_id") != late)
        rows.write.parquet(f"{before}/{name}.parquet")
    work = fresh()
    run = {"warehouse": f"{work}/warehouse", "lake": f"{work}/lake"}
    first = counts(warehouse_run.refresh_warehouse_job(spark, before, **run))
    again = counts(warehouse_run.refresh_warehouse_job(spark, before, **run))
    assert again == first and first["fct_throws"] > 0
    after = counts(warehouse_run.refresh_warehouse_job(spark, sf001, **run))
    assert after["fct_games"] == first["fct_games"] + 2
    marts = spark.read.parquet(f"{run['warehouse']}/mart_team_game_stats")
    assert marts.where(F.col("game_id") == late).count() == 2
    assert after["mart_team_game_stats"] == first["mart_team_game_stats"] + 2


@pytest.mark.parametrize("view, job", [
    (warehouse_run.fct_throws_job, game_jobs.throw_facts_job),
    (warehouse_run.fct_games_job, game_jobs.team_game_rows_job),
    (warehouse_run.fct_pulls_job, game_jobs.pull_facts_job),
    (warehouse_run.fct_point_lineups_job, game_jobs.lineup_stints_job),
    (warehouse_run.fct_blocks_job, game_jobs.block_facts_job)])
def test_views_hold_every_fact_row_once(spark, sf001, view, job):
    target = f"{fresh()}/staged"
    rows = view(spark, sf001, target)
    n = job(spark, sf001).count()
    assert rows.count() == n
    assert rows.where(F.col("season") != F.substring("ext_game_id", 1, 4).cast("int")).isEmpty()
    assert view(spark, sf001, target).count() == n


def test_scanned_documents_come_back_as_stored(spark, sf001):
    lake = f"{fresh()}/lake"
    lake_jobs.write_event_lake(spark, sf001, lake)
    docs = current_documents(read_table(spark, sf001, "game_events"))
    some = docs.select("game_id").orderBy("game_id").limit(3)
    ids = some.unionByName(some).unionByName(spark.createDataFrame([("2024-01-01-NO-NE",)], "game_id string"))
    want = {r["game_id"]: r for r in docs.join(some, "game_id", "left_semi").select(
        "game_id", "fetched_at", "homeEvents", "awayEvents").collect()}
    for fmt in ("parquet", "json"):
        got = lake_jobs.scan_event_lake(spark, sf001, lake, ids, fmt).select(
            "game_id", "fetched_at", "homeEvents", "awayEvents").collect()
        assert len(got) == len(want) and {r["game_id"]: r for r in got} == want
    with pytest.raises(ValueError):
        lake_jobs.scan_games_job(spark, sf001, fmt="csv")

"""Streams with a state for each game, fed in portions and restarted, on landings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from huckline.plans import lake_jobs
from huckline.session import fresh_workspace
from huckline.sources.lake import read_partitioned
from huckline.sources.tables import read_table
from huckline.streaming import games

START = dt.datetime(2024, 5, 1)
SUMMARY = "game_id string, fetched_at timestamp, game struct<status_id int, score_home int, score_away int>"


def days(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def land(spark, rows, schema, folder):
    """One file for each call, beside those already there."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_reads_only_the_landings_of_its_games(spark, sf001, monkeypatch):
    events, summaries = read_table(spark, sf001, "game_events"), read_table(spark, sf001, "game_summaries")
    work, read = fresh_workspace(spark, "stream"), []
    run = lambda: games.stream_new_games(spark, f"{work}/landing", f"{work}/lake", f"{work}/checkpoint", events.schema, summaries.schema).awaitTermination()
    whole = games._read
    monkeypatch.setattr(games, "_read", lambda spark, places, *rest: read.append({r.game_id for r in places.select("game_id").collect()}) or whole(spark, places, *rest))
    ids = sorted(r.game_id for r in events.join(summaries, "game_id", "left_semi").select("game_id").distinct().collect())
    late = F.col("game_id") == ids[-1]
    for part in (~late, late):
        for name, df in (("game_events", events), ("game_summaries", summaries)):
            df.where(part).write.mode("append").parquet(f"{work}/landing/{name}")
        run()
    assert read[-1] == {ids[-1]} and set().union(*read) == {*ids}
    lake = fresh_workspace(spark, "lake")
    lake_jobs.process_games_job(spark, sf001, lake=lake).count()
    for entity in ("throws", "pulls", "games"):
        streamed, stored = (read_partitioned(spark, x, entity) for x in (f"{work}/lake", lake))
        assert streamed.exceptAll(stored.select(streamed.columns)).isEmpty() and streamed.count() == stored.count()

"""Corrected games and published game pages. The landings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from huckline.plans import lake_jobs
from huckline.sources.lake import read_partitioned
from tests.games import FETCHED, WORKED_AWAY, WORKED_HOME, WORKED_ID, events_frame


def rows(df):
    return sorted(map(repr, df.collect()))


def test_corrected_games_end_with_the_facts_of_their_current_document(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    later = FETCHED + dt.timedelta(days=1)
    summary = spark.read.parquet(f"{sf001}/game_summaries.parquet").limit(1)
    same, alone = "2024-05-05-AAA-BBB", "2024-05-06-AAA-BBB"
    events_frame(spark, [
        (WORKED_ID, FETCHED, WORKED_HOME[:6], WORKED_AWAY[:5]),  # landed before the game was over
        (WORKED_ID, later, WORKED_HOME, WORKED_AWAY), (WORKED_ID, later, WORKED_HOME, WORKED_AWAY),
        (same, FETCHED, WORKED_HOME, WORKED_AWAY), (same, later, WORKED_HOME, WORKED_AWAY),
        (alone, FETCHED, WORKED_HOME[:6], []), (alone, later, WORKED_HOME, []),  # has no summary
    ]).write.parquet(f"{root}/game_events.parquet")
    ids = F.explode(F.array(F.lit(WORKED_ID), F.lit(same)))
    summary.withColumn("game_id", ids).write.parquet(f"{root}/game_summaries.parquet")

    lake, direct = f"{root}/lake", f"{root}/direct"
    first = lake_jobs.GamePipeline.from_root(spark, root)
    first.docs = lake_jobs.current_documents(first.game_events, first=True)
    lake_jobs.write_facts(first, lake)
    first.release()
    before = read_partitioned(spark, lake, "throws").where(F.col("game_id") == WORKED_ID).count()
    lake_jobs.process_games_job(spark, root, direct)
    after = read_partitioned(spark, direct, "throws").where(F.col("game_id") == WORKED_ID).count()
    got = lake_jobs.reprocess_corrected_games_job(spark, root, lake).collect()
    assert [tuple(r) for r in got] == [(WORKED_ID, 3, before, after)] and before < after
    for table in lake_jobs.FACT_TABLES:
        assert rows(read_partitioned(spark, lake, table)) == rows(read_partitioned(spark, direct, table)), table
    assert lake_jobs.reprocess_corrected_games_job(spark, root, lake).count() == 0

"""Jobs over event logs read and shuffle only the event fields that they need."""

from __future__ import annotations

import pytest

from huckline.plans import game_jobs
from huckline.plans.pipeline import GamePipeline


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", [game_jobs.segment_points_job, game_jobs.game_points_job, game_jobs.segment_possessions_job,
                                 game_jobs.weave_possessions_job])
def test_other_event_fields_are_not_read(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "throwerX" not in plan and "puller" not in plan


def test_points_are_not_stored_in_between(spark, sf001):
    assert "InMemoryRelation" not in _plan(game_jobs.segment_points_job(spark, sf001))


@pytest.mark.parametrize("table, others", [("stints", ["throwerX", "puller", "defender"]), ("pulls", ["throwerX", "lineup", "defender"])])
def test_fact_tables_read_their_own_fields(spark, sf001, table, others):
    plan = _plan(getattr(GamePipeline.from_root(spark, sf001, share=False), table))
    assert not [field for field in others if field in plan]


@pytest.mark.parametrize("table", ["throws_full", "stints"])
def test_events_are_not_shuffled_or_sorted(spark, sf001, table):
    plan = _plan(getattr(GamePipeline.from_root(spark, sf001, share=False), table))
    after_counting = plan[:plan.index("MapInArrow")]
    assert not [step for step in ("Exchange", "Sort", "Window", "Join") if step in after_counting]

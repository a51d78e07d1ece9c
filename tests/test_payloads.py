"""Raw payloads: response quarantine, season records, pages, JSON and CSV round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from huckline.plans.payload_jobs import BAD, ENTITIES, EVENT_LOGS, PLAYER_LINES, SUMMARY, ingest_game_payloads
from huckline.sources.lake import read_partitioned
from huckline.sources.tables import read_table


def test_responses_of_single_games(spark):
    # Made-up responses.
    schemas = {entity: spark.createDataFrame([], fields).schema for entity, fields in {
        PLAYER_LINES: "team_id string, goals int", SUMMARY: "game struct<id:bigint,city:string>, fetched_at timestamp",
        EVENT_LOGS: "homeEvents array<struct<type:int,x:double>>, awayEvents array<struct<type:int,x:double>>"}.items()}
    one, two, three = "2024-05-01-A-B", "2024-05-02-A-B", "2025-05-01-A-B"
    lines = '{"data": [{"team_id": "réds", "goals": 1}, {"team_id": "réds", "goals": 1}, {"goals": null}]}'
    rows = [(one, PLAYER_LINES, lines), (one, EVENT_LOGS, '{"data": {"homeEvents": [{"type": 1, "x": 0.1}, null, {"x": -3}], "awayEvents": []}}'),
            (one, SUMMARY, '{"game": {"id": 5}, "fetched_at": "2024-05-02T03:04:05.000006Z"}'),
            (two, PLAYER_LINES, '{"data": [{"team_id'), (two, EVENT_LOGS, None), (two, SUMMARY, '{"error": "gone"}'),
            (three, PLAYER_LINES, '{"data": []}'), (three, EVENT_LOGS, "<html>"), (three, SUMMARY, " ")]
    land = lambda rows, **options: {tuple(r) for r in ingest_game_payloads(
        spark, spark.createDataFrame(rows, "game_id string, entity string, body string"), schemas, target, **options).collect()}
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "lake")
    counts = {(g, e, 0) for g in (one, two) for e in ENTITIES}
    first = counts - {(one, e, 0) for e in ENTITIES} | {(one, PLAYER_LINES, 3), (one, EVENT_LOGS, 3), (one, SUMMARY, 1)}
    assert land(rows, end="2024-12-31") == first
    stored = lambda entity: read_partitioned(spark, target, entity)
    assert sorted(map(str, stored(PLAYER_LINES).select("team_id", "goals").collect())) == ["Row(team_id='réds', goals=1)"] * 2 + ["Row(team_id=None, goals=None)"]
    assert stored(EVENT_LOGS).first()["homeEvents"] == [(1, 0.1), None, (None, -3.0)]
    assert stored(SUMMARY).select(F.date_format("fetched_at", "HH:mm:ss.SSSSSS"), "game.id").first() == ("03:04:05.000006", 5)
    bad = lambda: {(r["game_id"], r["entity"]) for r in spark.read.parquet(f"{target}/{BAD}").collect()}
    assert bad() == {(two, PLAYER_LINES), (two, SUMMARY)}
    # What has landed is skipped unless overridden; the late game is new.
    changed = [(one, SUMMARY, '{"game": {"id": 6}}'), (one, PLAYER_LINES, '{"data": [{"goals": 2}]}'), *rows[3:]]
    land(changed)
    assert stored(SUMMARY).first()["game"]["id"] == 5 and stored(PLAYER_LINES).count() == 3 and (three, EVENT_LOGS) in bad()
    assert (one, PLAYER_LINES, 1) in land(changed[:2], override=True)
    assert stored(SUMMARY).first()["game"]["id"] == 6 and stored(EVENT_LOGS).count() == 1


def test_landed_documents_are_read_in_small_batches(spark, sf001):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(key, "4096")
    read_table(spark, sf001, "game_events")
    assert int(spark.conf.get(key)) <= 128

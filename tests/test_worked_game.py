"""The hand-derived game: points, possessions, defenders, facts and box scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huckline.operators import boxscore, facts, marts
from huckline.operators.timeline import GameTimeline
from tests.games import worked_game


@pytest.fixture(scope="module")
def timeline(spark):
    docs, summ = worked_game(spark)
    return GameTimeline(docs, summ)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_game_points(timeline):
    got = sorted(rows(timeline.game_points, "point_id", "quarter", "receiver", "scorer",
                      "home_score", "away_score"))
    assert got == [(1, 0, "H", "H", 0, 0), (2, 0, "A", "H", 1, 0),
                   (3, 0, "A", None, 2, 0), (4, 1, "A", "A", 2, 0)]


def test_throws_woven_with_defenders(timeline):
    full = facts.throw_facts_full(timeline)
    got = sorted(rows(full, "side", "ord", "point_id", "possession_id", "sequence_id",
                      "defender_id", "throw_type", "yards_thrown"), key=lambda r: (r[3], r[4]))
    assert got == [
        ("H", 1, 1, 1, 1, None, "pass", 10.0),
        ("H", 2, 1, 1, 2, "a2", "huck", 0.0),
        ("A", 3, 1, 2, 1, None, "dump", -5.0),
        ("A", 4, 1, 2, 2, "h3", "pass", 0.0),
        ("H", 5, 1, 3, 1, None, "swing", 5.0),
        ("H", 6, 1, 3, 2, None, "huck", 35.0),
        ("A", 8, 2, 4, 1, "h3", "dump", 0.0),
        ("A", 11, 4, 5, 1, None, "pass", 10.0),
    ]
    flags = {(r["side"], r["ord"]): r for r in full.collect()}
    assert flags[("H", 2)]["is_throwaway"] and flags[("H", 2)]["is_block"]
    assert flags[("H", 2)]["is_huck"]
    assert flags[("A", 4)]["is_drop"] and flags[("A", 4)]["is_block"]
    assert flags[("H", 5)]["is_hockey_assist"]
    assert flags[("H", 6)]["is_assist"] and flags[("H", 6)]["is_huck"]
    a8 = flags[("A", 8)]
    assert a8["is_throwaway"] and a8["is_callahan"] and a8["is_block"] and a8["is_interception"]
    assert not a8["is_huck"]
    assert flags[("A", 11)]["is_assist"]


def test_stints(timeline):
    st = facts.lineup_stints(timeline)
    got = sorted(rows(st, "side", "point_id", "line_type", "stint_start_time", "stint_end_time",
                      "is_stint_scoring"))
    assert got == sorted([
        ("H", 1, "O", 0, 40, False), ("H", 1, "O", 40, 60, True),
        ("A", 1, "D", 0, 40, False), ("A", 1, "D", 40, 60, False),
        ("H", 2, "D", 60, 715, True), ("A", 2, "O", 60, 720, False),
        ("H", 3, "D", 715, 720, False), ("H", 4, "D", 0, 720, False),
        ("A", 4, "O", 0, 720, True),
    ])


def test_pulls_and_blocks(timeline):
    pulls = sorted(rows(facts.pull_facts(timeline), "point_id", "pull_sequence", "puller_id",
                        "hangtime_seconds", "is_out_of_bounds"))
    assert pulls == [(1, 1, "a1", None, False), (2, 1, "h1", None, False),
                     (2, 2, "h1", 6.5, False), (4, 1, "h2", None, True)]
    blocks = sorted(rows(facts.block_facts(timeline, facts.throw_facts_full(timeline)),
                         "defender_id", "point_id", "possession_id", "sequence_id",
                         "is_callahan"))
    assert blocks == [("a2", 1, 1, 2, False), ("h3", 1, 2, 2, False), ("h3", 2, 4, 1, True)]


def test_box_scores_differ_as_designed(timeline):
    docs, summ = worked_game(timeline.docs.sparkSession)
    full = facts.throw_facts_full(timeline)
    pulls, stints = facts.pull_facts(timeline), facts.lineup_stints(timeline)
    blocks = facts.block_facts(timeline, full)
    box = {r["player_id"]: r for r in
           boxscore.player_box_score(full, pulls, stints, blocks, summ).collect()}
    h3 = box["h3"]
    assert (h3["blocks"], h3["d_points_played"], h3["seconds_played"]) == (2, 3, 1420)
    assert (h3["goals"], h3["o_points_scored"]) == (1, 1)
    assert box["h1"]["recorded_pulls_hangtime"] == 6500
    assert box["h3"]["team"] == "team-1"
    mart = {r["player_id"]: r for r in
            marts.mart_player_game_stats_full(stints, full, pulls).collect()}
    assert (mart["h3"]["blocks"], mart["h3"]["d_points_played"],
            mart["h3"]["seconds_played"]) == (2, 3, 1420)
    assert (mart["h3"]["goals"], mart["h3"]["o_points_played"]) == (0, 1)
    assert mart["h1"]["avg_hangtime_seconds"] == 6.5


def test_classify_edge_cases(spark):
    df = spark.createDataFrame(
        [(18, 0.0, 0.0, 0.0, 40.0), (18, 0.0, 90.0, 0.0, 110.0), (18, 0.0, 50.0, 0.0, 50.0),
         (18, 0.0, None, 0.0, 40.0), (18, 0.0, 10.0, 10.0, 20.0), (18, None, 10.0, 0.0, 55.0)],
        "type int, throwerX double, throwerY double, receiverX double, receiverY double")
    df = df.withColumns({"turnoverX": F.lit(None).cast("double"),
                         "turnoverY": F.lit(None).cast("double")})
    got = rows(facts.throw_geometry(df), "yards", "is_huck", "throw_type")
    assert got == [(40.0, True, "huck"), (10.0, False, "pass"), (0.0, False, "pass"),
                   (None, False, None), (10.0, False, "pass"), (45.0, True, None)]

"""Serving analytics against brute-force versions on small rows and sample games."""

from __future__ import annotations

import math
import os

from huckline.operators import serving
from huckline.plans.pipeline import GamePipeline


def test_percentiles_count_strictly_smaller_values(spark):
    rows = [(2024, "a", 5, 1), (2024, "b", 5, 2), (2024, "c", 7, 0), (2024, "d", None, 4),
            (2025, "e", 1, 1)]
    df = spark.createDataFrame(rows, "season int, player_id string, goals bigint, "
                                     "turnovers bigint")
    long = serving.long_metrics(df, ["season", "player_id"], ["goals", "turnovers"])
    got = {(r["season"], r["player_id"], r["metric"]): (r["percentile"], r["band"])
           for r in serving.percentiles(long, ["season"]).collect()}

    def brute(season, metric, higher_better):
        vals = {p: v for s, p, *vs in rows if s == season
                for m, v in zip(("goals", "turnovers"), vs) if m == metric and v is not None}
        out = {}
        for p, v in vals.items():
            pct = math.floor(100 * sum(1 for w in vals.values() if w < v) / len(vals) + 0.5)
            pct = pct if higher_better else 100 - pct
            out[(season, p, metric)] = (pct, "hi" if pct >= 75 else "mid" if pct >= 40 else "lo")
        return out

    want = {}
    for season in (2024, 2025):
        want.update(brute(season, "goals", True))
        want.update(brute(season, "turnovers", False))
    assert got == want


def test_top_performers_break_ties_by_id(spark):
    rows = [(2024, "t", "p3", 4, 0, 0, 0), (2024, "t", "p1", 4, 0, 0, 0),
            (2024, "t", "p2", 9, 0, 0, 0), (2024, "t", "p4", 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, "season int, team string, player_id string, goals bigint, "
                                     "assists bigint, blocks bigint, completions bigint")
    got = [(r["place"], r["player_id"], r["value"]) for r in
           serving.top_performers(df).where("category = 'goals'").orderBy("place").collect()]
    assert got == [(1, "p2", 9), (2, "p1", 4), (3, "p3", 4)]


def test_compare_entities_honours_lower_is_better_and_ties(spark):
    cols = list(serving.BADGE_METRICS)
    stats = spark.createDataFrame(
        [(2024, "l", 3, 1, 10, 2, 50.0, None, 4), (2024, "r", 2, 1, 12, 2, 60.0, 10.0, 6)],
        "season int, player_id string, goals bigint, assists bigint, completions bigint, "
        "blocks bigint, completion_pct double, huck_pct double, turnovers bigint")
    pairs = spark.createDataFrame([(2024, "l", "r")], "season int, left_id string, right_id string")
    got = {r["metric"]: r["winner"] for r in serving.compare_entities(stats, pairs).collect()}
    assert set(got) == set(cols)
    assert got == {"goals": "left", "assists": None, "completions": "right", "blocks": None,
                   "completion_pct": "right", "huck_pct": None, "turnovers": "left"}


def test_matchup_formula(spark):
    games = spark.createDataFrame(
        [("2026-07-01-AAA-BBB", "a", "b", "Upcoming", 2026, None),
         ("2026-07-02-CCC-BBB", "c", "b", "Upcoming", 2026, None)],
        "gameID string, awayTeamID string, homeTeamID string, status string, season int, "
        "updateTimestamp timestamp")
    ratings = spark.createDataFrame(
        [("b", 2026, "2026-06-01 00:00:00", 1.0), ("b", 2026, "2026-06-20 00:00:00", 3.0),
         ("a", 2026, "2026-06-20 00:00:00", 2.0)],
        "teamID string, year int, published_at string, aec double") \
        .selectExpr("teamID", "year", "cast(published_at as timestamp) published_at", "aec")
    team_stats = spark.createDataFrame([("b", 2026, 12.5), ("a", 2026, 11.49)],
                                       "team string, season int, score_for double")
    got = {r["game_id"]: tuple(r[1:]) for r in
           serving.predict_matchups(games, ratings, team_stats).collect()}
    home = math.floor(100 / (1 + math.exp(-(3.0 - 2.0 + 0.4) / 3)) + 0.5)
    assert got["2026-07-01-AAA-BBB"] == (home, 100 - home, 13, 11)
    assert got["2026-07-02-CCC-BBB"] == (None, None, 13, None)


def test_throws_near_equals_all_pairs_distance(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    throws = GamePipeline.from_root(spark, root).throws_full
    ends = [(r["end_x"], r["end_y"], r["throw_type"], r["is_completion"])
            for r in throws.select("end_x", "end_y", "throw_type", "is_completion").collect()
            if r["end_x"] is not None and r["end_y"] is not None]
    probes = [(1, 0.0, 50.0), (2, 10.0, 101.5), (3, -20.0, 20.0), (4, 3.3, 77.7)]
    pdf = spark.createDataFrame(probes, "probe_id bigint, x double, y double")
    got = {(r["probe_id"], r["throw_type"]): (r["n"], round(r["completion_pct"], 9), r["zone_label"])
           for r in serving.throws_near(throws, pdf, 5.0).collect()}
    want = {}
    for pid, px, py in probes:
        near = {}
        for x, y, t, c in ends:
            if math.hypot(x - px, y - py) < 5.0:
                n, k = near.get(t, (0, 0))
                near[t] = (n + 1, k + bool(c))
        for t, (n, k) in near.items():
            if n >= 2:
                zone = "end zone" if py >= 100 else str(math.floor(py))
                want[(pid, t)] = (n, round(100.0 * k / n, 9), zone)
    assert got == want


def test_direction_sectors_cover_every_completion(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    throws = GamePipeline.from_root(spark, root).throws_full
    hist = serving.direction_histogram(throws)
    per = {(r["player_id"], r["role"]): r for r in
           hist.groupBy("player_id", "role").agg({"n": "sum", "sector": "count",
                                                  "scaled": "max"}).collect()}
    assert all(r["count(sector)"] == 12 and r["max(scaled)"] == 1.0 for r in per.values())
    full = throws.where("is_completion and start_x is not null and start_y is not null "
                        "and end_x is not null and end_y is not null")
    throws_by = {r[0]: r[1] for r in full.groupBy("thrower_id").count().collect()
                 if r[0] is not None}
    assert {p: r["sum(n)"] for (p, role), r in per.items() if role == "throw"} == throws_by

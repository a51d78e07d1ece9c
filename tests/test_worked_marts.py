"""Marts, season lines, views and reports of the hand-derived game, and of rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from huckline.operators import boxscore, facts, marts, seasons
from huckline.operators.timeline import GameTimeline, build_timeline
from tests.games import WORKED_ID, worked_game


class Worked:
    def __init__(self, spark):
        docs, self.summaries = worked_game(spark)
        self.timeline = GameTimeline(docs, self.summaries)
        self.throws = facts.throw_facts_full(self.timeline).persist()
        self.pulls, self.stints = facts.pull_facts(self.timeline).persist(), facts.lineup_stints(self.timeline).persist()
        self.blocks = facts.block_facts(self.timeline, self.throws).persist()


@pytest.fixture(scope="module")
def game(spark):
    return Worked(spark)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_pass_network(game):
    got = marts.mart_player_game_throws(game.throws)
    kinds = [f"{t}_{n}" for t in ("pass", "dump", "swing", "huck") for n in ("attempts", "completions")]
    assert rows(got, "season", "game_id", "thrower_id", "receiver_id", "attempts", "completions", *kinds) == [
        (2024, WORKED_ID, "a1", "a2", 1, 1, 1, 1, 0, 0, 0, 0, 0, 0), (2024, WORKED_ID, "a1", "a3", 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        (2024, WORKED_ID, "a2", "a1", 1, 1, 0, 0, 1, 1, 0, 0, 0, 0), (2024, WORKED_ID, "h1", "h2", 2, 2, 1, 1, 0, 0, 1, 1, 0, 0),
        (2024, WORKED_ID, "h2", "h4", 1, 1, 0, 0, 0, 0, 0, 0, 1, 1)]


def test_team_mart(spark, game):
    team_rows = spark.createDataFrame([(WORKED_ID, 1, 2), (WORKED_ID, 2, 1)], "game_id string, teamSeasonId long, score int")
    players = marts.mart_player_game_stats_full(game.stints, game.throws, game.pulls)
    got = {r["team_id"]: r for r in marts.mart_team_game_stats(team_rows, players, game.stints, game.throws).collect()}
    expected = {
        "opponent_team_id": (2, 1), "score": (2, 1), "opponent_score": (1, 2), "is_win": (True, False), "completions": (3, 2), "attempts": (4, 4),
        "throwaways": (1, 1), "drops": (0, 1), "blocks": (2, 1), "yards_thrown": (50.0, 5.0), "o_points": (1, 2), "d_points": (3, 1),
        "o_possessions": (2, 2), "d_possessions": (0, 1), "o_conversion": (0.5, 0.5), "break_rate": (None, 0.0), "turnover_rate": (0.25, 0.25),
        "hucks_attempted": (2, 0), "hucks_completed": (1, 0), "red_zone_possessions": (0, 1), "red_zone_scores": (0, 1), "red_zone_conversion_rate": (None, 1.0)}
    assert {name: (got[1][name], got[2][name]) for name in expected} == expected


def test_throw_totals_and_opportunities(game):
    got = boxscore.player_throw_totals(game.throws)
    names = ["completions", "assists", "hockey_assists", "throw_attempts", "throwaways", "callahans_thrown", "hucks_attempted", "hucks_completed",
             "yards_thrown", "catches", "goals", "drops", "yards_received"]
    assert rows(got, "player_id", *names) == [
        ("a1", 1, 1, 0, 3, 1, 1, 0, 0, 10.0, 1, 0, 0, -5.0), ("a2", 1, 0, 0, 1, 0, 0, 0, 0, -5.0, 1, 1, 0, 10.0), ("a3", 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 1, 0.0),
        ("h1", 2, 0, 1, 2, 0, 0, 0, 0, 15.0, 0, 0, 0, 0.0), ("h2", 1, 1, 0, 2, 1, 0, 2, 1, 35.0, 2, 0, 0, 15.0), ("h4", 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 1, 1, 0, 35.0)]
    # Home had the disc twice in point 1 and scored once; away once there, and once in points 2 and 4 each.
    got = boxscore.player_opportunities(game.throws, game.stints)
    away, home = (3, 1, 2, 1), (2, 1, 3, 2)
    assert rows(got, "player_id", "o_opportunities", "o_opportunity_scores", "d_opportunities", "d_opportunity_stops") == [
        ("a1", *away), ("a2", *away), ("a3", *away), ("h1", *home), ("h2", *home), ("h3", *home), ("h4", 2, 1, 1, 1)]


def test_teams_of_players(game):
    got = boxscore.resolve_player_team(game.throws, game.pulls, game.stints, game.blocks, game.summaries)
    # h2's throwaway has no receiver; that nobody has no team in the report.
    assert rows(got.where("credited"), "player_id", "team") == [(f"a{k}", "team-2") for k in (1, 2, 3)] + [(f"h{k}", "team-1") for k in (1, 2, 3, 4)]
    assert rows(got.where("NOT credited"), "player_id") == [(None,)]
    timed = game.pulls.limit(1).select(*[F.lit(v).cast(t).alias(n) if n in new else F.col(n) for n, t in game.pulls.dtypes for new in [{"puller_id": None, "hangtime_seconds": 5.0}] for v in [new.get(n)]])
    got = boxscore.resolve_player_team(game.throws, game.pulls.unionByName(timed), game.stints, game.blocks, game.summaries)
    assert got.where("credited AND player_id IS NULL").count() == 1


def test_timeline_order(game):
    got = build_timeline(game.timeline).orderBy("timeline_seq")
    kinds = [(r["point_id"], r["row_kind"], r["side"], r["ord"]) for r in got.collect()]
    assert kinds == [
        (1, "line", "H", 0), (1, "line", "H", 4), (1, "line", "A", 0), (1, "line", "A", 5), (1, "pull", "A", 1), (1, "block", "H", 3), (1, "block", "A", 2),
        (1, "throw", "H", 1), (1, "throw", "H", 2), (1, "throw", "A", 3), (1, "throw", "A", 4), (1, "throw", "H", 5), (1, "throw", "H", 6),
        (2, "line", "H", 7), (2, "pull", "H", 8), (2, "pull", "H", 9), (2, "line", "A", 7), (2, "block", "H", 10), (2, "throw", "A", 8),
        (3, "line", "H", 11), (4, "line", "H", 13), (4, "pull", "H", 14), (4, "line", "A", 10), (4, "throw", "A", 11)]
    assert [r["timeline_seq"] for r in got.collect()] == list(range(1, len(kinds) + 1))


def test_player_season_lines(spark):
    counts = "goals assists completions throwaways drops blocks attempts hucks_completed hucks_attempted".split()
    lines = [("2024-05-01-A-B", 1, "p", 1, 2, 10, 1, 0, 0, 12, 1, 3), ("2024-05-08-A-C", 1, "p", 0, 1, 5, 0, 1, 2, 6, 0, 0), ("2024-06-01-D-B", 7, "p", 3, 0, 0, 0, 0, 0, 0, 0, 0),
             ("2025-05-01-A-B", 2, "p", 1, 0, 0, 0, 0, 0, 0, 0, 0), ("2025-05-09-D-A", 8, "p", 0, 0, 1, 1, 1, 0, 2, 0, 1)]
    mart = spark.createDataFrame(lines, "game_id string, team_id long, player_id string, " + ", ".join(f"{x} long" for x in counts))
    slugs = spark.createDataFrame([(g, t, {1: "reds", 7: "blues", 2: "reds", 8: "blues"}[t]) for g, t, *_ in lines], "game_id string, team_season_id long, slug string")
    got = {r["season"]: tuple(r)[2:] for r in seasons.player_season_stats(mart, slugs).collect()}
    assert got == {2024: ("reds", 3, 4, 3, 15, 2, 2, pytest.approx(1500 / 18), pytest.approx(100 / 3)), 2025: ("blues", 2, 1, 0, 1, 2, 0, 50.0, 0.0)}


def test_team_season_lines(spark):
    names = "score opponent_score o_point_scores o_points d_point_scores d_points throwaways drops blocks".split()
    games = [("2024-05-01-A-B", 1, 20, 15, 12, 16, 8, 20, 10, 2, 9), ("2024-05-08-A-C", 1, 10, 10, 6, 9, 4, 11, 5, 0, 4), ("2024-05-09-A-C", 1, 9, 13, 0, 0, 0, 0, 1, 0, 2),
             ("2024-05-01-A-B", 2, 15, 20, 1, 2, 0, 0, 3, 0, 0)]
    mart = spark.createDataFrame(games, "game_id string, team_id long, " + ", ".join(f"{x} int" for x in names))
    slugs = spark.createDataFrame([("2024-05-09-A-C", 1, "reds")], "game_id string, team_season_id long, slug string")
    got = {r["team_id"]: r for r in seasons.team_season_stats(mart, slugs).collect()}
    assert tuple(got[1])[2:] == (3, 1, 1, 1, "1-1-1", *[pytest.approx(x) for x in (1 / 3, 13, 38 / 3, 18 / 25, 12 / 31, 6, 5)], "reds")
    assert tuple(got[2])[2:] == (1, 0, 1, 0, "0-1", 0.0, 15.0, 20.0, 0.5, None, 3.0, 0.0, "2")

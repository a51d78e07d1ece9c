"""Leaderboards, seeds, schedules and connections on hand-written rows with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest

from huckline.operators import serving

TEAMS = "teamID string, year int, name string, division struct<divisionID:string,name:string>"
DAY = dt.datetime(2024, 5, 4, 19)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([("reds", 2024, "Reds", ("e", "East")), ("reds", 2024, "Reds", ("e", "East")), ("blues", 2024, "Blues", ("e", "East")),
                                  ("greens", 2024, "Greens", ("w", "West")), ("greys", 2024, "Greys", None), ("reds", 2023, "Old Reds", ("w", "West"))], TEAMS)


@pytest.fixture(scope="module")
def stats(spark):
    lines = [(2024, "anna", "reds", 9, 5, 1), (2024, "bo", "reds", 2, 8, 0), (2024, "cy", "blues", 9, 5, 7), (2024, "dee", None, 9, None, 2), (2023, "anna", "reds", 9, 30, 0)]
    return spark.createDataFrame(lines, "season int, player_id string, team string, gp long, goals long, assists long")


def test_player_leaderboard(stats, teams):
    board = lambda **options: rows(serving.player_leaderboard(stats, teams, **options), "rank", "player_id", "team_name", "gp", "goals", "goals_percentile")
    # The missing value comes last in the ranking and first among percentiles.
    assert board() == [(1, "bo", "Reds", 2, 8, 75), (2, "anna", "Reds", 9, 5, 25), (3, "cy", "Blues", 9, 5, 25), (4, "dee", None, 9, None, 0)]
    assert board(min_games=3, search="RED") == [(1, "anna", "Reds", 9, 5, 0)]
    assert board(season=2023) == [(1, "anna", "Old Reds", 9, 30, 0)]
    assert [x[1] for x in board(sort="assists")] == ["cy", "dee", "anna", "bo"]


def test_team_leaderboard(spark, teams):
    stats = spark.createDataFrame([(2024, "reds", 0.5, 20.0, 18.5), (2024, "blues", 0.5, 15.0, 17.0), (2024, "greens", None, 1.0, 1.0), (2024, "greys", 0.9, 9.0, 1.0), (2023, "reds", 1.0, 5.0, 0.0)],
                                  "season int, team string, win_pct double, score_for double, score_against double")
    assert rows(serving.team_leaderboard(stats, teams)) == [(1, "greys", None, 0.9, 8.0), (2, "blues", "East", 0.5, -2.0), (3, "reds", "East", 0.5, 1.5), (4, "greens", "West", None, 0.0)]
    assert rows(serving.team_leaderboard(stats, teams, division="East", sort="score_for"), "rank", "team") == [(1, "reds"), (2, "blues")]


def test_roster_keeps_league_percentiles(spark, stats):
    badges = spark.createDataFrame([(2024, "anna", "goals", 25), (2024, "cy", "goals", 25), (2023, "anna", "goals", 0), (2023, "bo", "goals", 9)], "season int, player_id string, metric string, percentile int")
    assert rows(serving.roster_percentiles(badges, stats, "reds")) == [(2023, "anna", "goals", 0), (2024, "anna", "goals", 25)]


def test_featured_player_of_each_season(stats):
    assert rows(serving.featured_entity(stats)) == [(2023, "anna", 30.0), (2024, "bo", 8.0)]
    assert rows(serving.featured_entity(stats, "gp")) == [(2023, "anna", 9.0), (2024, "anna", 9.0)]


def test_playoff_seeds(spark, teams):
    at = lambda day: dt.datetime(2024, 5, day)
    ratings = [("reds", 2024, at(1), 9.0), ("reds", 2024, at(8), 3.0), ("blues", 2024, at(2), 4.0), ("greens", 2024, at(2), 8.0), ("greys", 2024, at(2), 7.0), ("reds", 2023, at(1), 1.0)]
    got = serving.playoff_seeds(spark.createDataFrame(ratings, "teamID string, year int, published_at timestamp, aec double"), teams)
    assert rows(got) == [("e", 1, "blues", 4.0), ("e", 2, "reds", 3.0)]


def test_schedule(spark, teams):
    game = lambda g, week, home, away, h, a, status="Final", updated=DAY, start=DAY: (g, week, home, away, h, a, status, updated, start, 2024)
    games = [game("1", "week-1", "reds", "blues", 9, 7), game("1", "week-1", "reds", "blues", 9, 7), game("1", "week-1", "reds", "blues", 1, 7, "Live", DAY - dt.timedelta(hours=1)),
             game("2", "week-1", "greens", "x", 3, 3), game("3", "week-2", "blues", "reds", 5, 6, "Live", start=DAY + dt.timedelta(days=1)), game("4", "week-2", "blues", "reds", 5, 6)]
    df = spark.createDataFrame(games, "gameID string, week string, homeTeamID string, awayTeamID string, homeScore int, awayScore int, status string, updateTimestamp timestamp, startTimestamp timestamp, season int")
    day, following = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert rows(serving.schedule_view(df, teams)) == [
        ("1", day, "week-1", "Reds", "Blues", True, False, 3), ("2", day, "week-1", "Greens", "x", False, False, 3),
        ("3", following, "week-2", "Blues", "Reds", False, False, 1), ("4", day, "week-2", "Blues", "Reds", False, True, 3)]
    assert rows(serving.schedule_view(df, teams, "week-1", "blues"), "game_id", "games_that_day") == [("1", 1)]


SIDES = "game_id string, game struct<team_season_id_home:long,team_season_id_away:long>"


def test_players_of_a_game(spark):
    mart = [("g", 1, "b", 2, 1, 0), ("g", 1, "a", 2, 1, 3), ("g", 1, "c", 2, 5, 0), ("g", 2, "d", 0, 0, 1), ("other", 1, "a", 9, 9, 9)]
    got = serving.game_box_score(spark.createDataFrame(mart, "game_id string, team_id long, player_id string, goals long, assists long, blocks long"), spark.createDataFrame([("g", (1, 2))], SIDES))
    assert rows(got) == [("g", "away", 1, "d", 0, 0, 1), ("g", "home", 1, "c", 2, 5, 0), ("g", "home", 2, "a", 2, 1, 3), ("g", "home", 3, "b", 2, 1, 0)]


def test_home_against_away(spark):
    mart = spark.createDataFrame([("g", 1, 50.5, 9, 10, 1, 2, 1, 4), ("g", 2, 40.0, 0, 0, 3, 0, 0, 0)],
                                 "game_id string, team_id long, yards_thrown double, completions long, attempts long, throwaways long, drops long, hucks_completed long, hucks_attempted long")
    assert rows(serving.game_head_to_head(mart, spark.createDataFrame([("g", (2, 1))], SIDES))) == [
        ("g", "completion_pct", None, 90.0), ("g", "huck_pct", None, 25.0), ("g", "turnovers", 3.0, 3.0), ("g", "yards", 40.0, 50.5)]


def test_throws_by_type(spark):
    throws = [("2024-05-01-A-B", "a", "huck", True), ("2024-05-02-A-B", "a", "huck", False), ("2024-05-02-A-B", "a", "dump", True), ("2024-05-02-A-B", "a", "huck", False),
              ("2024-05-02-A-B", "a", None, True), ("2024-05-02-A-B", None, "huck", True)]
    got = {r["throw_type"]: tuple(r)[3:] for r in serving.throw_breakdown(spark.createDataFrame(throws, "game_id string, thrower_id string, throw_type string, is_completion boolean")).collect()}
    assert got == {"huck": (3, 1, pytest.approx(100 / 3), 75.0), "dump": (1, 1, 100.0, 25.0), "pass": (0, 0, 0.0, 0.0), "swing": (0, 0, 0.0, 0.0), "all": (4, 2, 50.0, 100.0)}


def test_connections(spark):
    passes = spark.createDataFrame([("g", "a", "b", 4, 3), ("h", "a", "b", 1, 1), ("g", "b", "a", 2, 2), ("g", "a", "c", 7, 0), ("g", "c", "d", 1, 1), ("g", "x", "y", 3, 3)],
                                   "game_id string, thrower_id string, receiver_id string, attempts long, completions long")
    assert rows(serving.player_connections(passes, 1)) == [
        ("a", 1, "b", 5, 2, pytest.approx(600 / 7)), ("b", 1, "a", 2, 5, pytest.approx(600 / 7)), ("c", 1, "a", 0, 7, 0.0), ("d", 1, "c", 0, 1, 100.0), ("x", 1, "y", 3, 0, 100.0), ("y", 1, "x", 0, 3, 100.0)]
    players = spark.createDataFrame([("g", p, 1) for p in "abcd"] + [("h", "a", 1), ("g", "x", 2)], "game_id string, player_id string, team_id long")
    assert rows(serving.team_connections(passes, players, 2)) == [(1, 1, "a", "b", 7, 1.0), (1, 2, "a", "c", 7, 1.0), (2, 1, "x", "y", 3, 1.0)]

"""Learned chances and player impact on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from huckline.operators import predictions


THROW = "game_id string, possession_id int, sequence_id int, thrower_id string, is_completion boolean, is_stall boolean, start_x double, start_y double, end_x double, end_y double"


def test_expected_completions_know_only_positions(spark):
    pick = random.Random(1)
    rows = []
    for k in range(3000):
        start, length = pick.uniform(0, 60), pick.choice([5, 50])
        rows.append((f"{2023 + k % 3}-05-01-A-B", k, 1, f"t{k % 7}", pick.random() < (0.95 if length == 5 else 0.4), k % 50 == 0, 0.0, start, None if k % 40 == 1 else 3.0, start + length))
    throws = spark.createDataFrame(rows, THROW)
    got = {r["possession_id"]: r for r in predictions.expected_completions(throws).collect()}
    latest = {k: r for k, r in enumerate(rows) if k % 3 == 2 and not r[5]}
    assert got.keys() == latest.keys()
    for length, share in ((5, 0.95), (50, 0.4)):
        chances = [got[k]["completion_probability"] for k, r in latest.items() if r[8] is not None and r[9] - r[7] == pytest.approx(length)]
        assert np.mean(chances) == pytest.approx(share, abs=0.04)
    # Outcomes and throwers of the latest season change nothing.
    swapped = throws.withColumns({"is_completion": F.when(F.col("game_id") < "2025", F.col("is_completion")).otherwise(~F.col("is_completion")), "thrower_id": F.lit("x")})
    again = {r["possession_id"]: r["completion_probability"] for r in predictions.expected_completions(swapped).collect()}
    assert again == {k: pytest.approx(r["completion_probability"]) for k, r in got.items()}
    assert predictions.expected_completions(throws.where("game_id < '2024'")).count() == 0


def test_win_probability_follows_the_lead(spark):
    pick = random.Random(2)
    points, results = [], []
    for k in range(300):
        game, lead = f"{2023 + k % 2}-05-{1 + k % 28:02d}-T{k}-B", 0
        for point in range(40):
            points.append((game, point, point // 10, pick.choice("HA"), 20 + lead, 20))
            lead += pick.choice([-1, 1])
        results.append((game, (3 if k % 10 else 2, 20 + lead, 20)))
    points.append(("2024-06-01-no-summary", 0, None, "H", 0, 0))
    games = spark.createDataFrame(points, "game_id string, point_id int, quarter int, receiver string, home_score int, away_score int")
    summaries = spark.createDataFrame(results, "game_id string, game struct<status_id:int,score_home:int,score_away:int>")
    rows = predictions.win_probability(games, summaries).collect()
    won = {game: home > away if status == 3 else None for game, (status, home, away) in results}
    assert len(rows) == 150 * 40 + 1 and all(r["home_won"] == won.get(r["game_id"]) and 0 <= r["home_win_probability"] <= 1 for r in rows)
    judged = [(r["home_win_probability"], r["home_won"]) for r in rows if r["home_won"] is not None]
    share = np.mean([x for game, x in won.items() if x is not None and game < "2024"])
    error = lambda guesses: np.mean([(p - x) ** 2 for p, (_, x) in zip(guesses, judged)])
    assert error([p for p, _ in judged]) < 0.85 * error([share] * len(judged))

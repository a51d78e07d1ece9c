"""Daily snapshots, rolling averages, reconciliation and record text on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from huckline.operators import seasons

METRICS = ", ".join(f"{m} long" for m in seasons.LAST_N_METRICS)


def box(spark, goals):
    """Box-score rows from (game, player, goals); every other metric is the goals plus one."""
    return spark.createDataFrame([(g, p, n, *[n + 1] * 4) for g, p, n in goals],
                                 f"game_id string, player_id string, {METRICS}")


GOALS = [("2024-05-01-A-B", "p", 1), ("2024-05-01-A-C", "p", 2), ("2024-05-04-A-B", "p", 5),
         ("2024-05-03-A-B", "q", 7), ("2024-05-06-A-B", "r", 0), ("2024-05-07-A-B", None, 9)]


def test_snapshots_equal_a_daily_run(spark):
    got = {(r["player_id"], r["snapshot_date"]): r["last3_goals"]
           for r in seasons.snapshot_last_n(box(spark, GOALS), n=3).collect()}
    daily = {}
    for game, player, goals in GOALS:
        if player is not None:
            key = player, dt.date.fromisoformat(game[:10])
            daily[key] = daily.get(key, 0) + goals
    want, held = {}, {}
    day, last = min(d for _, d in daily), max(d for _, d in daily)
    while day <= last:
        for player in "pqr":
            if player in held or (player, day) in daily:
                held[player] = [daily.get((player, day), 0), *held.get(player, [])][:3]
                want[player, day] = held[player]
        day += dt.timedelta(days=1)
    assert got == want


def test_rolling_averages_cover_the_last_games(spark):
    got = {r["game_id"]: (r["games_in_window"], r["avg_goals"])
           for r in seasons.rolling_averages(box(spark, GOALS[:3]), n=2).collect()}
    assert got == {"2024-05-01-A-B": (1, 1.0), "2024-05-01-A-C": (2, 1.5), "2024-05-04-A-B": (2, 3.5)}


def test_rolling_averages_are_whole_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(seasons, "BLOCK_GAMES", 5)
    games = [(f"2024-05-{1 + i // 3:02d}-A-{i:02d}", "unknown", i * i % 7) for i in range(40)] + [("undated", "unknown", 3)]
    for n in (1, 4, 9):
        got = {r["game_id"]: (r["games_in_window"], r["avg_goals"]) for r in seasons.rolling_averages(box(spark, games), n=n).collect()}
        ordered = [games[-1], *games[:-1]]  # a game without a date comes first
        want = {}
        for i, (game, _, _) in enumerate(ordered):
            last = [goals for _, _, goals in ordered[max(0, i - n + 1):i + 1]]
            want[game] = (len(last), sum(last) / len(last))
        assert got == want

"""Field values, chains, red zones, revisions and partners against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from huckline.operators import histories, possessions, reach

THROW = ("game_id string, possession_id int, sequence_id int, offense_team_id long, thrower_id string, receiver_id string, is_assist boolean, "
         "is_completion boolean, is_stall boolean, throw_type string, yards_thrown double, start_x double, start_y double")
NOBODY = (None, "", "unknown")


@pytest.fixture(scope="module")
def throws():
    """Two seasons of possessions between few players, some without ids or coordinates."""
    pick = random.Random(3)
    rows = []
    for possession in range(260):
        game, team = f"{2024 + possession % 2}-05-0{1 + possession % 3}-A-B", 1 + possession % 2
        length, scores = pick.randint(1, 7), pick.random() < 0.5
        players = [pick.choice(["a", "b", "c", "d", *NOBODY] if pick.random() < 0.2 else ["a", "b", "c"]) for _ in range(length + 1)]
        for k in range(length):
            goal = scores and k == length - 1
            y = pick.choice([None, 5.0, 31.5, 79.9, 80.0, 95.0, -3.0])
            done = goal or k < length - 1
            rows.append((game, possession, 2 * k + 1, team, players[k], players[k + 1] if done or k % 2 else None, goal, done, not done and k == 3,
                         pick.choice(["huck", "swing", None]), round(pick.uniform(-5, 40), 2) if done else 0.0, pick.choice([-12.0, 3.0, None]), y))
    return rows


def cell(x, y):
    return (None, None) if x is None or y is None else (int(x // 10), int(y // 10))


def values_plainly(throws):
    """Each cell's throws and value, by solving the equations as one matrix."""
    after = {(r[0], r[1], r[2]): cell(r[11], r[12]) for r in throws}
    cells = sorted(set(after.values()), key=str)
    steps, goals, n = np.zeros((len(cells), len(cells))), np.zeros(len(cells)), np.zeros(len(cells))
    for r in throws:
        k = cells.index(cell(r[11], r[12]))
        n[k] += 1
        goals[k] += r[6]
        if not r[6] and (following := after.get((r[0], r[1], r[2] + 2))):
            steps[k, cells.index(following)] += 1
    return cells, n, np.linalg.solve(np.eye(len(cells)) - steps / n[:, None], goals / n), after


def test_possession_value_and_contribution(spark, throws):
    df = spark.createDataFrame(throws, THROW)
    cells, n, value, after = values_plainly(throws)
    got = {(r["cell_x"], r["cell_y"]): r for r in possessions.possession_value(df).collect()}
    assert got.keys() == set(cells)
    for c, count, x in zip(cells, n, value):
        assert got[c]["throws"] == count and got[c]["value"] == pytest.approx(x, abs=1e-4)
    firsts = [r for r in throws if r[2] == 1]
    assert sum(got[cell(r[11], r[12])]["value"] for r in firsts) == pytest.approx(sum(r[6] for r in throws), rel=1e-3)
    worth, gains = dict(zip(cells, value)), defaultdict(lambda: [0.0, 0.0])
    for r in throws:
        following = after.get((r[0], r[1], r[2] + 2))
        gain = (1 if r[6] else worth[following] if following else 0) - worth[cell(r[11], r[12])]
        for k in (0, 1):
            if r[4 + k] not in NOBODY:
                gains[int(r[0][:4]), r[4 + k]][k] += gain
    found = {(r["season"], r["player_id"]): r for r in possessions.player_contribution(df).collect()}
    assert found.keys() == gains.keys()
    for key, (thrown, received) in gains.items():
        assert [found[key][x] for x in ("thrown_value", "received_value", "total_value")] == pytest.approx([thrown, received, thrown + received], abs=0.01)
    assert possessions.possession_value(df.limit(0)).count() == 0


def test_red_zone_counts_throws_from_inside(spark, throws):
    by = defaultdict(list)
    for r in throws:
        by[r[0], r[3], r[1]].append(r)
    expected = defaultdict(lambda: [0, 0])
    for (game, team, _), rows in by.items():
        inside = any(r[12] is not None and r[12] >= 80 for r in rows)
        expected[game, team][0] += inside
        expected[game, team][1] += inside and any(r[6] for r in rows)
    got = possessions.team_red_zone(spark.createDataFrame(throws, THROW)).collect()
    assert {tuple(r) for r in got} == {(*key, n, scored, round(scored / n, 4) if n else None) for key, (n, scored) in expected.items()}


def test_cube_of_throw_totals(spark, throws):
    slugs = [(game, team, "reds" if team == 1 else None) for game in {r[0] for r in throws} for team in (1, 2)]
    expected = defaultdict(lambda: [0, 0, 0.0, set()])
    for r in throws:
        if not r[8]:
            for over in product((0, 1), repeat=3):
                names = (int(r[0][:4]), "reds" if r[3] == 1 else None, r[9])
                x = expected[(*[None if gone else name for gone, name in zip(over, names)], 4 * over[0] + 2 * over[1] + over[2])]
                x[0], x[1], x[2] = x[0] + 1, x[1] + r[7], x[2] + r[10]
                x[3] |= {r[4]} - {*NOBODY}
    got = possessions.throw_totals_cube(spark.createDataFrame(throws, THROW), spark.createDataFrame(slugs, "game_id string, team_season_id long, slug string"))
    assert {tuple(r) for r in got.collect()} == {(*key, n, done, round(yards, 2), len(who)) for key, (n, done, yards, who) in expected.items()}


def test_scoring_chains(spark, throws):
    goals = defaultdict(list)
    for r in sorted(throws, key=lambda r: r[1:3]):
        goals[int(r[0][:4]), r[3], r[0], r[1]].append(r)
    counts = Counter()
    for (season, team, *_), rows in goals.items():
        if rows[-1][6]:
            players = [r[4] for r in rows] + [rows[-1][5]]
            counts.update({(season, team, tuple(players[i:j])) for i in range(len(players)) for j in range(i + 3, len(players) + 1) if not {*players[i:j]} & {*NOBODY}})
    expected = {(*key, n) for key, n in counts.items() if n >= 3}
    got = possessions.scoring_chains(spark.createDataFrame(throws, THROW)).collect()
    assert {(r[0], r[1], tuple(r[2]), r[3]) for r in got} == expected and len(got) == len(expected)
    assert max(len(x[2]) for x in expected) > 3


def test_partners_over_any_range_come_from_the_sketches(spark, throws):
    sketches = reach.partner_sketches(spark.createDataFrame(throws, THROW))
    def partners(start, end):
        found = defaultdict(set)
        for r in throws:
            if r[7] and start <= r[0][:10] <= end and r[4] != r[5] and not {r[4], r[5]} & {*NOBODY}:
                found[r[4]].add(r[5])
                found[r[5]].add(r[4])
        return {player: len(x) for player, x in found.items()}
    for start, end in ((None, None), ("2024-05-02", "2025-05-01"), ("2025-05-03", "2025-05-03"), ("2030-01-01", None)):
        got = reach.partner_reach(sketches.unionByName(sketches), start, end)  # taking dates in twice changes nothing
        assert {r["player_id"]: r["partners"] for r in got.collect()} == partners(start or "", end or "9")
    many = [("2024-05-01-A-B", k, 1, 1, "star", f"p{k}", False, True, False, "huck", 1.0, 0.0, 0.0) for k in range(5000)]
    star = reach.partner_reach(reach.partner_sketches(spark.createDataFrame(many, THROW))).where("player_id = 'star'").first()
    assert star["partners"] == pytest.approx(5000, rel=0.05)


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)


def test_versions_of_a_game(spark):
    landings = [("g", 0, 1, None, None), ("g", 2, 2, 3, 1), ("g", 2, 2, 3, 1), ("g", 2, 2, 2, 9), ("g", 3, 2, 3, 1), ("g", 5, 3, 9, 8), ("g", 6, 2, 3, 1), ("h", 1, None, None, None)]
    rows = [(g, at(t), (status, home, away)) for g, t, status, home, away in reversed(landings)]
    df = spark.createDataFrame(rows, "game_id string, fetched_at timestamp, game struct<status_id int, score_home int, score_away int>")
    assert sorted(tuple(r) for r in histories.schedule_history(df).collect()) == [
        ("g", 1, 1, None, None, at(0), at(2)), ("g", 2, 2, 3, 1, at(2), at(5)), ("g", 3, 3, 9, 8, at(5), at(6)), ("g", 4, 2, 3, 1, at(6), None),
        ("h", 1, None, None, None, at(1), None)]


def test_sessions_end_with_a_pause_of_a_day(spark):
    rows = [("g", at(t)) for t in (0, 0, 23.9, 47.8, 71.8, 100)] + [("h", at(5))]
    got = histories.polling_sessions(spark.createDataFrame(rows[::-1], "game_id string, fetched_at timestamp"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("g", at(0), at(47.8), 4, None), ("g", at(71.8), at(71.8), 1, at(47.8)), ("g", at(100), at(100), 1, at(71.8)), ("h", at(5), at(5), 1, None)]


def test_ratings_known_when_the_game_began(spark):
    games = [("1", "a", "b", 9, 7, 10), ("2", "b", "a", 7, 7, 20), ("3", "a", "c", 1, 2, 30), ("4", "a", "b", 3, 1, 1)]
    season = [(g, home, away, h, a, "Final", at(0), at(start), 2024) for g, home, away, h, a, start in games]
    season += [("5", "a", "b", None, 1, "Final", at(0), at(9), 2024), ("6", "a", "b", 2, 1, "Live", at(0), at(9), 2024), ("1", "b", "a", 1, 0, "Final", at(-1), at(99), 2024)]
    # b's second rating is null; a's third comes as game 2 begins; two of c's come at once; last year's don't count.
    ratings = [("a", 2024, 5, 1.5), ("b", 2024, 5, 0.5), ("b", 2024, 15, None), ("a", 2024, 20, 9.0), ("c", 2024, 29, 2.0), ("c", 2024, 29, 4.0), ("a", 2023, 0, 7.0)]
    got = histories.ratings_at_game_time(
        spark.createDataFrame(season, "gameID string, homeTeamID string, awayTeamID string, homeScore int, awayScore int, status string, updateTimestamp timestamp, startTimestamp timestamp, season int"),
        spark.createDataFrame([(team, year, at(t), ss) for team, year, t, ss in ratings], "teamID string, year int, published_at timestamp, ss double"))
    chance = lambda gap: int(100 / (1 + np.exp(-(gap + 0.4) / 3)) + 0.5)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", 1.5, 0.5, chance(1), True), ("2", None, 1.5, None, False), ("3", 9.0, 4.0, chance(5), False), ("4", None, None, None, True)]

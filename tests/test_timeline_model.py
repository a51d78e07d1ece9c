"""The window-function timeline against a sequential model, game by game, on
the landed sample tables (including the copy with odd rows)."""

from __future__ import annotations

import os

import pytest

from huckline.operators import facts
from huckline.operators.timeline import GameTimeline
from huckline.sources.tables import current_documents, read_table
from tests import timeline_model as M
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = os.path.join(data_root(), request.param)
    docs = current_documents(read_table(spark, root, "game_events"))
    tl = GameTimeline(docs)
    model = {}
    for r in docs.collect():
        home = [e.asDict() for e in (r["homeEvents"] or [])]
        away = [e.asDict() for e in (r["awayEvents"] or [])]
        model[r["game_id"]] = M.build(home, away)
    return tl, model


def test_log_points(case):
    tl, model = case
    got = {(r["game_id"], r["side"], r["point_no"]):
           (r["quarter"], r["received"], r["outcome"], r["first_ord"], r["last_ord"], r["n_events"])
           for r in tl.log_points.collect()}
    want = {}
    for gid, m in model.items():
        for side, pts in m["points"].items():
            for p in pts:
                want[(gid, side, p["point_no"])] = (p["quarter"], p["received"], p["outcome"],
                                                    p["ords"][0], p["ords"][-1], len(p["ords"]))
    assert got == want


def test_game_points(case):
    tl, model = case
    got = {(r["game_id"], r["point_id"]):
           (r["quarter"], r["receiver"], r["scorer"], r["home_score"], r["away_score"],
            r["h_point_no"], r["a_point_no"]) for r in tl.game_points.collect()}
    want = {}
    for gid, m in model.items():
        for g in m["game"]:
            want[(gid, g["point_id"])] = (
                g["quarter"], g["receiver"], g["scorer"], g["home_score"], g["away_score"],
                g["H"]["point_no"] if g["H"] else None, g["A"]["point_no"] if g["A"] else None)
    assert got == want


def test_woven_possessions_and_defenders(case):
    tl, model = case
    full = facts.throw_geometry(tl.throws)
    got_woven, got_def = {}, {}
    for r in full.select("game_id", "side", "ord", "point_id", "possession_id", "sequence_id",
                         "type", "has_defender", "defender_id").collect():
        got_woven[(r["game_id"], r["side"], r["ord"])] = (r["point_id"], r["possession_id"],
                                                           r["sequence_id"])
        if r["type"] in (20, 22, 23):
            got_def[(r["game_id"], r["side"], r["ord"])] = (r["has_defender"], r["defender_id"])
    want_woven = {(gid, s, o): v for gid, m in model.items() for (s, o), v in m["woven"].items()}
    want_def = {(gid, s, o): v for gid, m in model.items()
                for (s, o), v in m["defenders"].items()}
    assert got_woven == want_woven
    assert got_def == want_def

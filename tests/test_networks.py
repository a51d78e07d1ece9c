"""Passing networks, team strengths and possession chances on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from huckline.operators import predictions

THROW = "game_id string, thrower_id string, receiver_id string, is_completion boolean"


def test_possession_chances_come_from_earlier_seasons(spark):
    schema = "game_id string, possession_id int, sequence_id int, is_assist boolean, start_y double"
    old, new = "2024-05-01-A-B", "2025-05-01-A-B"
    # Far possessions score one time in four, near ones always.
    rows = [(old, i, 1, i == 0, 12.0) for i in range(4)]
    rows += [row for i in range(4, 8) for row in ((old, i, 1, False, 82.0), (old, i, 2, True, 95.0))]
    rows += [(new, 0, 1, False, 10.5), (new, 1, 1, True, 84.0), (new, 2, 1, False, None), (new, 3, 1, False, 50.0)]
    throws = spark.createDataFrame(rows, schema)
    got = {r["possession_id"]: (r["scored"], r["score_probability"]) for r in
           predictions.predict_possession_outcomes(throws, prior=4).collect()}
    share = 5 / 8
    assert got == {0: (False, pytest.approx((1 + 4 * share) / 8)), 1: (True, pytest.approx((4 + 4 * share) / 8)),
                   2: (False, pytest.approx(share)), 3: (False, pytest.approx(share))}
    assert predictions.predict_possession_outcomes(throws.where(f"game_id = '{new}'")).count() == 0

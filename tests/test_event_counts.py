"""Running counts over event logs made up for the test."""

from __future__ import annotations

import pyarrow as pa

from huckline.operators.event_counts import count_events


def _counts(*logs) -> list[list[dict]]:
    return count_events(pa.array(logs, pa.list_(pa.int32()))).to_pylist()


def test_logs_are_counted_apart():
    log = [2, 18, 18, 19, 28, 1, 7, 11, 18, 22]
    first, empty, missing, second = _counts(log, [], None, log)
    assert first == second and empty == missing == []
    assert [e["point_no"] for e in first] == [1, 1, 1, 1, None, 2, 2, 2, 2, 2]
    assert [e["quarter"] for e in first] == [0, 0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert [e["scored_before"] for e in first] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1]


def test_possessions_end_after_turnovers_and_before_pulls():
    log, = _counts([1, 18, 22, 11, 18, 3, 18, 7, 18, None, 20])
    throws = [(e["k"], e["seq"]) for e in log if e["k"] is not None]
    assert throws == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    assert [e["nth"] for e in log if e["type"] in (20, 22)] == [1, 2]
    assert [e["marker"] for e in log] == [1, 1, 22, 11, 11, 11, 11, 11, 11, 11, 20]

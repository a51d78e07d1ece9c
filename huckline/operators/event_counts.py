"""Running counts over event logs: points, possessions and throws, told by event types.

A log's events are in order in its document, so Arrow batches of whole logs are
counted at once and no event is sorted or shuffled. What both logs say together is
worked out with joins of their points, in ``huckline.operators.timeline``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from huckline.operators import codes as C
from huckline.session import share_package

COUNTS = ("type", "quarter", "point_no", "scored_before", "k", "seq", "marker", "nth")
LOGS_AT_ONCE = 100
# Events that are numbered within a log's point, each kind by itself.
NUMBERED = ((C.DROP, C.THROWAWAY), (C.BLOCK,), (C.CALLAHAN_THROWN,), (C.CALLAHAN_CAUGHT,))
POINT_COUNTS = ("point_no", "quarter", "scored_before", "first_ord", "last_ord", "open_code", "close_code", "possessions")
EVENT_COUNTS = ("quarter", "point_no", "k", "seq", "nth", "marker")


def count_points(logs: DataFrame) -> DataFrame:
    """One row per point of each log, told by the ``types`` of its events.

    A point opens at code 1 or 2 when none is open (a second start inside a point is
    only a line change) and closes at 12/19, 15/23 or a period end, the closer
    belonging to the point; the end of the log closes it too.
    """
    share_package(logs.sparkSession)
    fields = ", ".join(f"{name} int" for name in POINT_COUNTS)
    return logs.select("game_id", "side", "types").mapInArrow(_count_points, f"game_id string, side string, {fields}")


def events_in_points(logs: DataFrame, types: tuple[int, ...], ahead: tuple[str, ...] = ()) -> DataFrame:
    """One row per event of these types inside a point.

    ``logs`` has one row per log with its ``events``, a struct of one list for each event
    field, and its ``points``, one struct for each point in order. A row has the event's fields, its counts, its point's
    fields and the log's other columns. ``place`` numbers a log's rows, and ``next_x`` is
    the ``x`` of the log's next row for each ``x`` in ``ahead``.
    """
    share_package(logs.sparkSession)
    kinds = {f.name: f.dataType for f in logs.schema if f.name not in ("events", "points")} | {"ord": T.IntegerType()}
    kinds |= {f.name: f.dataType.elementType for f in logs.schema["events"].dataType}
    kinds |= {f.name: f.dataType for f in logs.schema["points"].dataType.elementType}
    kinds |= {name: T.IntegerType() for name in ("type", *EVENT_COUNTS, "place")}
    kinds |= {f"next_{name}": kinds[name] for name in ahead}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _few_logs(batches):
            found = _events_in_points(some, types, ahead)
            yield pa.RecordBatch.from_arrays([found[name] for name in kinds], list(kinds))

    return logs.mapInArrow(rows, T.StructType([T.StructField(name, kind) for name, kind in kinds.items()]))


def _few_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, LOGS_AT_ONCE):
            yield batch.slice(start, LOGS_AT_ONCE)


def _starts(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins, and the last one ends, once all are put end to end."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])


def _numbers(counts: pa.StructArray, name: str) -> np.ndarray:
    return pc.fill_null(counts.field(name), 0).to_numpy(zero_copy_only=False)


def _count_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for logs in _few_logs(batches):
        starts, counts = _starts(logs["types"]), count_events(logs["types"]).flatten()
        log, point = np.repeat(np.arange(logs.num_rows), np.diff(starts)), _numbers(counts, "point_no")
        inside = np.flatnonzero(point)
        key = np.stack([log[inside], point[inside]])
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0).any(axis=0)])[:len(inside)])
        first, last = inside[opens], inside[np.concatenate([opens[1:], [len(inside)]])[:len(opens)] - 1]
        possessions = np.maximum.reduceat(_numbers(counts, "k")[inside], opens) if len(opens) else opens
        at = log[first]
        found = [counts.field(name).take(pa.array(first)) for name in ("point_no", "quarter", "scored_before")]
        found += [pa.array(x.astype(np.int32)) for x in (first - starts[at], last - starts[at])]
        found += [counts.field("type").take(pa.array(x)) for x in (first, last)] + [pa.array(possessions.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([logs[x].take(pa.array(at)) for x in ("game_id", "side")] + found, ["game_id", "side", *POINT_COUNTS])


def _events_in_points(logs: pa.RecordBatch, types: tuple[int, ...], ahead: tuple[str, ...]) -> dict[str, pa.Array]:
    lists, points = dict(zip([f.name for f in logs["events"].type], logs["events"].flatten())), logs["points"].flatten()
    starts, counts = _starts(lists["type"]), count_events(lists["type"]).flatten()
    point = _numbers(counts, "point_no")
    rows = np.flatnonzero((point > 0) & np.isin(_numbers(counts, "type"), types))
    log = np.repeat(np.arange(logs.num_rows), np.diff(starts))[rows]
    found = {name: logs[name].take(pa.array(log)) for name in logs.schema.names if name not in ("events", "points")}
    found |= {name: values.flatten().take(pa.array(rows)) for name, values in lists.items()}
    found |= {name: counts.field(name).take(pa.array(rows)) for name in ("type", *EVENT_COUNTS)}
    theirs = points.take(pa.array(_starts(logs["points"])[log] + point[rows] - 1))
    found |= dict(zip([f.name for f in points.type], theirs.flatten()))
    at = np.arange(len(rows))
    found |= {"ord": pa.array((rows - starts[log]).astype(np.int32)),
              "place": pa.array((at - np.searchsorted(log, log) + 1).astype(np.int32))}
    following = pa.array(at + 1, mask=np.append(log[1:] != log[:-1], True)[:len(at)])
    return found | {f"next_{name}": found[name].take(following) for name in ahead}


def count_events(types: pa.ListArray) -> pa.ListArray:
    """The counts of every event of some logs, given the types of each log's events.

    A possession is a run of throws that a throw other than a completion closes after
    itself and a pull closes before itself; blocks and line changes do not break it.

    ``quarter``: period ends earlier in the log. ``point_no``: 1-based, null outside
    points. ``scored_before``: scored points that closed earlier. For throws ``k`` and
    ``seq``: the possession in the point and the place in it. ``marker``: the latest code
    in the point that tells the phase. ``nth``: the event's number among its kind in the
    point, for the kinds in ``NUMBERED``.
    """
    ends = _starts(types)
    sizes = np.diff(ends)
    landed = types.flatten()
    code = pc.fill_null(landed, 0).to_numpy(zero_copy_only=False)
    at = np.arange(len(code))
    log = np.repeat(ends[:-1], sizes)

    def count(flag: np.ndarray, since: np.ndarray, before: bool = False) -> np.ndarray:
        """Flagged events from ``since`` to each event, or to the one before it."""
        total = np.concatenate([[0], np.cumsum(flag)])
        return total[at if before else at + 1] - total[since]

    def latest(flag: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(flag, at, -1))

    def previous(values: np.ndarray, first: int) -> np.ndarray:
        return np.concatenate([[first], values])[:-1]

    opener, closer = np.isin(code, C.POINT_STARTS), np.isin(code, C.POINT_CLOSERS)
    opened = count(opener, latest((at == log) | previous(closer, 0).astype(bool)))
    inside, starts = opened > 0, opener & (opened == 1)
    point = np.where(inside, latest(starts), at)

    throw = np.isin(code, C.THROWS)
    breaks = count(throw & (code != C.COMPLETION), point, before=True) + count(np.isin(code, C.PULLS), point)
    last = previous(latest(throw), -1)
    new = throw & ((last < point) | (breaks[last] != breaks))
    marker = latest(np.isin(code, C.OFFENSE_MARKERS + C.DEFENSE_MARKERS))
    nth = np.zeros_like(at)
    for kind in NUMBERED:
        nth += np.isin(code, kind) * count(np.isin(code, kind), point)

    def ints(values: np.ndarray, known: np.ndarray | None = None) -> pa.Array:
        return pa.array(values.astype(np.int32), mask=None if known is None else ~known)

    found = [
        landed.cast(pa.int32()), ints(count(np.isin(code, C.PERIOD_ENDS), log, before=True)), ints(count(starts, log), inside),
        ints(count(inside & np.isin(code, C.WE_SCORE + C.THEY_SCORE), log, before=True)), ints(count(new, point), throw),
        ints(count(throw, np.where(throw, latest(new), at)), throw), ints(code[marker], marker >= point), ints(nth, nth > 0),
    ]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(found, list(COUNTS)))

"""Small game documents built in the tests (made-up games, not real data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

EVENT = T.StructType([
    T.StructField("type", T.IntegerType()),
    T.StructField("line", T.ArrayType(T.StringType())),
    T.StructField("time", T.IntegerType()),
    T.StructField("puller", T.StringType()),
    T.StructField("pullX", T.DoubleType()),
    T.StructField("pullY", T.DoubleType()),
    T.StructField("pullMs", T.IntegerType()),
    T.StructField("defender", T.StringType()),
    T.StructField("thrower", T.StringType()),
    T.StructField("throwerX", T.DoubleType()),
    T.StructField("throwerY", T.DoubleType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("receiverX", T.DoubleType()),
    T.StructField("receiverY", T.DoubleType()),
    T.StructField("turnoverX", T.DoubleType()),
    T.StructField("turnoverY", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("homeEvents", T.ArrayType(EVENT)),
    T.StructField("awayEvents", T.ArrayType(EVENT)),
])

H3 = ["h1", "h2", "h3"]
A3 = ["a1", "a2", "a3"]


def ev(type_, **kw):
    row = {f.name: None for f in EVENT.fields}
    row["type"] = type_
    row.update(kw)
    return row


def start(code, time, line):
    return ev(code, time=time, line=line)


def throw(code, thrower, sx, sy, receiver=None, ex=None, ey=None, tx=None, ty=None):
    return ev(code, thrower=thrower, throwerX=float(sx) if sx is not None else None,
              throwerY=float(sy) if sy is not None else None, receiver=receiver,
              receiverX=None if ex is None else float(ex),
              receiverY=None if ey is None else float(ey),
              turnoverX=None if tx is None else float(tx),
              turnoverY=None if ty is None else float(ty))


# The hand-derived game: home is team 1, away team 2.
WORKED_HOME = [
    start(2, 0, H3),                                     # 0
    throw(18, "h1", 0, 20, "h2", 5, 30),                 # 1
    throw(22, "h2", 5, 30, tx=5, ty=75),                 # 2
    ev(11, defender="h3"),                               # 3
    start(3, 40, ["h1", "h2", "h4"]),                    # 4
    throw(18, "h1", 0, 60, "h2", 20, 65),                # 5
    throw(19, "h2", 20, 65, "h4", 20, 110),              # 6
    start(1, 60, H3),                                    # 7
    ev(9, puller="h1"),                                  # 8
    ev(7, puller="h1", pullMs=6500),                     # 9
    ev(12, defender="h3"),                               # 10
    start(1, 715, H3),                                   # 11
    ev(28),                                              # 12
    start(1, 0, H3),                                     # 13
    ev(8, puller="h2"),                                  # 14
    ev(15),                                              # 15
]
WORKED_AWAY = [
    start(1, 0, A3),                                     # 0
    ev(7, puller="a1", pullMs=0),                        # 1
    ev(11, defender="a2"),                               # 2
    throw(18, "a2", 0, 45, "a1", 0, 40),                 # 3
    throw(20, "a1", 0, 40, "a3", 3, 50),                 # 4
    start(5, 40, A3),                                    # 5
    ev(15),                                              # 6
    start(2, 60, A3),                                    # 7
    throw(23, "a1", 0, 15, tx=0, ty=10),                 # 8
    ev(28),                                              # 9
    start(2, 0, A3),                                     # 10
    throw(19, "a1", 0, 90, "a2", 0, 105),                # 11
    ev(99),                                              # 12
]

WORKED_ID = "2024-05-04-AAA-BBB"
FETCHED = dt.datetime(2024, 5, 5, 12, 0, 0)


def events_frame(spark, games):
    """games: list of (game_id, fetched_at, home_events, away_events)."""
    return spark.createDataFrame(games, EVENTS_SCHEMA)


def summaries_frame(spark, games):
    """Minimal summaries: list of (game_id, fetched_at, home_id, away_id, score_home, score_away)."""
    rows = []
    for gid, fetched, hid, aid, sh, sa in games:
        rows.append((gid, fetched, (1, gid, hid, aid, sh, sa, 3,
                                    (hid, f"team-{hid}"), (aid, f"team-{aid}"))))
    schema = T.StructType([
        T.StructField("game_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("game", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("ext_game_id", T.StringType()),
            T.StructField("team_season_id_home", T.LongType()),
            T.StructField("team_season_id_away", T.LongType()),
            T.StructField("score_home", T.IntegerType()),
            T.StructField("score_away", T.IntegerType()),
            T.StructField("status_id", T.IntegerType()),
            T.StructField("team_season_home", T.StructType([
                T.StructField("id", T.LongType()),
                T.StructField("team", T.StructType([T.StructField("ext_team_id", T.StringType())])),
            ])),
            T.StructField("team_season_away", T.StructType([
                T.StructField("id", T.LongType()),
                T.StructField("team", T.StructType([T.StructField("ext_team_id", T.StringType())])),
            ])),
        ])),
    ])
    fixed = []
    for gid, fetched, g in rows:
        (gid_num, ext, hid, aid, sh, sa, status, (hts, hslug), (ats, aslug)) = g
        fixed.append((gid, fetched, (gid_num, ext, hid, aid, sh, sa, status,
                                     (hts, (hslug,)), (ats, (aslug,)))))
    return spark.createDataFrame(fixed, schema)


def worked_game(spark):
    docs = events_frame(spark, [(WORKED_ID, FETCHED, WORKED_HOME, WORKED_AWAY)])
    summ = summaries_frame(spark, [(WORKED_ID, FETCHED, 1, 2, 2, 1)])
    return docs, summ

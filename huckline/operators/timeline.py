"""Reconstructs one game timeline from the two team logs.

Each game document holds two lists of events, one per team, each from its own
viewpoint. List position is the only valid order (the two device clocks can be
days apart), so the logs are aligned by counting points, never by time.

* running counts along each log, taken over whole documents, number its points,
  possessions, throws, turnovers and blocks, so no event is sorted;
* points of the two logs pair on a key made of counts (scored points earlier,
  whether the point was scored, rank among equal keys), so the alignment is an
  equi-join, not a loop;
* each log's points, with the other log's blocks, are joined to its document, where
  its events find them by number.

Every window, aggregate and join has ``game_id`` among its keys and works on points,
which are far fewer than events. The documents are partitioned by ``game_id`` once,
when the current landing is chosen, and those joins reuse that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.operators import codes as C
from huckline.operators.event_counts import count_points, events_in_points

EVENT_FIELDS = (
    "type", "line", "time", "puller", "pullX", "pullY", "pullMs", "defender",
    "thrower", "throwerX", "throwerY", "receiver", "receiverX", "receiverY",
    "turnoverX", "turnoverY",
)

THROW_FIELDS = EVENT_FIELDS[EVENT_FIELDS.index("thrower"):]
BLOCKS = (C.BLOCK, C.CALLAHAN_CAUGHT)

UNBOUNDED = Window.unboundedPreceding


def _flag(cond: Column) -> Column:
    """A predicate with null read as false."""
    return F.coalesce(cond, F.lit(False))


def _count(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def other_side(side: Column) -> Column:
    return F.when(side == "H", F.lit("A")).otherwise(F.lit("H"))


def only_fields(docs: DataFrame, *fields: str) -> DataFrame:
    """Documents whose events keep just these fields, so that no others are read or shuffled."""
    return docs.select("game_id", *[F.arrays_zip(*[F.col(f"{log}.{f}").alias(f) for f in fields]).alias(log)
                                    for log in ("homeEvents", "awayEvents")])


def log_events(docs: DataFrame) -> DataFrame:
    """One row per event of both logs: ``game_id, side, ord`` and the event fields.

    ``side`` is ``H`` for ``homeEvents`` and ``A`` for ``awayEvents``; ``ord`` is
    the 0-based list position. Fields that the documents lack are left out.
    """
    fields = event_fields(docs)
    rows = logs(docs).select("game_id", "side", F.posexplode("events").alias("ord", "e"))
    return rows.select("game_id", "side", F.col("ord").cast("int").alias("ord"), *[F.col(f"e.{f}").alias(f) for f in fields])


def event_fields(docs: DataFrame) -> list[str]:
    """The event fields that the documents have."""
    landed = docs.schema["homeEvents"].dataType.elementType.names
    return [f for f in EVENT_FIELDS if f in landed]


def logs(docs: DataFrame) -> DataFrame:
    """One row per log, with its ``events`` and whatever else the documents hold."""
    sides = F.array(F.struct(F.lit("H").alias("side"), F.col("homeEvents").alias("events")),
                    F.struct(F.lit("A").alias("side"), F.col("awayEvents").alias("events")))
    return docs.select(*[c for c in docs.columns if c not in ("homeEvents", "awayEvents")], F.inline(sides))


def summary_teams(summaries: DataFrame) -> DataFrame:
    """Home and away team-season ids of each current summary."""
    return summaries.select(
        "game_id",
        F.col("game.team_season_id_home").alias("home_team_season_id"),
        F.col("game.team_season_id_away").alias("away_team_season_id"),
    )


def explode_event_logs(docs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Event rows of games that have a current summary, with both team ids.

    ``team_season_id`` is the recording side's team; ``opponent_team_season_id``
    the other one.
    """
    return with_teams(log_events(docs), summaries)


def with_teams(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Rows of a game's sides with their own and the other team's id, if the game has a summary."""
    home = F.col("side") == "H"
    ours, theirs = F.col("home_team_season_id"), F.col("away_team_season_id")
    return (rows.join(summary_teams(summaries), "game_id")
            .withColumns({"team_season_id": F.when(home, ours).otherwise(theirs),
                          "opponent_team_season_id": F.when(home, theirs).otherwise(ours)})
            .drop("home_team_season_id", "away_team_season_id"))


def log_points(counted: DataFrame) -> DataFrame:
    """One row per point of each log.

    ``received`` is true when the point opened with code 2; ``outcome`` is
    ``us`` (closed by 12 or 19), ``them`` (15 or 23) or ``none``.
    """
    close = F.col("close_code")
    return counted.select(
        "game_id", "side", "point_no", "quarter",
        (F.col("open_code") == C.START_ON_OFFENSE).alias("received"),
        F.when(close.isin(*C.WE_SCORE), "us")
         .when(close.isin(*C.THEY_SCORE), "them").otherwise("none").alias("outcome"),
        "first_ord", "last_ord", (F.col("last_ord") - F.col("first_ord") + 1).alias("n_events"),
        "open_code", "scored_before", "possessions",
    )


def keyed_log_points(points: DataFrame) -> DataFrame:
    """Adds the pairing key and the game-wide ``point_id`` to log points.

    Key: (scored points earlier in the log, whether this point was scored,
    1-based rank among the log's points sharing those two). The two logs'
    points with equal keys are the same game point; ``point_id`` ranks keys.
    """
    scored = F.col("outcome") != "none"
    pts = points.withColumn("is_scored", scored)
    rank_w = Window.partitionBy("game_id", "side", "scored_before", "is_scored").orderBy("point_no")
    pts = pts.withColumn("key_rank", F.row_number().over(rank_w))
    game_w = Window.partitionBy("game_id").orderBy("scored_before", "is_scored", "key_rank")
    return pts.withColumn("point_id", F.dense_rank().over(game_w).cast("int"))


def pair_points(keyed: DataFrame) -> DataFrame:
    """One row per game point: receiver, scorer, quarter and entering score.

    Receiver: H if the home log says it received, else A if the away log says
    so, else A if the home log opened on defence, else H. Scorer: the away log
    wins a conflict. Scores are those entering the point. ``possessions_before``
    counts both teams' possessions in earlier points.
    """
    h = F.col("side") == "H"
    a = F.col("side") == "A"
    g = (keyed.groupBy("game_id", "point_id")
         .agg(F.max(F.when(h, F.col("point_no"))).alias("h_point_no"),
              F.max(F.when(a, F.col("point_no"))).alias("a_point_no"),
              F.max(F.when(h, F.col("quarter"))).alias("h_quarter"),
              F.max(F.when(a, F.col("quarter"))).alias("a_quarter"),
              F.bool_or(h & F.col("received")).alias("h_received"),
              F.bool_or(a & F.col("received")).alias("a_received"),
              F.bool_or(h & (F.col("open_code") == C.START_ON_DEFENSE)).alias("h_opened_d"),
              F.max(F.when(h, F.col("outcome"))).alias("h_outcome"),
              F.max(F.when(a, F.col("outcome"))).alias("a_outcome"),
              F.coalesce(F.max(F.when(h, F.col("possessions"))), F.lit(0)).alias("h_possessions"),
              F.coalesce(F.max(F.when(a, F.col("possessions"))), F.lit(0)).alias("a_possessions")))
    receiver = (F.when(F.col("h_received"), "H").when(F.col("a_received"), "A")
                 .when(F.col("h_opened_d"), "A").otherwise("H"))
    scorer = (F.when(F.col("a_outcome") == "us", "A").when(F.col("a_outcome") == "them", "H")
               .when(F.col("h_outcome") == "us", "H").when(F.col("h_outcome") == "them", "A"))
    g = g.select("game_id", "point_id",
                 F.coalesce("h_quarter", "a_quarter").alias("quarter"),
                 receiver.alias("receiver"), scorer.alias("scorer"),
                 "h_point_no", "a_point_no", "h_possessions", "a_possessions")
    earlier = Window.partitionBy("game_id").orderBy("point_id").rowsBetween(UNBOUNDED, -1)
    return g.withColumns({
        "home_score": F.coalesce(F.sum(_count(F.col("scorer") == "H")).over(earlier),
                                 F.lit(0)).cast("int"),
        "away_score": F.coalesce(F.sum(_count(F.col("scorer") == "A")).over(earlier),
                                 F.lit(0)).cast("int"),
        "possessions_before": F.coalesce(F.sum(F.col("h_possessions") + F.col("a_possessions")).over(earlier), F.lit(0)),
    })


def point_map(keyed: DataFrame, game_points: DataFrame) -> DataFrame:
    """Per log point: its game point, that point's receiver, scorer and score, and its possessions."""
    theirs = F.when(F.col("side") == "H", F.col("a_possessions")).otherwise(F.col("h_possessions"))
    return (keyed.select("game_id", "side", "point_no", "point_id")
            .join(game_points.select("game_id", "point_id",
                                     F.col("receiver").alias("point_receiver"), "scorer",
                                     "home_score", "away_score", "possessions_before",
                                     "h_possessions", "a_possessions"),
                  ["game_id", "point_id"])
            .withColumn("their_possessions", theirs).drop("h_possessions", "a_possessions"))


def attach_defenders(events: DataFrame) -> DataFrame:
    """Gives each turnover the defender of the other log's matching block.

    In a point, a log's n-th drop or throwaway takes the other log's n-th block
    (code 11), even if the turnover was unforced; a null defender still fills
    the slot. A thrown callahan (23) takes the other log's n-th caught callahan
    (12). Stalls take none. Adds ``defender_id`` and ``has_defender``.
    """
    t = F.col("type")
    theirs = F.when(t.isin(C.DROP, C.THROWAWAY), F.col("their_blocks")).when(t == C.CALLAHAN_THROWN, F.col("their_callahans"))
    return events.withColumns({"defender_id": F.get(theirs, F.col("nth") - 1), "has_defender": _flag(F.size(theirs) >= F.col("nth"))}) \
        .drop("their_blocks", "their_callahans")


def weave_possessions(throws: DataFrame) -> DataFrame:
    """Numbers the woven possessions of a game.

    Within a point the receiver's first possession comes first, then the other
    team's first, alternating by ``k``; leftovers follow in order when one side
    runs out. ``possession_id`` counts these across the game (1-based) and
    ``sequence_id`` is the throw's position in its possession.
    """
    answered = F.when(F.col("side") == F.col("point_receiver"), F.col("k") - 1).otherwise(F.col("k"))
    woven = F.col("possessions_before") + F.col("k") + F.least(answered, F.col("their_possessions"))
    return throws.withColumns({"possession_id": woven.cast("int"), "sequence_id": F.col("seq")})


@dataclass
class GameTimeline:
    """The reconstructed timeline of every game in ``docs``.

    ``docs`` are current event documents (one per game). When ``summaries``
    (current summaries) are given, only games having one are kept and rows
    carry the team-season ids.
    """

    docs: DataFrame
    summaries: DataFrame | None = None

    @cached_property
    def events(self) -> DataFrame:
        if self.summaries is None:
            return log_events(self.docs)
        return explode_event_logs(self.docs, self.summaries)

    @cached_property
    def log_points(self) -> DataFrame:
        """The points of every log, read from the types of its events alone."""
        # Fields are chosen before the join, or Spark reads them all.
        docs = only_fields(self.docs, "type")
        if self.summaries is not None:
            docs = docs.join(self.summaries.select("game_id"), "game_id", "left_semi")
        return log_points(count_points(logs(docs).select("game_id", "side", F.col("events.type").alias("types"))))

    @cached_property
    def keyed_points(self) -> DataFrame:
        return keyed_log_points(self.log_points)

    @cached_property
    def game_points(self) -> DataFrame:
        return pair_points(self.keyed_points)

    @cached_property
    def points(self) -> DataFrame:
        """Each log point's game point."""
        return point_map(self.keyed_points, self.game_points)

    def in_points(self, types: tuple[int, ...], *fields: str, ahead: tuple[str, ...] = ()) -> DataFrame:
        """Events of these types inside points, with their counts and their game point.

        Only ``fields`` are read from the documents, besides the type. ``phase`` is O or
        D after the point's latest phase marker. See ``events_in_points`` for ``ahead``.
        """
        return self._in_points(self.points, types, fields, ahead)

    def defended(self, types: tuple[int, ...], *fields: str, ahead: tuple[str, ...] = ()) -> DataFrame:
        """The same with the defenders of turnovers."""
        found = self._in_points(self.points.select("game_id", "side", "point_no", "point_id"), BLOCKS, ("defender",))
        by_order = lambda code: F.transform(F.sort_array(F.collect_list(F.when(F.col("type") == code, F.struct("ord", "defender")))), lambda x: x["defender"])
        theirs = found.groupBy("game_id", "point_id", other_side(F.col("side")).alias("side")).agg(
            by_order(C.BLOCK).alias("their_blocks"), by_order(C.CALLAHAN_CAUGHT).alias("their_callahans"))
        points = self.points.join(theirs, ["game_id", "point_id", "side"], "left")
        return attach_defenders(self._in_points(points, types, fields, ahead))

    def _in_points(self, points: DataFrame, types: tuple[int, ...], fields: tuple[str, ...], ahead: tuple[str, ...] = ()) -> DataFrame:
        # A log's points come to its document, so that its events are neither joined nor shuffled.
        of_log = F.sort_array(F.collect_list(F.struct("point_no", *[c for c in points.columns if c not in ("game_id", "side", "point_no")])))
        points = points.groupBy("game_id", "side").agg(of_log.alias("points"))
        lists = [F.struct(*[F.col(f"{log}.{f}").alias(f) for f in ("type", *fields)]).alias(log) for log in ("homeEvents", "awayEvents")]
        rows = logs(self.docs.select("game_id", *lists)).join(points.hint("shuffle_hash"), ["game_id", "side"])
        if self.summaries is not None:
            rows = with_teams(rows, self.summaries)
        events, marker = events_in_points(rows, types, ahead), F.col("marker")
        return events.withColumn("phase", F.when(marker.isin(*C.OFFENSE_MARKERS), "O").when(marker.isNotNull(), "D")).drop("marker")

    @cached_property
    def annotated(self) -> DataFrame:
        """All events inside points that the timeline has rows for, with all their fields."""
        return self.defended(C.LINE_EVENTS + C.PULLS + BLOCKS + C.THROWS, *[f for f in event_fields(self.docs) if f != "type"])

    @cached_property
    def throws(self) -> DataFrame:
        """Throw events with point, woven possession, sequence and defender."""
        fields = [f for f in THROW_FIELDS if f in event_fields(self.docs)]
        ahead = ("type", "seq", "thrower") if "thrower" in fields else ()
        return weave_possessions(self.defended(C.THROWS, *fields, ahead=ahead))

    def build(self) -> DataFrame:
        return build_timeline(self)


def build_timeline(tl: GameTimeline) -> DataFrame:
    """Merges both logs into one annotated, ordered timeline per game.

    Per point: home lines, home pulls, away lines, away pulls, home blocks, away
    blocks, then the woven throws. A caught-callahan block row needs a
    non-empty defender. Only line and pull rows carry ``quarter``.
    ``timeline_seq`` is the 1-based position of the row in its game.
    """
    t = F.col("type")
    ann = tl.annotated
    side_rank = F.when(F.col("side") == "H", 0).otherwise(1)
    no_int = F.lit(None).cast("int")
    lines = ann.where(t.isin(*C.LINE_EVENTS)).withColumns(
        {"row_kind": F.lit("line"), "_group": side_rank * 2,
         "possession_id": no_int, "sequence_id": no_int, "defender_id": F.col("defender")})
    pulls = ann.where(t.isin(*C.PULLS)).withColumns(
        {"row_kind": F.lit("pull"), "_group": side_rank * 2 + 1,
         "possession_id": no_int, "sequence_id": no_int, "defender_id": F.col("defender")})
    caught_ok = F.coalesce(F.length("defender") > 0, F.lit(False))
    blocks = ann.where((t == C.BLOCK) | ((t == C.CALLAHAN_CAUGHT) & caught_ok)).withColumns(
        {"row_kind": F.lit("block"), "_group": side_rank + 4, "quarter": no_int,
         "possession_id": no_int, "sequence_id": no_int, "defender_id": F.col("defender")})
    throws = weave_possessions(ann.where(t.isin(*C.THROWS))).withColumns(
        {"row_kind": F.lit("throw"), "_group": F.lit(6), "quarter": no_int})
    cols = ["game_id", "point_id", "row_kind", "_group", "side", "ord", "type", "quarter",
            "point_receiver", "scorer", "home_score", "away_score", "possession_id",
            "sequence_id", "line", "time", "puller", "pullX", "pullY", "pullMs", "thrower",
            "throwerX", "throwerY", "receiver", "receiverX", "receiverY", "turnoverX",
            "turnoverY", "defender_id"]
    out = lines.select(cols)
    for part in (pulls, blocks, throws):
        out = out.unionByName(part.select(cols))
    w = Window.partitionBy("game_id").orderBy("point_id", "_group", "possession_id",
                                              "sequence_id", "ord")
    return out.withColumn("timeline_seq", F.row_number().over(w)).drop("_group")

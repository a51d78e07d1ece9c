"""Fact tables derived from the game timeline and the game summaries.

throws, pulls, point lineups (stints), blocks and team-game rows. Every
operator works on all games at once; all windows have ``game_id`` among their
partition keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.operators import codes as C
from huckline.operators.timeline import BLOCKS, GameTimeline

THROW_FACT_COLUMNS = [
    "game_id", "point_id", "possession_id", "sequence_id", "thrower_id", "receiver_id",
    "defender_id", "offense_team_id", "defense_team_id", "throw_type", "is_completion",
    "is_throwaway", "is_drop", "is_block", "is_interception", "is_assist",
    "is_hockey_assist", "is_huck", "is_stall", "is_callahan", "yards_thrown",
    "yards_received",
]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def throw_geometry(throws: DataFrame) -> DataFrame:
    """Adds end point, yards gained, huck flag and throw type to throw events.

    End point: receiver coordinates for 18, 19, 20; turnover coordinates for
    22, 23; none for a stall. ``yards = min(end_y, 100) - min(start_y, 100)``,
    null if either y is null. ``is_huck``: ``dy >= 40`` (uncapped), false when a
    y is null. ``throw_type``: null if any coordinate is null, else the first of
    huck, dump (``dy < 0``), swing (``|dx| > dy``) and pass.
    """
    t = F.col("type")
    to_receiver = t.isin(C.COMPLETION, C.GOAL, C.DROP)
    to_turnover = t.isin(C.THROWAWAY, C.CALLAHAN_THROWN)
    end_x = F.when(to_receiver, F.col("receiverX")).when(to_turnover, F.col("turnoverX"))
    end_y = F.when(to_receiver, F.col("receiverY")).when(to_turnover, F.col("turnoverY"))
    df = throws.withColumns({
        "start_x": F.col("throwerX"), "start_y": F.col("throwerY"),
        "end_x": end_x.cast("double"), "end_y": end_y.cast("double"),
    })
    sy, ey, sx, ex = (F.col(c) for c in ("start_y", "end_y", "start_x", "end_x"))
    dy = ey - sy
    dx = ex - sx
    cap = F.lit(C.GOAL_LINE_Y)
    yards = F.when(sy.isNotNull() & ey.isNotNull(), F.least(ey, cap) - F.least(sy, cap))
    huck = _flag(dy >= C.HUCK_YARDS)
    any_null = sx.isNull() | sy.isNull() | ex.isNull() | ey.isNull()
    throw_type = (F.when(any_null, F.lit(None).cast("string"))
                   .when(dy >= C.HUCK_YARDS, "huck")
                   .when(dy < 0, "dump")
                   .when(F.abs(dx) > dy, "swing")
                   .otherwise("pass"))
    return df.withColumns({"yards": yards, "is_huck": huck, "throw_type": throw_type})


def classify_throws(events: DataFrame) -> DataFrame:
    """Yards, huck flag and throw type of every throw event of the given logs."""
    throws = events.where(F.col("type").isin(*C.THROWS))
    return throw_geometry(throws).select("game_id", "side", "ord", "yards", "is_huck",
                                         "throw_type")


def throw_facts_full(tl: GameTimeline) -> DataFrame:
    """Throw facts with the internal keys ``side``, ``ord`` and the coordinates.

    Flags are never null. A thrown callahan (23) is a throwaway, callahan, block
    and interception at once; ``is_huck`` stays false on 23 and 24. ``is_block``
    is also set by an attached defender. Yards count on completions only, to
    two places (null yards count as 0), else 0. A hockey assist is a completion (18)
    whose next throw in the possession is a goal thrown by its receiver; two missing
    ids compare equal.
    """
    t = F.col("type")
    hockey = ((t == C.COMPLETION) & (F.col("next_type") == C.GOAL) & (F.col("next_seq") == F.col("seq") + 1)
              & F.col("receiver").eqNullSafe(F.col("next_thrower")))
    completion = t.isin(*C.COMPLETIONS)
    yards = F.when(completion, F.round(F.coalesce(F.col("yards"), F.lit(0.0)), 2)).otherwise(F.lit(0.0))
    return throw_geometry(tl.throws).select(
        "game_id", "side", "ord", "point_id", "possession_id", "sequence_id", "type",
        F.col("thrower").alias("thrower_id"),
        F.when(t.isin(C.COMPLETION, C.GOAL, C.DROP), F.col("receiver")).alias("receiver_id"),
        "defender_id",
        F.col("team_season_id").alias("offense_team_id"),
        F.col("opponent_team_season_id").alias("defense_team_id"),
        "throw_type",
        completion.alias("is_completion"),
        t.isin(C.THROWAWAY, C.CALLAHAN_THROWN).alias("is_throwaway"),
        (t == C.DROP).alias("is_drop"),
        ((F.col("has_defender") & F.col("defender_id").isNotNull()) | (t == C.CALLAHAN_THROWN)).alias("is_block"),
        (t == C.CALLAHAN_THROWN).alias("is_interception"),
        (t == C.GOAL).alias("is_assist"),
        (F.col("is_huck") & ~t.isin(C.CALLAHAN_THROWN, C.STALL)).alias("is_huck"),
        (t == C.STALL).alias("is_stall"),
        (t == C.CALLAHAN_THROWN).alias("is_callahan"),
        yards.alias("yards_thrown"), yards.alias("yards_received"),
        "start_x", "start_y", "end_x", "end_y", _flag(hockey).alias("is_hockey_assist"),
    )


def throw_facts(tl: GameTimeline) -> DataFrame:
    return throw_facts_full(tl).select(THROW_FACT_COLUMNS)


def hockey_assists(throws_full: DataFrame) -> DataFrame:
    return (throws_full.where("is_hockey_assist")
            .select("game_id", "possession_id", "sequence_id", "thrower_id"))


def pull_facts(tl: GameTimeline) -> DataFrame:
    """One row per pull (7, 8, 9) inside a point.

    ``pull_sequence`` counts a point's pulls, the home log's first in list
    order, then the away log's. Hang time is ``pullMs / 1000``, null when 0 or
    absent.
    """
    pulls = tl.in_points(C.PULLS, "puller", "pullX", "pullY", "pullMs")
    w = Window.partitionBy("game_id", "point_id").orderBy(
        F.when(F.col("side") == "H", 0).otherwise(1), "ord")
    return pulls.select(
        "game_id", "point_id",
        F.row_number().over(w).cast("int").alias("pull_sequence"),
        F.col("puller").alias("puller_id"),
        F.col("team_season_id").alias("pulling_team_id"),
        F.when(F.col("pullMs") != 0, F.col("pullMs") / 1000.0).alias("hangtime_seconds"),
        F.col("pullX").cast("double").alias("end_x"),
        F.col("pullY").cast("double").alias("end_y"),
        (F.col("type") == C.PULL_OUT_OF_BOUNDS).alias("is_out_of_bounds"),
    )


def lineup_stints(tl: GameTimeline) -> DataFrame:
    """One stint per line event (1, 2, 3, 5, 25) inside a point.

    ``stint_id`` numbers a game side's line events in list order. A stint ends
    at the side's next line event in the same quarter, else at 720 seconds;
    ``seconds_played`` is null when negative or unknown. Only the scoring team's
    last stint of a point is scoring. Scores are entering the point, from the
    team's viewpoint.
    """
    lines = tl.in_points(C.LINE_EVENTS, "line", "time", ahead=("quarter", "point_no", "time"))
    end = F.when(F.col("next_quarter") == F.col("quarter"), F.col("next_time")).otherwise(F.lit(C.PERIOD_SECONDS))
    home = F.col("side") == "H"
    df = lines.select(
        "game_id", "side", "ord", "point_id", "scorer",
        F.col("team_season_id").alias("team_id"),
        F.col("place").alias("stint_id"),
        F.col("phase").alias("line_type"),
        F.col("line").alias("lineup"),
        F.col("time").alias("stint_start_time"),
        end.cast("int").alias("stint_end_time"),
        F.when(home, F.col("home_score")).otherwise(F.col("away_score")).alias("team_score"),
        F.when(home, F.col("away_score")).otherwise(F.col("home_score")).alias("opponent_score"),
        (~F.col("next_point_no").eqNullSafe(F.col("point_no"))).alias("_last"),
    )
    secs = F.col("stint_end_time") - F.col("stint_start_time")
    return df.select(
        "game_id", "team_id", "stint_id", "point_id", "line_type", "lineup",
        "stint_start_time", "stint_end_time",
        F.when(secs >= 0, secs).cast("int").alias("seconds_played"),
        "team_score", "opponent_score",
        (F.col("_last") & _flag(F.col("scorer") == F.col("side"))).alias("is_stint_scoring"),
        "side",
    )


def block_facts(tl: GameTimeline, throws_full: DataFrame) -> DataFrame:
    """One row per block (11) or caught callahan (12) inside a point.

    A defender's n-th block in a point (their log's order) links to the n-th
    throw of that point whose ``defender_id`` is that defender, by possession
    then sequence; unmatched blocks keep null links.
    """
    blocks = tl.in_points(BLOCKS, "defender")
    bw = Window.partitionBy("game_id", "point_id", "side", "defender").orderBy("ord")
    blocks = blocks.select(
        "game_id", "side", "ord", "point_id", F.col("defender").alias("defender_id"),
        F.col("team_season_id").alias("defense_team_id"),
        (F.col("type") == C.CALLAHAN_CAUGHT).alias("is_callahan"),
        F.row_number().over(bw).alias("_m"))
    tw = Window.partitionBy("game_id", "point_id", "defender_id").orderBy(
        "possession_id", "sequence_id")
    stopped = (throws_full.where(F.col("defender_id").isNotNull())
               .select("game_id", "point_id", "defender_id", "possession_id", "sequence_id",
                       F.row_number().over(tw).alias("_m")))
    linked = blocks.join(stopped, ["game_id", "point_id", "defender_id", "_m"], "left")
    return linked.select("game_id", "side", "ord", "point_id", "defender_id",
                         "possession_id", "sequence_id", "defense_team_id", "is_callahan")


TEAM_TOTAL_FIELDS = [
    "completionsNumer", "completionsDenom", "hucksNumer", "hucksDenom", "blocks",
    "turnovers", "oLineScores", "oLinePoints", "oLinePossessions", "dLineScores",
    "dLinePoints", "dLinePossessions",
]
TEAM_ROW_COLUMNS = ["game_ext_id", "isHome", "teamSeasonId", "ext_team_id", "score",
                    "score_times"] + TEAM_TOTAL_FIELDS


def team_game_rows_full(summaries: DataFrame) -> DataFrame:
    """Home and away team totals of each summary, stacked (``ext_games``).

    Every totals field except ``events``, ``scoreTimesOur`` and
    ``scoreTimesTheir``, plus the side's score, its score-times list as text
    (``[1, 2, 3]``), the team slug and the game's external id.
    """
    def side(prefix: str, home: bool) -> Column:
        tsg = "tsgHome" if home else "tsgAway"
        suffix = "home" if home else "away"
        return F.struct(
            F.col(f"{tsg}.*"),
            F.col(f"game.score_{suffix}").alias("score"),
            F.col(f"game.score_times_{suffix}").cast("string").alias("score_times"),
            F.col(f"game.team_season_{suffix}.team.ext_team_id").alias("ext_team_id"),
        )
    rows = summaries.select("game_id", F.col("game.ext_game_id").alias("game_ext_id"),
                            F.inline(F.array(side("h", True), side("a", False))))
    return rows.drop("events", "scoreTimesOur", "scoreTimesTheir")


def team_game_rows(summaries: DataFrame) -> DataFrame:
    return team_game_rows_full(summaries).select(TEAM_ROW_COLUMNS)

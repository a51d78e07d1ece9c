"""Warehouse marts: the player-game mart, the pass network and the team-game mart.

These follow the warehouse's own definitions, which differ on purpose from the
league-style box score: rows are lineup members only, attempts include stalls,
goals exclude callahans, blocks count only those attached to a throw, hucks go
by throw type, hang time is a mean in seconds and a point can count as both O
and D. Each metric family is aggregated on its own before joining, so every
join is one row per key on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huckline.functions.columns import game_season
from huckline.operators import codes as C
from huckline.operators.boxscore import stint_members
from huckline.operators.possessions import team_red_zone

MART_PLAYER_COLUMNS = [
    "game_id", "team_id", "player_id", "seconds_played", "o_points_played",
    "d_points_played", "attempts", "completions", "assists", "throwaways", "hucks_attempted",
    "hucks_completed", "yards_thrown", "pass_attempts", "dump_attempts", "swing_attempts",
    "huck_attempts", "catches", "goals", "drops", "yards_received", "blocks", "pulls",
    "avg_hangtime_seconds",
]


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def player_point_spine(stints: DataFrame) -> DataFrame:
    """Per game, team and lineup member: seconds and distinct O/D points.

    A point counts as O (or D) when the player has a stint of that line type
    in it, so one point can count as both; scored points are those where such
    a stint is the scoring one.
    """
    m = stint_members(stints)
    # Aggregate to player-point first so the distinct counts do not multiply rows.
    per_point = (m.groupBy("game_id", "team_id", "player_id", "point_id")
                 .agg(F.sum("seconds_played").alias("secs"),
                      F.bool_or(F.col("line_type") == "O").alias("o"),
                      F.bool_or(F.col("line_type") == "D").alias("d"),
                      F.bool_or((F.col("line_type") == "O") & F.col("is_stint_scoring")).alias("os"),
                      F.bool_or((F.col("line_type") == "D") & F.col("is_stint_scoring")).alias("ds")))
    return (per_point.groupBy("game_id", "team_id", "player_id")
            .agg(F.coalesce(F.sum("secs"), F.lit(0)).cast("long").alias("seconds_played"),
                 _n(F.col("o")).alias("o_points_played"),
                 _n(F.col("d")).alias("d_points_played"),
                 _n(F.col("os")).alias("o_points_scored"),
                 _n(F.col("ds")).alias("d_points_scored")))


def _thrower_metrics(throws: DataFrame) -> DataFrame:
    c = F.col
    tt = c("throw_type")
    aggs = [F.count("*").alias("attempts"),
            _n(c("is_completion")).alias("completions"),
            _n(c("is_assist")).alias("assists"),
            _n(c("is_throwaway")).alias("throwaways"),
            _n(tt == "huck").alias("hucks_attempted"),
            _n((tt == "huck") & c("is_completion")).alias("hucks_completed"),
            F.sum("yards_thrown").alias("yards_thrown")]
    for t in C.THROW_TYPES:
        aggs.append(_n(tt == t).alias(f"{t}_attempts"))
        aggs.append(_n((tt == t) & c("is_completion")).alias(f"{t}_completions"))
    return (throws.where(c("thrower_id").isNotNull())
            .groupBy("game_id", c("thrower_id").alias("player_id")).agg(*aggs))


def _receiver_metrics(throws: DataFrame) -> DataFrame:
    c = F.col
    return (throws.where(c("receiver_id").isNotNull())
            .groupBy("game_id", c("receiver_id").alias("player_id"))
            .agg(_n(c("is_completion")).alias("catches"),
                 _n(c("is_completion") & c("is_assist")).alias("goals"),
                 _n(c("is_drop")).alias("drops"),
                 F.sum("yards_received").alias("yards_received")))


def _defender_metrics(throws: DataFrame) -> DataFrame:
    c = F.col
    return (throws.where(c("defender_id").isNotNull())
            .groupBy("game_id", c("defender_id").alias("player_id"))
            .agg(_n(c("is_block")).alias("blocks"), _n(c("is_callahan")).alias("callahans")))


def _pull_metrics(pulls: DataFrame) -> DataFrame:
    return (pulls.where(F.col("puller_id").isNotNull())
            .groupBy("game_id", F.col("puller_id").alias("player_id"))
            .agg(F.count("*").alias("pulls"),
                 _n(F.col("is_out_of_bounds")).alias("ob_pulls"),
                 F.count("hangtime_seconds").alias("recorded_pulls"),
                 F.avg("hangtime_seconds").alias("avg_hangtime_seconds")))


def mart_player_game_stats_full(stints: DataFrame, throws: DataFrame,
                                pulls: DataFrame) -> DataFrame:
    """The player-game mart with every metric family, zero-filled."""
    spine = player_point_spine(stints)
    out = spine
    for part in (_thrower_metrics(throws), _receiver_metrics(throws),
                 _defender_metrics(throws), _pull_metrics(pulls)):
        out = out.join(part, ["game_id", "player_id"], "left")
    zero_long = [c for c in out.columns if c not in
                 ("game_id", "team_id", "player_id", "yards_thrown", "yards_received",
                  "avg_hangtime_seconds")]
    return out.select(
        "game_id", "team_id", "player_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_long
          if c not in ("game_id", "team_id", "player_id")],
        F.coalesce("yards_thrown", F.lit(0.0)).alias("yards_thrown"),
        F.coalesce("yards_received", F.lit(0.0)).alias("yards_received"),
        "avg_hangtime_seconds",
        game_season("game_id").alias("season"))


def mart_player_game_stats(stints: DataFrame, throws: DataFrame, pulls: DataFrame) -> DataFrame:
    return mart_player_game_stats_full(stints, throws, pulls).select(MART_PLAYER_COLUMNS)


def mart_player_game_throws(throws: DataFrame) -> DataFrame:
    """Pass network: attempts and completions by type per thrower-receiver pair.

    Only throws with both a thrower and a receiver (completions, goals, drops).
    Throws without a type count in the totals only.
    """
    c = F.col
    tt = c("throw_type")
    aggs = [F.count("*").alias("attempts"), _n(c("is_completion")).alias("completions")]
    for t in C.THROW_TYPES:
        aggs.append(_n(tt == t).alias(f"{t}_attempts"))
        aggs.append(_n((tt == t) & c("is_completion")).alias(f"{t}_completions"))
    pairs = (throws.where(c("receiver_id").isNotNull() & c("thrower_id").isNotNull())
             .groupBy("game_id", "thrower_id", "receiver_id").agg(*aggs))
    return pairs.select(game_season("game_id").alias("season"), "game_id", "thrower_id",
                        "receiver_id", *[a for a in pairs.columns if a not in
                                         ("game_id", "thrower_id", "receiver_id")])


def opponent_context(team_rows: DataFrame, game_col: str = "game_ext_id") -> DataFrame:
    """Pairs each team-game row with the other row of the same game.

    ``is_win`` is strict, so a tie is false for both. ``game_col`` names the
    game key of ``team_rows``.
    """
    a = team_rows.select(F.col(game_col).alias("game_ext_id"), "teamSeasonId", "score")
    b = team_rows.select(F.col(game_col).alias("_g"),
                         F.col("teamSeasonId").alias("opponent_team_season_id"),
                         F.col("score").alias("opponent_score"))
    j = a.join(b, (a["game_ext_id"] == b["_g"])
               & (a["teamSeasonId"] != b["opponent_team_season_id"]))
    return j.select("game_ext_id", "teamSeasonId", "opponent_team_season_id", "score",
                    "opponent_score",
                    F.coalesce(F.col("score") > F.col("opponent_score"), F.lit(False))
                     .alias("is_win"))


def mart_team_game_stats(team_rows: DataFrame, player_mart: DataFrame, stints: DataFrame,
                         throws: DataFrame) -> DataFrame:
    """Team-game mart: opponent context, summed player metrics, points, rates.

    Rows: opponent-context rows of games that have player-mart rows; a team
    whose own log is empty keeps its row, with counts of 0. O and D
    points are distinct points with a stint of that line type. O and D
    possessions are the team's offensive possessions in its O and D points;
    ``o_conversion`` and ``break_rate`` are the share of those ending in a goal,
    ``turnover_rate`` is throwaways per attempt; 4 places, null on 0. Red-zone
    possessions are those with a throw from the last 20 yards.
    """
    ctx = opponent_context(team_rows, "game_id").withColumnRenamed("game_ext_id", "game_id") \
        .withColumnRenamed("teamSeasonId", "team_id")
    sums = (player_mart.groupBy("game_id", "team_id")
            .agg(*[F.sum(c).alias(c) for c in
                   ("completions", "attempts", "throwaways", "drops", "blocks",
                    "hucks_completed", "hucks_attempted", "yards_thrown")]))
    point_type = (stints.groupBy("game_id", "team_id", "point_id")
                  .agg(F.bool_or(F.col("line_type") == "O").alias("o"),
                       F.bool_or(F.col("line_type") == "D").alias("d"),
                       F.bool_or("is_stint_scoring").alias("won")))
    points = (point_type.groupBy("game_id", "team_id")
              .agg(_n(F.col("o")).alias("o_points"), _n(F.col("d")).alias("d_points"),
                   _n(F.col("o") & F.col("won")).alias("o_point_scores"),
                   _n(F.col("d") & F.col("won")).alias("d_point_scores")))
    poss = (throws.groupBy("game_id", "possession_id")
            .agg(F.min_by("offense_team_id", "sequence_id").alias("team_id"),
                 F.min_by("point_id", "sequence_id").alias("point_id"),
                 F.bool_or("is_assist").alias("scored")))
    poss = poss.join(point_type.drop("won"), ["game_id", "team_id", "point_id"], "left")
    conv = (poss.groupBy("game_id", "team_id")
            .agg(_n(F.col("o")).alias("o_possessions"),
                 _n(F.col("o") & F.col("scored")).alias("o_scores"),
                 _n(F.col("d")).alias("d_possessions"),
                 _n(F.col("d") & F.col("scored")).alias("d_scores")))
    summed = [c for c in sums.columns if c not in ("game_id", "team_id")]
    out = (ctx.join(sums.select("game_id"), "game_id", "left_semi")
           .join(sums, ["game_id", "team_id"], "left").fillna(0, summed)
           .join(points, ["game_id", "team_id"], "left")
           .join(conv, ["game_id", "team_id"], "left")
           .join(team_red_zone(throws), ["game_id", "team_id"], "left"))

    def rate(n: str, d: str) -> Column:
        return F.round(F.try_divide(F.col(n).cast("double"),
                                    F.when(F.col(d) > 0, F.col(d).cast("double"))), 4)

    return out.select(
        "game_id", "team_id", F.col("opponent_team_season_id").alias("opponent_team_id"),
        "score", "opponent_score", "is_win", "completions", "attempts", "throwaways",
        "blocks", F.coalesce("o_points", F.lit(0)).alias("o_points"),
        F.coalesce("d_points", F.lit(0)).alias("d_points"),
        rate("o_scores", "o_possessions").alias("o_conversion"),
        rate("d_scores", "d_possessions").alias("break_rate"),
        rate("throwaways", "attempts").alias("turnover_rate"),
        "drops", "hucks_completed", "hucks_attempted", "yards_thrown",
        F.coalesce("o_possessions", F.lit(0)).alias("o_possessions"),
        F.coalesce("d_possessions", F.lit(0)).alias("d_possessions"),
        F.coalesce("o_point_scores", F.lit(0)).alias("o_point_scores"),
        F.coalesce("d_point_scores", F.lit(0)).alias("d_point_scores"),
        *[F.coalesce(x, F.lit(0)).alias(x) for x in ("red_zone_possessions", "red_zone_scores")],
        "red_zone_conversion_rate")

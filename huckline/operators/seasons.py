"""Season lines, rolling averages and daily last-30 snapshots.

Windows here are partitioned by player or by team and season. A player's history
is bounded by the games of a career, but placeholder ids such as ``unknown`` occur
in many games, so rolling averages split long histories into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.functions.columns import game_date, game_season, safe_ratio
from huckline.operators.incremental import materialized

LAST_N_METRICS = ("goals", "assists", "blocks", "throwaways", "completions")
BLOCK_GAMES = 1000  # games of one id that a rolling window's task sorts together


def _pct(num: Column, den: Column) -> Column:
    return safe_ratio(num * 100.0, den)


def player_season_stats(player_mart: DataFrame, slugs: DataFrame) -> DataFrame:
    """Season lines per player from the player-game mart.

    ``slugs`` maps (game_id, team_season_id) to a team slug. ``team`` is the
    slug of the player's most games that season, ties to the smaller slug.
    Rates are 100 x ratios of sums, null when the denominator is 0.
    """
    m = (player_mart.withColumn("season", game_season("game_id"))
         .join(slugs.withColumnRenamed("team_season_id", "team_id"), ["game_id", "team_id"], "left")
         .withColumn("slug", F.coalesce("slug", F.col("team_id").cast("string"))))
    team_games = (m.groupBy("season", "player_id", "slug")
                  .agg(F.countDistinct("game_id").alias("n")))
    team = (team_games.groupBy("season", "player_id")
            .agg(F.min_by("slug", F.struct((F.lit(0) - F.col("n")).alias("neg"),
                                           F.col("slug"))).alias("team")))
    lines = (m.groupBy("season", "player_id")
             .agg(F.countDistinct("game_id").alias("gp"),
                  F.sum("goals").alias("goals"), F.sum("assists").alias("assists"),
                  F.sum("completions").alias("completions"),
                  F.sum(F.col("throwaways") + F.col("drops")).alias("turnovers"),
                  F.sum("blocks").alias("blocks"),
                  F.sum("attempts").alias("attempts"),
                  F.sum("hucks_completed").alias("hucks_completed"),
                  F.sum("hucks_attempted").alias("hucks_attempted")))
    out = lines.join(team.withColumnsRenamed({"season": "_s", "player_id": "_p"}),
                     (lines["season"] == F.col("_s")) & lines["player_id"].eqNullSafe(F.col("_p")),
                     "left")
    return out.select(
        "season", "player_id", "team", "gp", "goals", "assists", "completions", "turnovers",
        "blocks", _pct(F.col("completions"), F.col("attempts")).alias("completion_pct"),
        _pct(F.col("hucks_completed"), F.col("hucks_attempted")).alias("huck_pct"))


def team_season_stats(team_mart: DataFrame, slugs: DataFrame) -> DataFrame:
    """Season lines per team-season from the team-game mart.

    Record, win rate, scores for and against per game, O and D efficiency
    (points won / points played on that line), turnovers and blocks per game.
    Ratios of sums, null on 0. ``team`` is the team's slug.
    """
    t = team_mart.withColumn("season", game_season("game_id"))
    win = F.col("score") > F.col("opponent_score")
    loss = F.col("score") < F.col("opponent_score")
    tie = F.col("score") == F.col("opponent_score")
    agg = (t.groupBy("season", "team_id")
           .agg(F.countDistinct("game_id").alias("gp"),
                F.count_if(F.coalesce(win, F.lit(False))).alias("wins"),
                F.count_if(F.coalesce(loss, F.lit(False))).alias("losses"),
                F.count_if(F.coalesce(tie, F.lit(False))).alias("ties"),
                F.sum("score").alias("_for"), F.sum("opponent_score").alias("_against"),
                F.sum("o_point_scores").alias("_os"), F.sum("o_points").alias("_op"),
                F.sum("d_point_scores").alias("_ds"), F.sum("d_points").alias("_dp"),
                F.sum(F.col("throwaways") + F.col("drops")).alias("_to"),
                F.sum("blocks").alias("_blk"),
                F.max("game_id").alias("_last_game")))
    record = F.when(F.col("ties") > 0, F.format_string("%d-%d-%d", "wins", "losses", "ties")) \
              .otherwise(F.format_string("%d-%d", "wins", "losses"))
    gp = F.col("gp")
    last_slug = slugs.select(F.col("game_id").alias("_last_game"),
                             F.col("team_season_id").alias("team_id"), "slug")
    return (agg.join(last_slug, ["_last_game", "team_id"], "left")
            .select("season", "team_id", "gp", "wins", "losses", "ties", record.alias("record"),
                    safe_ratio(F.col("wins"), gp).alias("win_pct"),
                    safe_ratio(F.col("_for"), gp).alias("score_for"),
                    safe_ratio(F.col("_against"), gp).alias("score_against"),
                    safe_ratio(F.col("_os"), F.col("_op")).alias("oe"),
                    safe_ratio(F.col("_ds"), F.col("_dp")).alias("de"),
                    safe_ratio(F.col("_to"), gp).alias("turnovers"),
                    safe_ratio(F.col("_blk"), gp).alias("blocks"),
                    F.coalesce("slug", F.col("team_id").cast("string")).alias("team")))


def rolling_averages(box: DataFrame, n: int = 30) -> DataFrame:
    """Mean of each metric over a player's last ``n`` games up to each game.

    Games are numbered per player and day, then cut into blocks; the last
    ``n - 1`` games of a block are copied into the next one, so every window is
    whole and no task holds an id's whole history.
    """
    day = F.coalesce(game_date("game_id"), F.lit("0001-01-01").cast("date"))
    # Narrow rows, read twice; the box score is built once.
    games = materialized(box.where(F.col("player_id").isNotNull())
                         .select("player_id", "game_id", day.alias("day"), *LAST_N_METRICS))
    earlier = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = games.groupBy("player_id", "day").agg(F.count("*").alias("n_games")).select(
        "player_id", "day", F.coalesce(F.sum("n_games").over(earlier), F.lit(0)).alias("games_before"))
    in_day = F.row_number().over(Window.partitionBy("player_id", "day").orderBy("game_id"))
    placed = games.withColumn("in_day", in_day).join(days, ["player_id", "day"]).withColumn(
        "place", F.col("games_before") + F.col("in_day") - 1)
    size = max(BLOCK_GAMES, n)
    own, following = F.floor(F.col("place") / size), F.floor((F.col("place") + n - 1) / size)
    copies = placed.select("*", own.alias("own"), F.explode(F.sequence(own, following)).alias("block"))
    w = Window.partitionBy("player_id", "block").orderBy("place").rowsBetween(-(n - 1), Window.currentRow)
    averages = copies.select("player_id", "game_id", "own", "block",
                             F.count("*").over(w).cast("int").alias("games_in_window"),
                             *[F.avg(m).over(w).alias(f"avg_{m}") for m in LAST_N_METRICS])
    return averages.where("own = block").drop("own", "block")


def snapshot_last_n(box: DataFrame, n: int = 30,
                    metrics: tuple[str, ...] = LAST_N_METRICS) -> DataFrame:
    """Daily newest-first arrays of each player's last ``n`` daily values.

    The closed form of a daily run that prepends the day's value (0 on an
    idle day) to yesterday's array and keeps ``n``: for day ``t`` the array
    holds the values of days ``t, t-1, ...`` back to the first game, at most
    ``n`` of them. One row per player and day from their first game to the
    last game day in the data.
    """
    b = box.where(F.col("player_id").isNotNull()).withColumn("d", game_date("game_id"))
    daily = b.groupBy("player_id", "d").agg(*[F.sum(m).alias(m) for m in metrics])
    # One small row per player and day, read twice; the box score is built once.
    daily = materialized(daily.where(F.col("d").isNotNull()))
    last_day = daily.agg(F.max("d")).scalar()
    # Each game day is followed by the player's idle days up to the next one.
    following = F.date_sub(F.lead("d").over(Window.partitionBy("player_id").orderBy("d")), 1)
    days = daily.withColumn("until", F.coalesce(following, last_day))
    series = days.select("*", F.explode(F.sequence("d", "until")).alias("snapshot_date"))
    series = series.withColumns({m: F.when(F.col("d") == F.col("snapshot_date"), F.col(m)) for m in metrics})
    w = (Window.partitionBy("player_id").orderBy("snapshot_date")
         .rowsBetween(-(n - 1), Window.currentRow))
    cols = []
    for m in metrics:
        # Wrapped in a struct so that no value is dropped by collect_list.
        vals = F.collect_list(F.struct(F.coalesce(F.col(m), F.lit(0)).cast("int").alias("v"))).over(w)
        cols.append(F.reverse(F.transform(vals, lambda s: s["v"])).alias(f"last{n}_{m}"))
    return series.select("player_id", "snapshot_date", *cols)

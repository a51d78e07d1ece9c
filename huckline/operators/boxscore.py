"""League-style player box score, built from the fact tables.

Each part aggregates one fact table per (game, player); the box score unions
their contributions and aggregates once more, so every shuffle is keyed by
``game_id`` and is a map-side-combined hash aggregate.

Definitions follow the league's published lines: throw attempts exclude
stalls, goals include callahans, every block event counts, and a player's point
is O or D by the first stint they appear in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOX_COLUMNS = [
    "assists", "goals", "hockey_assists", "completions", "throw_attempts", "throwaways",
    "stalls", "callahans_thrown", "yards_received", "yards_thrown", "hucks_attempted",
    "hucks_completed", "catches", "drops", "blocks", "callahans", "pulls", "ob_pulls",
    "recorded_pulls", "recorded_pulls_hangtime", "o_points_played", "o_points_scored",
    "d_points_played", "d_points_scored", "seconds_played", "o_opportunities",
    "o_opportunity_scores", "d_opportunities", "d_opportunity_stops",
]


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _exact_sum(x: Column) -> Column:
    """Sum of two-place yard values as decimals, so the result (and its later
    rounding) cannot depend on the order partitions are added in."""
    return F.coalesce(F.sum(x.cast("decimal(12,2)")), F.lit(0)).cast("double")


def player_throw_totals(throws: DataFrame) -> DataFrame:
    """Thrower and receiver counts per game and player; null ids are skipped."""
    c = F.col
    as_thrower = (throws.where(c("thrower_id").isNotNull())
                  .groupBy("game_id", c("thrower_id").alias("player_id"))
                  .agg(_n(c("is_completion")).alias("completions"),
                       _n(c("is_assist")).alias("assists"),
                       _n(c("is_hockey_assist")).alias("hockey_assists"),
                       _n(c("is_completion") | c("is_throwaway") | c("is_drop")
                          | c("is_callahan")).alias("throw_attempts"),
                       _n(c("is_throwaway")).alias("throwaways"),
                       _n(c("is_stall")).alias("stalls"),
                       _n(c("is_callahan")).alias("callahans_thrown"),
                       _n(c("is_huck")).alias("hucks_attempted"),
                       _n(c("is_huck") & c("is_completion")).alias("hucks_completed"),
                       _exact_sum(F.when(c("is_completion"), c("yards_thrown")))
                        .alias("yards_thrown")))
    as_receiver = (throws.where(c("receiver_id").isNotNull())
                   .groupBy("game_id", c("receiver_id").alias("player_id"))
                   .agg(_n(c("is_completion")).alias("catches"),
                        _n(c("is_completion") & c("is_assist")).alias("goals"),
                        _n(c("is_drop")).alias("drops"),
                        _exact_sum(F.when(c("is_completion"), c("yards_received")))
                         .alias("yards_received")))
    joined = as_thrower.join(as_receiver, ["game_id", "player_id"], "full")
    counts = ["completions", "assists", "hockey_assists", "throw_attempts", "throwaways",
              "stalls", "callahans_thrown", "hucks_attempted", "hucks_completed",
              "catches", "goals", "drops"]
    return joined.select(
        "game_id", "player_id",
        *[F.coalesce(c(x), F.lit(0)).cast("long").alias(x) for x in counts[:9]],
        F.coalesce(c("yards_thrown"), F.lit(0.0)).alias("yards_thrown"),
        *[F.coalesce(c(x), F.lit(0)).cast("long").alias(x) for x in counts[9:]],
        F.coalesce(c("yards_received"), F.lit(0.0)).alias("yards_received"))


def player_pull_totals(pulls: DataFrame) -> DataFrame:
    """Pulls per game and puller; a null puller is a group of its own."""
    return (pulls.groupBy("game_id", F.col("puller_id"))
            .agg(F.count("*").alias("pulls"),
                 _n(F.col("is_out_of_bounds")).alias("ob_pulls"),
                 _n(F.col("hangtime_seconds").isNotNull() & (F.col("hangtime_seconds") != 0))
                  .alias("recorded_pulls"),
                 F.bround(F.coalesce(F.sum(F.col("hangtime_seconds") * 1000.0), F.lit(0.0)))
                  .cast("long").alias("hangtime_ms")))


def player_block_totals(blocks: DataFrame) -> DataFrame:
    """Blocks and callahans per game and defender, linked or not."""
    return (blocks.where(F.col("defender_id").isNotNull())
            .groupBy("game_id", F.col("defender_id").alias("player_id"))
            .agg(F.count("*").alias("blocks"), _n(F.col("is_callahan")).alias("callahans")))


def stint_members(stints: DataFrame, *extra: str) -> DataFrame:
    """One row per stint and lineup member (null members kept)."""
    return stints.select("game_id", "team_id", "point_id", "stint_id", "line_type",
                         "seconds_played", "is_stint_scoring", *extra,
                         F.explode("lineup").alias("player_id"))


def player_points_played(stints: DataFrame) -> DataFrame:
    """O and D points played and scored, once per point, and seconds played.

    A player's point is O or D by the line type of the first (lowest
    ``stint_id``) of their team's stints of that point they appear in; it is
    scored if their team scored the point. Seconds sum over all stints.
    """
    team_point = Window.partitionBy("game_id", "team_id", "point_id")
    members = stint_members(
        stints.withColumn("_won", F.bool_or("is_stint_scoring").over(team_point)), "_won")
    per_point = (members.groupBy("game_id", "player_id", "team_id", "point_id")
                 .agg(F.min_by("line_type", "stint_id").alias("entry"),
                      F.max("_won").alias("won"),
                      F.sum(F.coalesce("seconds_played", F.lit(0))).alias("secs")))
    o = F.col("entry") == "O"
    d = F.col("entry") == "D"
    return (per_point.groupBy("game_id", "player_id")
            .agg(_n(o).alias("o_points_played"), _n(o & F.col("won")).alias("o_points_scored"),
                 _n(d).alias("d_points_played"), _n(d & F.col("won")).alias("d_points_scored"),
                 F.sum("secs").cast("long").alias("seconds_played")))


def player_opportunities(throws: DataFrame, stints: DataFrame) -> DataFrame:
    """Possession credits for everyone on the field in the possession's point.

    Each possession credits every player in any stint of its point: the offence
    an opportunity (and a score if the possession ends in a goal), the defence
    an opportunity (and a stop if it does not).
    """
    poss = (throws.groupBy("game_id", "possession_id")
            .agg(F.min_by("point_id", "sequence_id").alias("point_id"),
                 F.min_by("offense_team_id", "sequence_id").alias("offense_team_id"),
                 F.min_by("defense_team_id", "sequence_id").alias("defense_team_id"),
                 F.bool_or("is_assist").alias("scored")))
    per_point = (poss.groupBy("game_id", "point_id", "offense_team_id", "defense_team_id")
                 .agg(F.count("*").alias("n"), _n(F.col("scored")).alias("n_scored")))
    on_field = (stint_members(stints).select("game_id", "point_id", "team_id", "player_id")
                .distinct())
    off = (per_point.join(on_field.withColumnRenamed("team_id", "offense_team_id"),
                          ["game_id", "point_id", "offense_team_id"])
           .select("game_id", "player_id", F.col("n").alias("o_opportunities"),
                   F.col("n_scored").alias("o_opportunity_scores"),
                   F.lit(0).alias("d_opportunities"), F.lit(0).alias("d_opportunity_stops")))
    dfn = (per_point.join(on_field.withColumnRenamed("team_id", "defense_team_id"),
                          ["game_id", "point_id", "defense_team_id"])
           .select("game_id", "player_id", F.lit(0).alias("o_opportunities"),
                   F.lit(0).alias("o_opportunity_scores"), F.col("n").alias("d_opportunities"),
                   (F.col("n") - F.col("n_scored")).alias("d_opportunity_stops")))
    return (off.unionByName(dfn).groupBy("game_id", "player_id")
            .agg(*[F.sum(x).cast("long").alias(x) for x in
                   ("o_opportunities", "o_opportunity_scores", "d_opportunities",
                    "d_opportunity_stops")]))


def team_slugs(summaries: DataFrame) -> DataFrame:
    """Team-season id to team slug, per game, from the current summaries."""
    sides = F.array(
        F.struct(F.col("game.team_season_id_home").alias("team_season_id"),
                 F.col("game.team_season_home.team.ext_team_id").alias("slug")),
        F.struct(F.col("game.team_season_id_away").alias("team_season_id"),
                 F.col("game.team_season_away.team.ext_team_id").alias("slug")))
    return summaries.select("game_id", F.inline(sides))


def resolve_player_team(throws: DataFrame, pulls: DataFrame, stints: DataFrame,
                        blocks: DataFrame, summaries: DataFrame) -> DataFrame:
    """Assigns each credited player of a game to a team slug.

    Candidates in priority: the defending team of their first block, the team of
    their first stint, the offence of their first throw involvement (thrower or
    receiver, by possession and sequence), the pulling team of their first pull.
    The slug comes from the current summary, else the team-season id as text.
    ``credited`` is false for the missing player of throws, blocks and untimed pulls,
    whom no box score lists.
    """
    known = lambda player: F.col(player).isNotNull().alias("credited")
    side_rank = F.when(F.col("side") == "H", 0).otherwise(1)
    cand = [
        blocks.select("game_id", F.col("defender_id").alias("player_id"),
                      F.col("defense_team_id").alias("team_season_id"), known("defender_id"),
                      F.struct(F.lit(1).alias("p"), F.col("point_id").alias("a"),
                               side_rank.alias("b"), F.col("ord").alias("c")).alias("rank")),
        stint_members(stints, "side").select(
            "game_id", "player_id", F.col("team_id").alias("team_season_id"), F.lit(True).alias("credited"),
            F.struct(F.lit(2).alias("p"), F.col("point_id").alias("a"),
                     F.when(F.col("side") == "A", 0).otherwise(1).alias("b"),
                     F.col("stint_id").alias("c")).alias("rank")),
        throws.select("game_id", F.explode(F.array("thrower_id", "receiver_id")).alias("player_id"),
                      F.col("offense_team_id").alias("team_season_id"),
                      F.struct(F.lit(3).alias("p"), F.col("possession_id").alias("a"),
                               F.lit(0).alias("b"), F.col("sequence_id").alias("c")).alias("rank"))
        .withColumn("credited", known("player_id")),
        pulls.select("game_id", F.col("puller_id").alias("player_id"),
                     F.col("pulling_team_id").alias("team_season_id"),
                     (F.col("puller_id").isNotNull() | F.coalesce(F.col("hangtime_seconds") != 0, F.lit(False))).alias("credited"),
                     F.struct(F.lit(4).alias("p"), F.col("point_id").alias("a"),
                              F.lit(0).alias("b"), F.col("pull_sequence").alias("c"))
                      .alias("rank")),
    ]
    allc = cand[0]
    for c in cand[1:]:
        allc = allc.unionByName(c)
    best = (allc.where(F.col("team_season_id").isNotNull())
            .groupBy("game_id", "player_id")
            .agg(F.min_by("team_season_id", "rank").alias("team_season_id"), F.bool_or("credited").alias("credited")))
    slugs = team_slugs(summaries)
    return (best.join(slugs, ["game_id", "team_season_id"], "left")
            .select("game_id", "player_id",
                    F.coalesce(F.col("slug"), F.col("team_season_id").cast("string")).alias("team"),
                    "team_season_id", "credited"))


def player_box_score(throws: DataFrame, pulls: DataFrame, stints: DataFrame,
                     blocks: DataFrame, summaries: DataFrame) -> DataFrame:
    """29 zero-filled counts per player and game, with the player's team slug
    (and its team-season id as a last column).

    Rows: every player credited by any part. Goals add callahans; yards and
    hang time are rounded half to even to integers.
    """
    # A pull without a puller credits nobody, but a timed one still leaves its
    # hang time on a null-player row, as the league's own sheet does.
    pull_parts = player_pull_totals(pulls).withColumnsRenamed(
        {"puller_id": "player_id", "hangtime_ms": "recorded_pulls_hangtime"})
    no_puller = F.col("player_id").isNull()
    pull_parts = pull_parts.where(~no_puller | (F.col("recorded_pulls") > 0)).select(
        "game_id", "player_id",
        *[F.when(no_puller, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c)
          for c in ("pulls", "ob_pulls", "recorded_pulls")],
        "recorded_pulls_hangtime")
    parts = [
        player_throw_totals(throws),
        pull_parts,
        player_block_totals(blocks).withColumn("goals", F.col("callahans")),
        player_points_played(stints),
        player_opportunities(throws, stints),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p, allowMissingColumns=True)
    summed = allp.groupBy("game_id", "player_id").agg(
        *[F.sum(x).alias(x) for x in BOX_COLUMNS])
    rounded = {"yards_received", "yards_thrown"}
    box = summed.select(
        "game_id", "player_id",
        *[(F.bround(F.coalesce(F.col(x), F.lit(0.0))) if x in rounded
           else F.coalesce(F.col(x), F.lit(0))).cast("long").alias(x) for x in BOX_COLUMNS])
    team = resolve_player_team(throws, pulls, stints, blocks, summaries).withColumnRenamed(
        "player_id", "_pid").withColumnRenamed("game_id", "_gid")
    cond = (box["game_id"] == team["_gid"]) & box["player_id"].eqNullSafe(team["_pid"])
    return (box.join(team, cond, "left")
            .select("game_id", "team", "player_id", *BOX_COLUMNS, "team_season_id"))

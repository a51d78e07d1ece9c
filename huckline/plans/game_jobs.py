"""Jobs over the game documents: timeline, facts, box scores and marts.

Each job takes a session and the folder holding the landed tables and returns
a DataFrame; nothing is collected. Jobs that store a fact table write it to a
fresh folder under the session's checkpoint root and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.operators import boxscore, codes as C, facts, marts, quality
from huckline.operators.timeline import build_timeline, log_events
from huckline.plans.pipeline import GamePipeline
from huckline.session import fresh_workspace
from huckline.sources.lake import read_partitioned, write_partitioned

PULL_COLUMNS = ["game_id", "point_id", "pull_sequence", "puller_id", "pulling_team_id",
                "hangtime_seconds", "end_x", "end_y", "is_out_of_bounds"]
STINT_COLUMNS = ["game_id", "team_id", "stint_id", "point_id", "line_type", "lineup",
                 "stint_start_time", "stint_end_time", "seconds_played", "team_score",
                 "opponent_score", "is_stint_scoring"]
BLOCK_COLUMNS = ["game_id", "side", "ord", "point_id", "defender_id", "possession_id",
                 "sequence_id", "defense_team_id", "is_callahan"]
TEAM_MART_COLUMNS = ["game_id", "team_id", "opponent_team_id", "score", "opponent_score",
                     "is_win", "completions", "attempts", "throwaways", "blocks", "o_points",
                     "d_points", "o_conversion", "break_rate"]


def _stored(spark: SparkSession, df: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Writes ``df`` under season/month in a fresh folder and reads it back."""
    root = fresh_workspace(spark, "lake")
    write_partitioned(df, root, entity)
    return read_partitioned(spark, root, entity).select(columns)


# Per-log reconstruction (reads only the event documents).

def explode_event_logs_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return p.timeline.events.select("game_id", "side", "ord", "type", "team_season_id",
                                    "opponent_team_season_id", "thrower", "receiver",
                                    "defender")


def unknown_event_codes_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return quality.unknown_event_codes(log_events(p.docs))


def segment_points_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return p.point_logs.log_points.select("game_id", "side", "point_no", "quarter", "received",
                                         "outcome", "first_ord", "last_ord", "n_events")


def possession_phase_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return (p.logs_only("line").in_points(C.LINE_EVENTS, "line")
            .select("game_id", "side", "ord", F.col("type").alias("code"), "phase", "line"))


def segment_possessions_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return (p.point_logs.in_points(C.THROWS)
            .select("game_id", "side", "ord", "point_no", "k", "seq",
                    F.col("type").alias("code")))


def game_points_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return p.point_logs.game_points.select("game_id", "point_id", "quarter", "receiver",
                                          "scorer", "home_score", "away_score",
                                          "h_point_no", "a_point_no")


def weave_possessions_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return p.logs_only().throws.select("game_id", "side", "ord", "point_id", "possession_id",
                                     "sequence_id")


def scoring_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_points(GamePipeline.from_root(spark, root).point_logs.game_points)


def scored_points(game_points: DataFrame) -> DataFrame:
    """The points that somebody scored, with the score after each."""
    return game_points.where(F.col("scorer").isNotNull()).select(
        "game_id", "point_id", "quarter", "scorer",
        (F.col("home_score") + F.when(F.col("scorer") == "H", 1).otherwise(0)).alias("home_score"),
        (F.col("away_score") + F.when(F.col("scorer") == "A", 1).otherwise(0)).alias("away_score"))


def build_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return build_timeline(p.timeline)


def classify_throws_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return facts.classify_throws(log_events(p.docs))


# Fact tables.

def throw_facts_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return _stored(spark, p.throws, "throws", facts.THROW_FACT_COLUMNS)


def hockey_assists_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return facts.hockey_assists(p.throws_full)


def pull_facts_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return _stored(spark, p.pulls, "pulls", PULL_COLUMNS)


def lineup_stints_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return _stored(spark, p.stints.select(STINT_COLUMNS), "point_lineups", STINT_COLUMNS)


def block_facts_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return _stored(spark, p.blocks, "blocks", BLOCK_COLUMNS)


def team_game_rows_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return _stored(spark, p.team_rows, "games", facts.TEAM_ROW_COLUMNS)


# Box score parts and the league-style box score.

def player_throw_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return boxscore.player_throw_totals(GamePipeline.from_root(spark, root).throws_full)


def player_pull_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return boxscore.player_pull_totals(GamePipeline.from_root(spark, root).pulls)


def player_block_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return boxscore.player_block_totals(GamePipeline.from_root(spark, root).blocks)


def player_points_played_job(spark: SparkSession, root: str) -> DataFrame:
    return boxscore.player_points_played(GamePipeline.from_root(spark, root).stints)


def player_opportunities_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return boxscore.player_opportunities(p.throws_full, p.stints)


def resolve_player_team_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    teams = boxscore.resolve_player_team(p.throws_full, p.pulls, p.stints, p.blocks, p.summaries)
    return teams.where("credited").select("game_id", "player_id", "team")


def player_box_score_job(spark: SparkSession, root: str) -> DataFrame:
    return GamePipeline.from_root(spark, root).box.select(
        "game_id", "team", "player_id", *boxscore.BOX_COLUMNS)


# Warehouse marts.

def player_point_spine_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.player_point_spine(GamePipeline.from_root(spark, root).stints).select(
        "game_id", "team_id", "player_id", "seconds_played", "o_points_played",
        "d_points_played", "o_points_scored", "d_points_scored")


def mart_player_game_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """The player mart, appended to a stored mart for games it lacks."""
    from huckline.operators.incremental import append_absent_games
    p = GamePipeline.from_root(spark, root)
    target = f"{fresh_workspace(spark, 'warehouse')}/mart_player_game_stats"
    append_absent_games(p.player_mart.select(marts.MART_PLAYER_COLUMNS), target)
    return spark.read.parquet(target).select(marts.MART_PLAYER_COLUMNS)


def mart_player_game_throws_job(spark: SparkSession, root: str) -> DataFrame:
    return GamePipeline.from_root(spark, root).throw_mart


def opponent_context_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.opponent_context(GamePipeline.from_root(spark, root).team_rows)


def mart_team_game_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return GamePipeline.from_root(spark, root).team_mart.select(TEAM_MART_COLUMNS)

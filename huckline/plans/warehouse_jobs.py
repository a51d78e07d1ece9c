"""Jobs for dimensions, derived metrics, document reshaping, keyed loads and
data-quality checks.

Keyed loads (upserts, replacements, merges) read the stored table when it
exists, compute the new table as a DataFrame, stage it in a fresh folder and
copy it over the old one. A run that fails while copying leaves the whole new
table in the staged folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.operators import incremental, models, quality
from huckline.operators.marts import MART_PLAYER_COLUMNS
from huckline.plans.pipeline import GamePipeline
from huckline.session import fresh_workspace
from huckline.sources.lake import path_exists
from huckline.sources.tables import current_summaries, latest_stat_lines, read_table


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Stages ``df`` next to ``path`` and swaps it in; returns the stored table."""
    stage = f"{path.rstrip('/')}__next-{uuid.uuid4().hex[:12]}"
    df.write.parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Dimensions and derived metrics.

def dim_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_calendar(read_table(spark, root, "season_games"))


def dim_players_job(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_players(read_table(spark, root, "season_players"))


def dim_teams_job(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_teams(read_table(spark, root, "season_teams"))


def dim_games_job(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_games(current_summaries(read_table(spark, root, "game_summaries")))


def dim_season_players_job(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_season_players(read_table(spark, root, "game_summaries"))


def dim_season_teams_job(spark: SparkSession, root: str, include_away: bool = False) -> DataFrame:
    return models.dim_season_teams(read_table(spark, root, "game_summaries"), include_away)


def player_derived_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return models.player_derived_metrics(
        latest_stat_lines(read_table(spark, root, "league_stat_lines")))


def team_derived_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return models.team_derived_rates(current_summaries(read_table(spark, root, "game_summaries")))


def holiday_calendar_job(spark: SparkSession, root: str, start: str = "2024-01-01",
                         end: str = "2026-12-31", countries: list[str] | None = None) -> DataFrame:
    return models.holiday_calendar(read_table(spark, root, "public_holidays"), start, end,
                                   countries)


# Reshaping nested documents.

SUMMARY_PARTS = ["game_id", "fetched_at", "game", "tsgHome", "tsgAway", "rostersHome",
                 "rostersAway"]


def flatten_game_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return models.flatten_and_standardize(read_table(spark, root, "game_summaries"),
                                          columns=SUMMARY_PARTS)


def conform_to_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return models.conform_schedule(read_table(spark, root, "season_games"))


def shred_game_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return models.shred_game_documents(read_table(spark, root, "game_summaries"))


def find_documents_job(spark: SparkSession, root: str, path: str = "game.status_id",
                       value=None, lower=3, upper=4,
                       fields: tuple[str, ...] = ("game_id", "fetched_at", "game.status_id"),
                       ) -> DataFrame:
    """Landed summaries matching a nested-path predicate; by default the final ones."""
    return models.find_documents(read_table(spark, root, "game_summaries"), path, value,
                                 lower, upper, fields)


# Keyed loads.

SCHEDULE_KEYED_COLUMNS = ["gameID", "status", "homeScore", "awayScore", "updateTimestamp"]


def upsert_by_key_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upserts the landed schedule into the keyed schedule table at ``target``
    (a fresh table when not given); returns the table after the run."""
    target = target or f"{fresh_workspace(spark, 'warehouse')}/schedule"
    updates = read_table(spark, root, "season_games").select(*SCHEDULE_KEYED_COLUMNS)
    if path_exists(spark, target):
        current = spark.read.parquet(target)
    else:
        current = spark.createDataFrame([], updates.schema)
    merged = incremental.upsert_by_key(updates, current, ["gameID"],
                                       [F.col("updateTimestamp").desc_nulls_last(),
                                        F.col("status").asc_nulls_last()])
    return replace_table(spark, merged, target)


TEAM_KEYED_COLUMNS = ["teamID", "year", "wins", "losses", "ties"]


def replace_by_key_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                       target: str | None = None) -> DataFrame:
    """Replaces the stored team-season rows of the current season.

    The first run (no stored table) loads every season; a run then replaces
    the rows whose (teamID, year) occurs in the source rows of ``year(as_of)``.
    Without ``as_of`` the current season is the latest one landed.
    """
    target = target or f"{fresh_workspace(spark, 'warehouse')}/teams"
    teams = read_table(spark, root, "season_teams").select(*TEAM_KEYED_COLUMNS)
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
    else:
        stored = replace_table(spark, teams, target)
    if as_of is None:
        source = teams.join(teams.agg(F.max("year").alias("year")), "year") \
            .select(*TEAM_KEYED_COLUMNS)
    else:
        source = teams.where(F.col("year") == dt.date.fromisoformat(str(as_of)).year)
    return replace_table(spark, incremental.replace_by_key(source, stored, ["teamID", "year"]),
                          target)


MERGED_FIELDS = ["game", "tsgHome", "tsgAway", "rostersHome", "rostersAway"]


def merge_game_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed summary merged into one document per game, newer landings
    replacing the top-level fields they supply."""
    s = read_table(spark, root, "game_summaries")
    order = F.struct("fetched_at", F.col("game.status_id").alias("_s"),
                     F.col("game.update_timestamp").alias("_u"))
    merged = incremental.merge_documents(s.withColumn("_order", order), "game_id", "_order",
                                         MERGED_FIELDS)
    return merged.select("game_id", F.col("_order.fetched_at").alias("fetched_at"),
                         F.col("game.status_id").alias("status_id"),
                         F.col("game.score_home").alias("score_home"),
                         F.col("game.score_away").alias("score_away"))


LEGACY_COLUMNS = ["ext_player_id", "game_id", "team_id", "goals", "assists", "blocks",
                  "throwaways", "fetched_at"]


def load_legacy_player_stats_job(spark: SparkSession, root: str,
                                 target: str | None = None) -> DataFrame:
    """League player lines flattened, conformed and upserted by (player, game).

    Rows without a key go to a ``rejected`` table beside the target.
    """
    target = target or f"{fresh_workspace(spark, 'warehouse')}/legacy_player_stats"
    flat = models.flatten_and_standardize(read_table(spark, root, "league_stat_lines"))
    flat = flat.withColumnRenamed("player_playerid", "ext_player_id")
    key_ok = F.col("ext_player_id").isNotNull() & F.col("game_id").isNotNull()
    flat.where(~key_ok).write.mode("append").parquet(f"{target}__rejected")
    rows = flat.where(key_ok).select(*LEGACY_COLUMNS)
    if path_exists(spark, target):
        current = spark.read.parquet(target)
    else:
        current = spark.createDataFrame([], rows.schema)
    merged = incremental.upsert_by_key(rows, current, ["ext_player_id", "game_id"],
                                       [F.col("fetched_at").desc()])
    return replace_table(spark, merged, target)


# Data quality.

def validate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_documents(read_table(spark, root, "game_summaries"))


def _mart_grains(p: GamePipeline) -> dict:
    return {
        "mart_player_game_stats": (p.player_mart.select(MART_PLAYER_COLUMNS),
                                   ["game_id", "team_id", "player_id"]),
        "mart_player_game_throws": (p.throw_mart, ["game_id", "thrower_id", "receiver_id"]),
        "mart_team_game_stats": (p.team_mart, ["game_id", "team_id"]),
    }


def check_grain_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_grain(_mart_grains(GamePipeline.from_root(spark, root)))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_mart_grains(GamePipeline.from_root(spark, root)))


def reconcile_fields_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return quality.reconcile_fields(p.box,
                                    latest_stat_lines(read_table(spark, root, "league_stat_lines")))


def reconcile_box_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds every game's box score and compares it with the league's lines."""
    return reconcile_fields_job(spark, root)


def reconcile_team_totals_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return quality.reconcile_team_totals(p.box, p.team_rows)


def check_box_invariants_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return quality.check_box_invariants(p.box, p.stints)


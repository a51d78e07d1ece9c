"""The warehouse run: staging tables, views over them, dimensions and marts.

Facts come from the lake. A run stages only games that the staging tables lack
and builds mart rows only for games that the marts lack, so a run without new
games writes no facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.functions.columns import game_season
from huckline.operators import incremental, marts, models, views
from huckline.plans import warehouse_jobs
from huckline.plans.lake_jobs import FACT_TABLES, process_absent_games
from huckline.plans.pipeline import GamePipeline
from huckline.session import fresh_workspace
from huckline.sources.lake import path_exists, read_partitioned
from huckline.sources.tables import read_table

VIEWS = {"games": views.fct_games, "throws": views.fct_throws, "pulls": views.fct_pulls,
         "point_lineups": views.fct_point_lineups, "blocks": views.fct_blocks}
DIMENSIONS = {
    "dim_calendar": warehouse_jobs.dim_calendar_job, "dim_players": warehouse_jobs.dim_players_job,
    "dim_teams": warehouse_jobs.dim_teams_job, "dim_games": warehouse_jobs.dim_games_job,
    "dim_season_players": warehouse_jobs.dim_season_players_job,
    "dim_season_teams": warehouse_jobs.dim_season_teams_job,
}


def _current(rows: DataFrame, season: Column, as_of: dt.date | str | None) -> DataFrame:
    """Rows of the season of ``as_of``, by default the latest season in them."""
    if as_of is None:
        return rows.where(season == rows.agg(F.max(season)).scalar())
    return rows.where(season == dt.date.fromisoformat(str(as_of)).year)


def replace_current(rows: DataFrame, target: str, season: Column, keys: list[str],
                    as_of: dt.date | str | None) -> None:
    """Stores all rows on the first run; later runs replace the current season's keys."""
    spark = rows.sparkSession
    if path_exists(spark, target):
        rows = incremental.replace_by_key(_current(rows, season, as_of), spark.read.parquet(target),
                                          keys)
    warehouse_jobs.replace_table(spark, rows, target)


def stage(rows: DataFrame, entity: str, target: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stores a fact table's rows at ``target`` and returns its view over all stored rows.

    Team totals of the current season are replaced, since the league corrects
    them; of the other tables only games wholly absent from them are added.
    """
    if entity == "games":
        replace_current(rows, target, game_season("game_id"), ["game_id"], as_of)
    else:
        incremental.append_new_games(rows, target, as_of)
    return VIEWS[entity](rows.sparkSession.read.parquet(target))


def _fact_view(spark: SparkSession, root: str, entity: str, target: str | None,
               as_of: dt.date | str | None) -> DataFrame:
    target = target or f"{fresh_workspace(spark, 'warehouse')}/stg_{entity}"
    p = GamePipeline.from_root(spark, root)
    try:
        return stage(FACT_TABLES[entity](p), entity, target, as_of)
    finally:
        p.release()


def fct_games_job(spark: SparkSession, root: str, target: str | None = None,
                  as_of: dt.date | str | None = None) -> DataFrame:
    return _fact_view(spark, root, "games", target, as_of)


def fct_throws_job(spark: SparkSession, root: str, target: str | None = None,
                   as_of: dt.date | str | None = None) -> DataFrame:
    return _fact_view(spark, root, "throws", target, as_of)


def fct_pulls_job(spark: SparkSession, root: str, target: str | None = None,
                  as_of: dt.date | str | None = None) -> DataFrame:
    return _fact_view(spark, root, "pulls", target, as_of)


def fct_point_lineups_job(spark: SparkSession, root: str, target: str | None = None,
                          as_of: dt.date | str | None = None) -> DataFrame:
    return _fact_view(spark, root, "point_lineups", target, as_of)


def fct_blocks_job(spark: SparkSession, root: str, target: str | None = None,
                   as_of: dt.date | str | None = None) -> DataFrame:
    return _fact_view(spark, root, "blocks", target, as_of)


def _append_marts(spark: SparkSession, warehouse: str) -> None:
    """Builds the three marts' rows of staged games that they lack.

    The team mart is written last and tells which games are done; a run that
    failed before it finds its rows in the other two and does not add them twice.
    """
    staged = {e: spark.read.parquet(f"{warehouse}/stg_{e}")
              for e in ("games", "throws", "pulls", "point_lineups")}
    done = f"{warehouse}/mart_team_game_stats"
    if path_exists(spark, done):
        todo = incremental.materialized(
            staged["games"].select("game_id").distinct()
            .join(spark.read.parquet(done).select("game_id").distinct(), "game_id", "left_anti"))
        staged = {e: rows.join(todo, "game_id", "left_semi") for e, rows in staged.items()}
    players = marts.mart_player_game_stats_full(staged["point_lineups"], staged["throws"],
                                                staged["pulls"])
    teams = marts.mart_team_game_stats(staged["games"], players, staged["point_lineups"],
                                       staged["throws"])
    incremental.append_absent_games(players.select(marts.MART_PLAYER_COLUMNS),
                                    f"{warehouse}/mart_player_game_stats")
    incremental.append_absent_games(marts.mart_player_game_throws(staged["throws"]),
                                    f"{warehouse}/mart_player_game_throws")
    incremental.append_absent_games(teams, done)


def refresh_warehouse_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                          warehouse: str | None = None, lake: str | None = None) -> DataFrame:
    """Runs the warehouse once; returns the rows of every table and view after it.

    New games are processed into the lake, staged, and added to the marts. After
    the first run only games of the current season (that of ``as_of``, by default
    the latest one) are staged. Dimensions are rebuilt from the season tables.
    """
    warehouse = warehouse or fresh_workspace(spark, "warehouse")
    lake = lake or fresh_workspace(spark, "lake")
    process_absent_games(spark, root, lake)
    tables = {}
    for entity in FACT_TABLES:
        rows = read_partitioned(spark, lake, entity).drop("season", "month")
        tables[f"fct_{entity}"] = stage(rows, entity, f"{warehouse}/stg_{entity}", as_of)
    replace_current(models.dim_players(read_table(spark, root, "season_players")),
                    f"{warehouse}/stg_players", F.col("year"), ["player_id", "year"], as_of)
    warehouse_jobs.replace_by_key_job(spark, root, as_of, f"{warehouse}/stg_teams")
    for name, build in DIMENSIONS.items():
        warehouse_jobs.replace_table(spark, build(spark, root), f"{warehouse}/{name}")
    _append_marts(spark, warehouse)
    stored = [*[f"stg_{e}" for e in FACT_TABLES], "stg_players", "stg_teams", *DIMENSIONS,
              "mart_player_game_stats", "mart_player_game_throws", "mart_team_game_stats"]
    tables |= {name: spark.read.parquet(f"{warehouse}/{name}") for name in stored}
    counts = None
    for name, rows in tables.items():
        n = rows.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = n if counts is None else counts.unionByName(n)
    return counts

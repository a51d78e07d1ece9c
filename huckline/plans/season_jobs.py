"""Jobs for season lines, rolling statistics and the serving analytics.

Each job takes a session and the folder of landed tables (plus the job's own
parameters) and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huckline.operators import boxscore, networks, predictions, seasons, serving, trends
from huckline.plans.pipeline import GamePipeline
from huckline.sources.tables import read_table

PLAYER_SEASON_COLUMNS = ["season", "player_id", "team", "gp", "goals", "assists", "completions",
                         "turnovers", "blocks", "completion_pct", "huck_pct"]
TEAM_SEASON_COLUMNS = ["season", "team_id", "gp", "wins", "losses", "ties", "record", "win_pct",
                       "score_for", "score_against", "oe", "de", "turnovers", "blocks"]


def player_season_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return GamePipeline.from_root(spark, root).season_stats.select(PLAYER_SEASON_COLUMNS)


def team_season_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return GamePipeline.from_root(spark, root).team_stats.select(TEAM_SEASON_COLUMNS)


def rolling_averages_job(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return seasons.rolling_averages(GamePipeline.from_root(spark, root).box, n)


def snapshot_last30_job(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return seasons.snapshot_last_n(GamePipeline.from_root(spark, root).box, n)


def percentile_badges_job(spark: SparkSession, root: str) -> DataFrame:
    return serving.percentile_badges(GamePipeline.from_root(spark, root).season_stats)


def player_leaderboard_job(spark: SparkSession, root: str, season: int | None = None,
                           min_games: int = 0, search: str = "",
                           sort: str = "goals") -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.player_leaderboard(p.season_stats, read_table(spark, root, "season_teams"),
                                      season, min_games, search, sort)


def team_leaderboard_job(spark: SparkSession, root: str, season: int | None = None,
                         division: str | None = None, sort: str = "win_pct") -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.team_leaderboard(p.team_stats, read_table(spark, root, "season_teams"),
                                    season, division, sort)


def roster_percentiles_job(spark: SparkSession, root: str, team: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.roster_percentiles(serving.percentile_badges(p.season_stats), p.season_stats,
                                      team)


def featured_entity_job(spark: SparkSession, root: str, metric: str = "goals") -> DataFrame:
    return serving.featured_entity(GamePipeline.from_root(spark, root).season_stats, metric)


def find_entity_job(spark: SparkSession, root: str, labels: DataFrame) -> DataFrame:
    return serving.find_entity(read_table(spark, root, "season_players"), labels)


def playoff_seeds_job(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    return serving.playoff_seeds(read_table(spark, root, "team_ratings"),
                                 read_table(spark, root, "season_teams"), season)


def top_performers_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return serving.top_performers(GamePipeline.from_root(spark, root).season_stats, k)


def compare_entities_job(spark: SparkSession, root: str, pairs: DataFrame) -> DataFrame:
    return serving.compare_entities(GamePipeline.from_root(spark, root).season_stats, pairs)


def predict_matchups_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.predict_matchups(read_table(spark, root, "season_games"),
                                    read_table(spark, root, "team_ratings"), p.team_stats)


def schedule_view_job(spark: SparkSession, root: str, week: str | None = None,
                      team: str | None = None) -> DataFrame:
    return serving.schedule_view(read_table(spark, root, "season_games"),
                                 read_table(spark, root, "season_teams"), week, team)


def game_box_score_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.game_box_score(p.player_mart, p.summaries)


def throw_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return serving.throw_breakdown(GamePipeline.from_root(spark, root).throws_full)


def throws_near_job(spark: SparkSession, root: str, probes: DataFrame,
                    radius: float = 5.0) -> DataFrame:
    return serving.throws_near(GamePipeline.from_root(spark, root).throws_full, probes, radius)


def direction_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return serving.direction_histogram(GamePipeline.from_root(spark, root).throws_full)


def player_connections_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return serving.player_connections(GamePipeline.from_root(spark, root).throw_mart, k)


def team_connections_job(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.team_connections(p.throw_mart, p.player_mart, k)


def game_head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return serving.game_head_to_head(p.team_mart, p.summaries)


# Statistics of the profile and team pages.

def team_line_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return trends.team_line_efficiency(p.docs, p.point_logs.game_points, p.summaries)


def player_plus_minus_trend_job(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return trends.player_plus_minus_trend(GamePipeline.from_root(spark, root).box, n)


def player_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.player_workload(boxscore.player_points_played(GamePipeline.from_root(spark, root).stints))


def throw_chart_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.throw_chart_cells(GamePipeline.from_root(spark, root).throws_full)


def teammate_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    p = GamePipeline.from_root(spark, root)
    return trends.teammate_pairs(p.stints, p.timeline.game_points)


def team_head_to_head_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return trends.team_head_to_head(read_table(spark, root, "season_games"), n)


# Networks and predictions.

def pass_network_centrality_job(spark: SparkSession, root: str) -> DataFrame:
    return networks.pass_network_centrality(GamePipeline.from_root(spark, root).throws_once)


def team_strength_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return networks.team_strength_ratings(read_table(spark, root, "season_games"))


def predict_possession_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return predictions.predict_possession_outcomes(GamePipeline.from_root(spark, root).throws_full)

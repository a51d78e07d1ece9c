"""Reading the landed tables and choosing each game's current landing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.functions.columns import latest_per_key
from huckline.session import apply_pipeline_conf

TABLES = (
    "game_events", "game_summaries", "league_stat_lines", "season_games",
    "season_teams", "season_players", "team_ratings", "api_responses",
    "player_pages", "public_holidays",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, stored as ``<root>/<name>.parquet``."""
    apply_pipeline_conf(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _resolves(df: DataFrame, column: str) -> bool:
    try:
        df.select(column).schema
        return True
    except AnalysisException:
        return False


def current_documents(game_events: DataFrame, games: DataFrame | None = None, first: bool = False) -> DataFrame:
    """The current event document of every game, partitioned by ``game_id``.

    Per ``game_id`` the landing with the latest ``fetched_at``; a tie goes to
    the landing with more events in both logs, then in either (such landings
    are identical). Only the latest landing is current, so identical copies of
    a document count once. With ``first`` the earliest landing is chosen instead.
    ``games`` limits the result to its game ids.

    When the landings are read from files, the winner is chosen on a narrow
    projection (id, fetch time, log lengths read from one leaf, and the file
    position as a landing id), and only the winning documents are then read
    whole: a game landed thousands of times never has its documents sorted,
    buffered or shuffled.
    """
    n_home = F.size("homeEvents.type")
    n_away = F.size("awayEvents.type")
    by_time = F.col("fetched_at").asc() if first else F.col("fetched_at").desc()

    def chosen(landings: DataFrame) -> DataFrame:
        return landings if games is None else landings.join(games, "game_id", "left_semi")

    if not _resolves(game_events, "_metadata.row_index"):
        return latest_per_key(
            chosen(game_events), ["game_id"],
            [by_time, (n_home + n_away).desc(), n_home.desc()]
        ).repartition("game_id")
    landing = [F.col("_metadata.file_path").alias("_file"),
               F.col("_metadata.row_index").alias("_row")]
    keys = game_events.select("game_id", "fetched_at", n_home.alias("_nh"),
                              n_away.alias("_na"), *landing)
    winners = latest_per_key(
        chosen(keys), ["game_id"],
        [by_time, (F.col("_nh") + F.col("_na")).desc(), F.col("_nh").desc(),
         F.col("_file"), F.col("_row")]).select("_file", "_row")
    # By file and row alone, so that a game landed thousands of times is spread evenly.
    # The narrow side is hashed, so that no document is sorted.
    docs = game_events.select("*", *landing).join(winners.hint("shuffle_hash"), ["_file", "_row"], "left_semi")
    return docs.drop("_file", "_row").repartition("game_id")


def current_summaries(game_summaries: DataFrame) -> DataFrame:
    """The current summary of every game: the latest ``fetched_at`` landing."""
    return latest_per_key(
        game_summaries, ["game_id"],
        [F.col("fetched_at").desc(), F.col("game.status_id").desc_nulls_last(),
         F.col("game.update_timestamp").desc_nulls_last()])


def latest_stat_lines(league_stat_lines: DataFrame) -> DataFrame:
    """The league's latest published line per game and player id."""
    return latest_per_key(
        league_stat_lines.where(F.col("player.playerID").isNotNull()),
        ["game_id", "player.playerID"], [F.col("fetched_at").desc()])

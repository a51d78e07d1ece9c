"""How things changed over time: revisions of a game, fetching sessions, and the
ratings that were known when a game began."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.operators.networks import final_games

REVISED = ["status_id", "home_score", "away_score"]


def newest(*fields: Column) -> Column:
    """Aggregate: the greatest of the given fields, compared in order, nulls lowest."""
    return F.max(F.struct(*fields))


def game_states() -> list[Column]:
    return [F.col("game.status_id").alias("status_id"), F.col("game.score_home").alias("home_score"), F.col("game.score_away").alias("away_score")]


def schedule_history(game_summaries: DataFrame) -> DataFrame:
    """Versions of each game's status and score, with the time during which each held.

    Landings that change none of the three continue a version. Of several at one time
    the one with the highest values counts. ``valid_to`` is excluded, and null for the
    version that still holds.
    """
    landings = game_summaries.groupBy("game_id", "fetched_at").agg(newest(*game_states()).alias("state"))
    order = Window.partitionBy("game_id").orderBy("fetched_at")
    before = F.lag("state").over(order)
    changed = landings.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state")))
    return changed.select("game_id", F.row_number().over(order).alias("version"), *[F.col(f"state.{x}").alias(x) for x in REVISED],
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def polling_sessions(game_events: DataFrame, pause: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Runs of landings of each game in which none comes ``pause`` or more after the one before.

    Landings at one time are counted first, so copies of a game polled without end
    are not sorted.
    """
    times = game_events.groupBy("game_id", "fetched_at").agg(F.count("*").alias("n"))
    # A session window also takes in what comes right at its end, so it ends a microsecond earlier.
    gap = f"{pause // dt.timedelta(microseconds=1) - 1} microseconds"
    sessions = times.groupBy("game_id", F.session_window("fetched_at", gap)).agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"), F.sum("n").alias("landings"))
    previous = F.lag("last_at").over(Window.partitionBy("game_id").orderBy("first_at"))
    return sessions.select("game_id", "first_at", "last_at", "landings", previous.alias("previous_at"))


def ratings_at_game_time(season_games: DataFrame, team_ratings: DataFrame) -> DataFrame:
    """Every final game with both teams' rating as last published before it began.

    Ratings and games of a team's season are put in one order of time, and each game
    takes the last rating before it. One published at the very start comes too late.
    """
    games = final_games(season_games, "startTimestamp")
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"{name}TeamID").alias("team"))
    asked = games.select("gameID", "season", F.col("startTimestamp").alias("at"), F.inline(F.array(side("home"), side("away"))))
    ratings = team_ratings.groupBy(F.col("teamID").alias("team"), F.col("year").alias("season"), F.col("published_at").alias("at")).agg(F.max("ss").alias("ss"))
    # The struct tells a published null from a row that is no rating.
    known = asked.unionByName(ratings.select("team", "season", "at", F.struct("ss").alias("rating")), allowMissingColumns=True)
    before = Window.partitionBy("team", "season").orderBy("at", F.col("rating").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = known.withColumn("known", F.last("rating", ignorenulls=True).over(before)).where(F.col("gameID").isNotNull())
    ss = lambda name: F.max(F.when(F.col("side") == name, F.col("known.ss")))
    both = rated.groupBy("gameID").agg(ss("home").alias("home_ss"), ss("away").alias("away_ss"))
    chance = 100 / (1 + F.exp(-(F.col("home_ss") - F.col("away_ss") + 0.4) / 3))
    return games.join(both, "gameID").select(F.col("gameID").alias("game_id"), "home_ss", "away_ss", F.round(chance).cast("int").alias("home_pct"),
                                             (F.col("homeScore") > F.col("awayScore")).alias("home_won"))

"""Chances learned from the games of earlier seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huckline.functions.columns import game_season


def predict_possession_outcomes(throws: DataFrame, band_yards: float = 5.0, prior: float = 50.0) -> DataFrame:
    """The chance that a possession of the latest season ends in a goal.

    What decides is how far upfield the first thrower stands: the share of
    scored possessions of earlier seasons in the same band of the field, drawn
    towards the share of all of them by ``prior`` possessions. Possessions
    without a position form a band of their own. Without an earlier season
    there are no rows.
    """
    possessions = throws.groupBy("game_id", "possession_id").agg(
        F.max("is_assist").alias("scored"),
        F.floor(F.min_by("start_y", "sequence_id") / band_yards).alias("band"))
    possessions = possessions.withColumn("season", game_season("game_id"))
    latest = possessions.agg(F.max("season")).scalar()
    earlier = possessions.where(F.col("season") < latest)
    share = earlier.agg(F.avg(F.col("scored").cast("int"))).scalar()
    bands = earlier.groupBy(F.col("band").alias("learned_band")).agg(
        F.count_if("scored").alias("goals"), F.count("*").alias("seen"))
    goals, seen = (F.coalesce(c, F.lit(0)) for c in ("goals", "seen"))
    return (possessions.where(F.col("season") == latest)
            .join(bands, F.col("band").eqNullSafe(F.col("learned_band")), "left")
            .select("game_id", "possession_id", "scored",
                    ((goals + share * prior) / (seen + prior)).alias("score_probability"))
            .where(F.col("score_probability").isNotNull()))


def _learned_chance(rows: DataFrame, outcome: str, features: list[Column], name: str) -> DataFrame:
    """Rows of the latest season with the chance of ``outcome``, learned by logistic regression on earlier ones.

    Rows without an outcome are predicted but not learned from. Without an earlier
    season there are no rows.
    """
    names = [f"_x{k}" for k in range(len(features))]
    rows = rows.withColumns({"_season": game_season("game_id"), **dict(zip(names, features))})
    latest = rows.agg(F.max("_season")).first()[0]
    learned = rows.where((F.col("_season") < latest) & F.col(outcome).isNotNull()).withColumn("_label", F.col(outcome).cast("double"))
    asked = rows.where(F.col("_season") == latest)
    if learned.isEmpty():
        return asked.limit(0).withColumn(name, F.lit(0.0)).drop("_season", *names)
    learned = VectorAssembler(inputCols=names, outputCol="_features").transform(learned).select("_label", "_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-4).fit(learned)
    # As an expression the model is part of the query's generated code.
    score = F.lit(float(model.intercept))
    for feature, weight in zip(names, model.coefficients.toArray().tolist()):
        score = score + F.col(feature) * weight
    return asked.withColumn(name, 1 / (1 + F.exp(-score))).drop("_season", *names)


def expected_completions(throws: DataFrame) -> DataFrame:
    """How likely each throw of the latest season was to be completed by an average thrower.

    Only where it began and was aimed at is used: its length, how far it went upfield
    and across, and how close to the lines it ended. Stalls are no throws.
    """
    throws = throws.where(~F.col("is_stall"))
    known = lambda x: F.coalesce(x.cast("double"), F.lit(0.0))
    across, up = F.col("end_x") - F.col("start_x"), F.col("end_y") - F.col("start_y")
    length = F.sqrt(across**2 + up**2)
    above = lambda x, *limits: [known(F.greatest(x - limit, F.lit(0.0)) / 10) for limit in limits]
    features = [F.col("start_y").isNull().cast("double"), length.isNull().cast("double"), *above(length, 0, 5, 10, 20, 30, 40, 55), *above(up, 0, 20), *above(-up, 0),
                *above(F.abs("end_x"), 0, 15, 22), *above(F.col("end_y"), 0, 80, 100, 115), *above(F.col("start_y"), 0, 60, 80)]
    found = _learned_chance(throws, "is_completion", features, "completion_probability")
    return found.select("game_id", "possession_id", "sequence_id", "thrower_id", F.col("is_completion").alias("completed"), "completion_probability")


def win_probability(game_points: DataFrame, summaries: DataFrame) -> DataFrame:
    """The home team's chance of winning as each point of the latest season begins.

    A lead counts for more the less there is left to play, so each quarter has a weight
    of its own for it; the receiving team has an advantage too. ``home_won`` is null
    unless the game's current summary is final and has both scores.
    """
    home, away = F.col("game.score_home"), F.col("game.score_away")
    results = summaries.select("game_id", F.when(F.col("game.status_id") == 3, home > away).alias("home_won"))
    lead = (F.col("home_score") - F.col("away_score")).cast("double")
    quarter = F.least(F.coalesce("quarter", F.lit(0)), F.lit(4))
    features = [*[F.when(quarter == q, lead).otherwise(0.0) for q in range(5)], F.when(F.col("receiver") == "H", 1.0).otherwise(-1.0)]
    found = _learned_chance(game_points.join(results, "game_id", "left"), "home_won", features, "home_win_probability")
    return found.select("game_id", "point_id", "home_won", "home_win_probability")

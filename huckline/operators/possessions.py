"""What possessions are worth: chances by field position, players' contributions,
red-zone conversion and the passing sequences that keep leading to goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.functions.columns import game_season, safe_ratio
from huckline.operators.linear import solve
from huckline.operators.trends import is_player
from huckline.session import work_table

CELL_YARDS = 10
RED_ZONE_Y = 80


def _cells(throws: DataFrame) -> DataFrame:
    """Throws with the field cell they start in and that of the possession's next throw.

    A throw that lacks either coordinate is in the cell whose coordinates are null.
    """
    known = F.col("start_x").isNotNull() & F.col("start_y").isNotNull()
    cell = F.struct(*[F.when(known, F.floor(F.col(f"start_{c}") / CELL_YARDS).cast("int")).alias(f"cell_{c}") for c in "xy"])
    order = Window.partitionBy("game_id", "possession_id").orderBy("sequence_id")
    return throws.withColumn("cell", cell).withColumn("next", F.lead("cell").over(order))


def possession_value(throws: DataFrame) -> DataFrame:
    """The chance that a possession ends in a goal, for each 10-yard cell the disc is thrown from.

    Possessions are a chain of cells that ends in a goal or in nothing; every step
    follows the shares seen in the cell's throws. So a cell's value is the mean over
    its throws of 1 for a goal, else the next cell's value, else 0.
    """
    return _values(_cells(throws)).select("cell.*", "throws", F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias("value"))


def _values(throws: DataFrame) -> DataFrame:
    # Joins on a cell need a key that is never null.
    node = lambda cell: F.to_json(cell)
    steps = throws.groupBy("cell", F.when(~F.col("is_assist"), F.col("next")).alias("next"), "is_assist").agg(F.count("*").alias("n"))
    steps = work_table(steps.withColumn("node", node("cell")), "steps")
    cells = work_table(steps.groupBy("node").agg(F.first("cell").alias("cell"), F.sum("n").alias("throws"), F.sum(F.col("n") * F.col("is_assist").cast("int")).alias("goals")), "cells")
    shares = steps.where(F.col("next").isNotNull()).join(cells.select("node", "throws"), "node").select("node", node("next").alias("other"), (F.col("n") / F.col("throws")).alias("share"))
    return cells.join(solve(shares, cells.select("node", (F.col("goals") / F.col("throws")).alias("given"))), "node")


def player_contribution(throws: DataFrame) -> DataFrame:
    """Goals that each player adds in a season by throwing and by receiving.

    A throw gains the value of what it leads to (1 for a goal, the value of the cell
    of the possession's next throw, else 0) less the value of its own cell. Thrower
    and receiver are credited with it alike; null, empty and ``unknown`` ids get no row.
    """
    throws = _cells(throws)
    values = _values(throws).select(F.col("node"), "value")
    worth = lambda name, key: values.select(F.col("node").alias(key), F.col("value").alias(name))
    keyed = throws.select(game_season("game_id").alias("season"), "thrower_id", "receiver_id", "is_assist", F.to_json("cell").alias("here"), F.to_json("next").alias("there"))
    # Few steps are different, so gains are worked out for sums of equal ones.
    sums = keyed.groupBy("season", "thrower_id", "receiver_id", "is_assist", "here", "there").agg(F.count("*").alias("n"))
    gain = F.when(F.col("is_assist"), 1.0).otherwise(F.coalesce("next_value", F.lit(0.0))) - F.col("value")
    gains = sums.join(worth("value", "here"), "here").join(worth("next_value", "there"), "there", "left").withColumn("gain", F.col("n") * gain)
    role = lambda name, thrown, received: F.struct(F.col(name).alias("player_id"), thrown.alias("thrown"), received.alias("received"))
    both = gains.select("season", F.inline(F.array(role("thrower_id", F.col("gain"), F.lit(0.0)), role("receiver_id", F.lit(0.0), F.col("gain")))))
    found = both.where(is_player(F.col("player_id"))).groupBy("season", "player_id").agg(F.sum("thrown").alias("thrown_value"), F.sum("received").alias("received_value"))
    return found.withColumn("total_value", F.col("thrown_value") + F.col("received_value"))


def team_red_zone(throws: DataFrame) -> DataFrame:
    """Per game and team, possessions with a throw from the red zone and how many of them scored."""
    per = throws.groupBy("game_id", F.col("offense_team_id").alias("team_id"), "possession_id").agg(
        F.coalesce(F.bool_or(F.col("start_y") >= RED_ZONE_Y), F.lit(False)).alias("reached"), F.bool_or("is_assist").alias("scored"))
    counts = per.groupBy("game_id", "team_id").agg(
        F.count_if("reached").alias("red_zone_possessions"), F.count_if(F.col("reached") & F.col("scored")).alias("red_zone_scores"))
    return counts.withColumn("red_zone_conversion_rate", F.round(safe_ratio(F.col("red_zone_scores"), F.col("red_zone_possessions")), 4))


def throw_totals_cube(throws: DataFrame, slugs: DataFrame) -> DataFrame:
    """Throw totals by season, team and throw type, with the subtotals over any of the three.

    ``level`` adds 4, 2 and 1 for what a row sums over, which tells a subtotal from a
    null in the data. Stalls are left out. The cube is taken over one row for each
    thrower, since thrower counts don't add up, so it copies few rows.
    """
    team = slugs.select("game_id", F.col("team_season_id").alias("offense_team_id"), F.col("slug").alias("team")).dropDuplicates(["game_id", "offense_team_id"])
    rows = throws.where(~F.col("is_stall")).join(team, ["game_id", "offense_team_id"], "left")
    thrower = F.when(is_player(F.col("thrower_id")), F.col("thrower_id")).alias("thrower_id")
    sums = rows.groupBy(game_season("game_id").alias("season"), "team", "throw_type", thrower).agg(
        F.count("*").alias("n"), F.count_if("is_completion").alias("complete"), F.sum(F.col("yards_thrown").cast("decimal(20,2)")).alias("yards"))
    cube = sums.cube("season", "team", "throw_type").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("attempts"), F.sum("complete").alias("completions"),
        F.sum("yards").cast("double").alias("yards"), F.count_distinct("thrower_id").alias("throwers"))
    return cube.where("attempts > 0")


def scoring_chains(throws: DataFrame, least_goals: int = 3, shortest: int = 3) -> DataFrame:
    """Sequences of ``shortest`` or more players that led to ``least_goals`` goals of a team in a season.

    Chains grow by one player at a time. Both stretches of a chain that leave out one
    of its ends must be frequent themselves, so only places where two frequent chains
    follow each other are kept, and possessions are never cut into all their stretches.
    """
    spark = throws.sparkSession
    per = Window.partitionBy("game_id", "possession_id")
    passes = throws.select("game_id", "possession_id", "sequence_id", F.col("offense_team_id").alias("team_id"), "thrower_id", "receiver_id", "is_assist",
                           F.bool_or("is_assist").over(per).alias("scored")).where("scored")
    # The goal's receiver comes one place after its thrower.
    place = lambda player, after: F.struct((2 * F.col("sequence_id") + after).alias("order"), player.alias("player"))
    players = F.when(F.col("is_assist"), F.array(place(F.col("thrower_id"), 0), place(F.col("receiver_id"), 1))).otherwise(F.array(place(F.col("thrower_id"), 0)))
    rows = passes.select("game_id", "possession_id", "team_id", F.inline(players))
    at = F.row_number().over(per.orderBy("order"))
    rows = rows.select(game_season("game_id").alias("season"), "team_id", F.struct("game_id", "possession_id").alias("goal"), at.alias("at"), F.array("player").alias("players"))
    places = work_table(rows.where(is_player(F.col("players")[0])), "chains")
    found, length, group = [], 1, ["season", "team_id", "players"]
    while True:
        if length >= shortest:
            frequent = places.groupBy(*group).agg(F.count_distinct("goal").alias("goals")).where(F.col("goals") >= least_goals)
            found.append(work_table(frequent, "frequent"))
            # A missing team is a team of its own.
            same = [places[x].eqNullSafe(found[-1][x]) for x in group]
            places = work_table(places.join(found[-1], same, "left_semi"), "chains")
        if places.isEmpty():
            break
        following = places.select("goal", (F.col("at") - 1).alias("at"), F.slice("players", -1, 1).alias("last"))
        places = work_table(places.join(following, ["goal", "at"]).select("season", "team_id", "goal", "at", F.concat("players", "last").alias("players")), "chains")
        length += 1
    result = spark.createDataFrame([], "season int, team_id long, players array<string>, goals long")
    for frequent in found:
        result = result.unionByName(frequent)
    return result

"""Streams that keep one small row of state for each game while landings arrive.

The state lives in the stream's checkpoint, so a portion of new landings only
touches its own games, whatever has landed before. Every figure kept is a count, a
smallest or a greatest value: the order of arrival, the cut into portions and a
restart in between make no difference.

A changed game's row is written with the number of its portion. A portion that is
repeated after a failure overwrites what it wrote, and of a game's rows the one of
the latest portion counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from huckline.functions.columns import latest_per_key
from huckline.operators.histories import REVISED, game_states, newest


def arrivals(spark: SparkSession, path: str, schema: T.StructType, files_at_once: int | None = None) -> DataFrame:
    """The landings in a folder as a stream, ``files_at_once`` files in a portion or all that are there."""
    reader = spark.readStream.schema(schema)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    return reader.parquet(path)


def keep_states(landings: DataFrame, kept: list[Column], target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts a stream that keeps the aggregates ``kept`` for every game_id in ``target``.

    With ``available_now`` it takes in what has landed and stops; the next run with
    the same ``checkpoint`` goes on from there.
    """

    def store(changed: DataFrame, portion: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/portion={portion}")

    writer = landings.groupBy("game_id").agg(*kept).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_states(spark: SparkSession, target: str) -> DataFrame:
    """Each game's newest state as stored by :func:`keep_states`."""
    return latest_per_key(spark.read.parquet(target), ["game_id"], [F.col("portion").desc()]).drop("portion")


def keep_scoreboard(summaries: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keeps each game's newest landing and how often it has landed."""
    return keep_states(summaries, [newest(F.col("fetched_at"), *game_states()).alias("newest"), F.count("*").alias("landings")], target, checkpoint)


def scoreboard(states: DataFrame) -> DataFrame:
    """Status and score of every game's newest landing, and how often it has landed."""
    return states.select("game_id", "newest.fetched_at", *[f"newest.{x}" for x in REVISED], "landings")


def keep_halves(events: DataFrame, summaries: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keeps when each game's event logs and summary landed first and last."""
    one = lambda landed, name: landed.select("game_id", F.col("fetched_at").alias(name))
    landings = one(events, "events_at").unionByName(one(summaries, "summary_at"), allowMissingColumns=True)
    kept = [f(x).alias(f"{name}_{x}") for x in ("events_at", "summary_at") for name, f in (("first", F.min), ("last", F.max))]
    return keep_states(landings, kept, target, checkpoint)


def half_landed_games(states: DataFrame, within: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Games of which one half didn't land until ``within`` after the other.

    A game is only judged once both kinds have landings, of whatever game, from after
    that moment. Halves that come later still don't take it off the list.
    """
    newest_of = states.agg(F.least(F.max("last_events_at"), F.max("last_summary_at")).alias("seen"), F.count("last_events_at").alias("e"), F.count("last_summary_at").alias("s"))
    first = F.least("first_events_at", "first_summary_at")
    late = F.greatest("first_events_at", "first_summary_at") > first + F.lit(within)
    one_only = F.col("first_events_at").isNull() | F.col("first_summary_at").isNull()
    missing = F.when(F.col("first_events_at") == first, "summary").otherwise("events")
    # One row that says how far both streams have come.
    return states.join(F.broadcast(newest_of.where("e > 0 AND s > 0").select("seen")), F.col("seen") > first + F.lit(within)).where(late | one_only).select(
        "game_id", missing.alias("missing"), first.alias("landed_at"))

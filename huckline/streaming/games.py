"""Restartable stream that picks up newly landed games and writes their facts.

Event documents and summaries land as files in two folders, separately and in any
order. The stream's state keeps where each game's current document and summary lie.
A micro-batch changes the state of its own games and reads just the files that hold
their current landings. A game whose other half has not landed yet is picked up when
that arrives.

The write replaces a game's rows, so re-running a micro-batch after a failure
(which Structured Streaming does from its checkpoint) gives the same lake:
every game's facts are written effectively once.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huckline.plans.lake_jobs import write_facts
from huckline.plans.pipeline import GamePipeline
from huckline.session import apply_pipeline_conf, work_table
from huckline.streaming.states import arrivals


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _ranked(landings: DataFrame, kind: str) -> DataFrame:
    """Each landing's rank among those of its game, and where it lies.

    The latest is the current one; of several at once, the longest log or the most
    advanced summary.
    """
    home, away = F.size("homeEvents.type"), F.size("awayEvents.type")
    rank = {"game_events": [home + away, home], "game_summaries": [F.col("game.status_id"), F.col("game.update_timestamp")]}[kind]
    return landings.select("game_id", F.struct("fetched_at", *[x.alias(f"by_{k}") for k, x in enumerate(rank)], *_place()).alias(kind))


def _read(spark: SparkSession, places: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """The landings that ``places`` names, from their files alone."""
    wanted = places.select(F.col(f"{kind}.file").alias("file"), F.col(f"{kind}.row").alias("row"))
    files = [unquote(x.file) for x in wanted.select("file").distinct().collect()]
    return spark.read.schema(schema).parquet(*files).select("*", *_place()).join(wanted, ["file", "row"], "left_semi").drop("file", "row")


def stream_new_games(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                     events_schema: T.StructType, summaries_schema: T.StructType,
                     available_now: bool = True, files_at_once: int | None = None):
    """Starts the stream from ``landing`` into ``lake``; returns the query.

    With ``available_now`` the query processes what has landed and stops, the
    recurring "pick up newly played games" run; otherwise it keeps running.
    """
    apply_pipeline_conf(spark)
    schemas = {"game_events": events_schema, "game_summaries": summaries_schema}
    events, summaries = (_ranked(arrivals(spark, f"{landing}/{kind}", schema, files_at_once), kind) for kind, schema in schemas.items())
    current: list[Column] = [F.max(kind).alias(kind) for kind in schemas]

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        places = work_table(changed.where(F.col("game_events").isNotNull() & F.col("game_summaries").isNotNull()), "places")
        if places.isEmpty():
            return
        pipeline = GamePipeline(*[_read(spark, places, kind, schema) for kind, schema in schemas.items()])
        # Only current documents were read, so none needs to be chosen by sorting them.
        pipeline.docs = pipeline.game_events.repartition("game_id")
        try:
            write_facts(pipeline, lake)
        finally:
            pipeline.release()

    writer = (events.unionByName(summaries, allowMissingColumns=True).groupBy("game_id").agg(*current)
              .writeStream.outputMode("update").foreachBatch(process_batch).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()

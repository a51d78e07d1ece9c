"""Lands the responses that the league's service gives for single games.

Each game has three: its player lines, both event logs and its summary. A response
is JSON text and may be missing or broken; the good ones are parsed for all games at
once and land in one table for each kind, by season and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huckline.functions.columns import game_date
from huckline.session import apply_pipeline_conf, fresh_workspace, work_table
from huckline.sources.lake import MICROSECOND_TIMESTAMPS, read_partitioned, write_partitioned

#: Where a response holds its records: a list or one object under "data", or all of it.
PLAYER_LINES, EVENT_LOGS, SUMMARY = "player_game_stats", "game_events", "game_stats"
ENTITIES = (PLAYER_LINES, EVENT_LOGS, SUMMARY)
BAD = "bad_responses"


def _records(entity: str, schema: T.StructType) -> Column:
    """The response's records as a list; null if it isn't what the entity's responses look like."""
    record: T.DataType = T.ArrayType(schema) if entity == PLAYER_LINES else schema
    whole = schema if entity == SUMMARY else T.StructType([T.StructField("data", record)])
    parsed = F.from_json("body", whole, MICROSECOND_TIMESTAMPS)
    if entity == SUMMARY:
        # Text that is no object, and an error message in place of the summary, have no field of it.
        some = F.exists(F.json_object_keys("body"), lambda key: key.isin(schema.fieldNames()))
        return F.when(some, F.array(parsed))
    return parsed["data"] if entity == PLAYER_LINES else F.when(parsed["data"].isNotNull(), F.array(parsed["data"]))


def _size(entity: str) -> Column:
    """Aggregate: how many records a game's stored rows are."""
    if entity == EVENT_LOGS:
        return F.sum(F.coalesce(F.size("homeEvents"), F.lit(0)) + F.coalesce(F.size("awayEvents"), F.lit(0)))
    return F.count("*")


def ingest_game_payloads(spark: SparkSession, responses: DataFrame, schemas: dict[str, T.StructType], target: str | None = None,
                         start: dt.date | str | None = None, end: dt.date | str | None = None, override: bool = False) -> DataFrame:
    """Lands responses (game_id, entity, body) under ``target`` and counts each game's stored records.

    ``schemas`` has the fields of each entity's records, without game_id. ``start`` and
    ``end`` limit the games by the date in their id, both included. A game that an
    entity's table already holds is skipped, unless ``override`` replaces it. A response
    without content is none; one that can't be read is listed in the table
    ``bad_responses`` with its text, and the others go on.

    Returns game_id, entity and n_records: player lines, events of both logs, or 1 for a summary.
    """
    apply_pipeline_conf(spark)
    target = target or fresh_workspace(spark, "payloads")
    for day, inside in ((start, game_date("game_id") >= F.lit(start)), (end, game_date("game_id") <= F.lit(end))):
        if day is not None:
            responses = responses.where(inside)
    counts = []
    for entity in ENTITIES:
        asked = responses.where((F.col("entity") == entity) & (F.trim("body") != ""))
        stored = read_partitioned(spark, target, entity)
        if stored is not None and not override:
            asked = asked.join(stored.select("game_id").distinct(), "game_id", "left_anti")
        # Read once: the next steps write to the table that decides what is new.
        parsed = work_table(asked.select("game_id", "body", _records(entity, schemas[entity]).alias("records")), entity)
        good = parsed.where(F.col("records").isNotNull())
        write_partitioned(good.select("game_id", F.inline("records")), target, entity, games=good)
        bad = parsed.where(F.col("records").isNull()).select("game_id", F.lit(entity).alias("entity"), "body")
        bad.write.mode("append").parquet(f"{target}/{BAD}")
        counts.append(read_partitioned(spark, target, entity).groupBy("game_id").agg(_size(entity).alias("n")).withColumn("entity", F.lit(entity)))
    landed = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return responses.select("game_id", "entity").distinct().join(landed, ["game_id", "entity"], "left").select(
        "game_id", "entity", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"))

"""Incremental selection and loading.

``as_of`` is always a parameter (never the wall clock), so a run can be
repeated and gives the same result. All key comparisons are semi or anti
joins; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.functions.columns import game_date, game_season, latest_per_key
from huckline.session import checkpoint_root
from huckline.sources.lake import path_exists


def _date(d: dt.date | str) -> Column:
    return F.to_date(F.lit(str(d)))


def select_date_window(games: DataFrame, start: dt.date | str | None = None,
                       end: dt.date | str | None = None, as_of: dt.date | str | None = None,
                       id_col: str = "gameID") -> DataFrame:
    """Distinct games whose id date lies in ``[start, end]``.

    With ``as_of`` instead, the window is 14 days before it to the day before.
    The start timestamp is not used; invalid id dates are excluded.
    """
    if as_of is not None:
        a = dt.date.fromisoformat(str(as_of))
        start, end = a - dt.timedelta(days=14), a - dt.timedelta(days=1)
    if start is None or end is None:
        raise ValueError("give start and end, or as_of")
    d = game_date(id_col)
    return (games.select(F.col(id_col).alias("game_id"), d.alias("game_date"))
            .where(F.col("game_date").between(_date(start), _date(end)))
            .distinct())


def select_since_high_water(games: DataFrame, archive_dates: DataFrame,
                            as_of: dt.date | str) -> DataFrame:
    """Final games that started after the last archived date and before ``as_of``.

    The high-water mark is the latest archived game date; an empty archive
    means 1 January of ``as_of``'s year. Both bounds are exclusive and compare
    start dates at midnight UTC.
    """
    a = dt.date.fromisoformat(str(as_of))
    high = F.coalesce(archive_dates.agg(F.max("game_date")).scalar(),
                      _date(dt.date(a.year, 1, 1)))
    start_date = F.to_date("startTimestamp")
    return (games.where(F.col("status") == "Final")
            .select(F.col("gameID").alias("game_id"), start_date.alias("start_date"))
            .where((F.col("start_date") > high) & (F.col("start_date") < _date(a)))
            .distinct())


def missing_games(schedule: DataFrame, loaded_ids: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Distinct scheduled games with id date in ``[start, end)`` not yet loaded."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    if not s < e:
        raise ValueError(f"start {s} must be before end {e}")
    d = game_date("gameID")
    sched = (schedule.where((d >= _date(s)) & (d < _date(e)))
             .select(F.col("gameID").alias("game_id")).distinct())
    return sched.subtract(loaded_ids.select("game_id").distinct())


def materialized(df: DataFrame) -> DataFrame:
    """Pins a (small) key set before the table it was computed from changes.

    A reliable checkpoint in the session's checkpoint folder, which is shared
    storage on a cluster, so the keys survive the loss of an executor.
    """
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(path)


def write_skip_existing(df: DataFrame, target: str, keys: Sequence[str],
                        override: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
    """Appends rows whose keys the target lacks (all rows when overriding:
    then the target's rows with those keys are replaced). Returns the keys
    written."""
    spark = df.sparkSession
    existing = _read_or_none(spark, target)
    new_keys = df.select(*keys).distinct()
    if existing is None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return new_keys
    if not override:
        fresh_keys = materialized(
            df.select(*keys).distinct().join(existing.select(*keys).distinct(), list(keys),
                                             "left_anti"))
        writer = df.join(fresh_keys, list(keys), "left_semi").write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return fresh_keys
    merged = existing.join(new_keys, list(keys), "left_anti").unionByName(df)
    stage = f"{target.rstrip('/')}__next-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(stage)
    writer = spark.read.schema(merged.schema).parquet(stage).write.mode("overwrite")
    # All partitions are replaced, also those that have no rows any more.
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return new_keys


def append_absent_games(df: DataFrame, target: str, key: str = "game_id") -> DataFrame:
    """Appends only the games wholly absent from the stored table; returns their ids."""
    spark = df.sparkSession
    existing = _read_or_none(spark, target)
    if existing is None:
        df.write.mode("overwrite").parquet(target)
        return df.select(key).distinct()
    fresh_ids = materialized(
        df.select(key).distinct().join(existing.select(key).distinct(), key, "left_anti"))
    df.join(fresh_ids, key, "left_semi").write.mode("append").parquet(target)
    return fresh_ids


def append_new_games(source: DataFrame, target: str, as_of: dt.date | str | None,
                     key: str = "game_id") -> DataFrame:
    """The first run (no target) loads every game. Later runs take games of
    seasons from ``year(as_of)`` on (by default the latest season in ``source``)
    that the target lacks entirely; a stored game is never updated. Returns the
    appended game ids.
    """
    spark = source.sparkSession
    existing = _read_or_none(spark, target)
    if existing is None:
        source.write.mode("overwrite").parquet(target)
        return source.select(key).distinct()
    if as_of is None:
        year = source.agg(F.max(game_season(key))).scalar()
    else:
        year = F.lit(dt.date.fromisoformat(str(as_of)).year)
    current = source.where(game_season(key) >= year)
    fresh_ids = materialized(
        current.select(key).distinct().join(existing.select(key).distinct(), key, "left_anti"))
    current.join(fresh_ids, key, "left_semi").write.mode("append").parquet(target)
    return fresh_ids


def replace_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key appears in ``source`` are dropped and the source
    rows added; a key may cover several rows, all replaced."""
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source)


def upsert_by_key(updates: DataFrame, target: DataFrame, keys: Sequence[str],
                  order_by: Sequence[Column]) -> DataFrame:
    """Primary-key upsert: source rows (latest per key by ``order_by``) replace
    every non-key column of matching target rows; new keys are inserted.

    Raises on an empty key list. ``updates`` are conformed to the target's
    columns first (missing ones are an error, extras dropped).
    """
    if not keys:
        raise ValueError("upsert needs a primary key")
    missing = [c for c in target.columns if c not in updates.columns]
    if missing:
        raise ValueError(f"updates lack target columns {missing}")
    latest = latest_per_key(updates.select(*target.columns), list(keys), list(order_by))
    return target.join(latest.select(*keys), list(keys), "left_anti").unionByName(latest)


def merge_documents(updates: DataFrame, key: str, order_col: str,
                    fields: Sequence[str], target: DataFrame | None = None) -> DataFrame:
    """Applies landings in ``order_col`` order to a store keyed by ``key``.

    Each landing replaces the top-level fields it supplies (non-null) and keeps
    the others, so every field ends up from the latest landing that supplied
    it. ``max_by`` over non-null values per field is the closed form of
    applying the landings one after another.
    """
    rows = updates.select(key, order_col, *fields)
    if target is not None:
        rows = target.select(key, order_col, *fields).unionByName(rows)
    aggs = [F.max(order_col).alias(order_col)]
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order_col))).alias(f))
    return rows.groupBy(key).agg(*aggs)

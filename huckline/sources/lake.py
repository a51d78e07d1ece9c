"""The partitioned lake: ``<root>/<entity>/season=YYYY/month=MM/``.

Season and month come from the game id's date. Writing a game again replaces
that game's rows only: the months a batch touches are rebuilt from their
other games plus the new rows, staged in a separate folder and swapped in
with a dynamic partition overwrite, so untouched months are never rewritten.
One writer per entity is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huckline.functions.columns import game_month, game_season

# JSON text keeps milliseconds by default; landing times carry microseconds.
MICROSECOND_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMATS = {"parquet": {}, "json": MICROSECOND_TIMESTAMPS}


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported lake format {fmt!r}; use one of {list(FORMATS)}")


def with_partition_columns(df: DataFrame, game_col: str = "game_id") -> DataFrame:
    """Adds ``season`` (int) and ``month`` (two-digit text) from the game id."""
    return df.withColumns({"season": game_season(game_col).cast("int"),
                           "month": game_month(game_col)})


def clustered(df: DataFrame, *folders: str) -> DataFrame:
    """Brings the rows of a folder together before they are written, so that it gets
    few files. Spark splits a folder's rows again where they are too many for a task."""
    return df.hint("rebalance", *[F.col(c) for c in folders])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_partitioned(spark: SparkSession, root: str, entity: str, fmt: str = "parquet",
                     schema: T.StructType | None = None) -> DataFrame | None:
    """Reads an entity of the lake, or ``None`` when it does not exist yet.

    ``month`` is kept as text (``05``), not inferred as a number.
    """
    _check_format(fmt)
    path = f"{root.rstrip('/')}/{entity}"
    if not path_exists(spark, path):
        return None
    reader = spark.read.options(**FORMATS[fmt]).option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = reader.format(fmt).load(path)
        if "game_id" in df.columns:  # see write_partitioned: the mark of an emptied month
            df = df.where(F.col("game_id").isNotNull())
        return df.withColumn("season", F.col("season").cast("int"))
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)


def write_partitioned(df: DataFrame, root: str, entity: str, fmt: str = "parquet",
                      games: DataFrame | None = None) -> str:
    """Writes rows under season/month; the given games replace their old rows.

    ``games`` names every game that was processed, so that one without rows any
    more loses its old ones; by default it is the games in ``df``. A month left
    without rows keeps one whose game is null, since only months with rows are
    overwritten; readers skip it. Returns the entity's path.
    """
    _check_format(fmt)
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{entity}"
    new = with_partition_columns(df)
    games = (df if games is None else games).select("game_id").distinct()
    existing = read_partitioned(spark, root, entity, fmt, schema=new.schema)
    if existing is None:
        (clustered(new, "season", "month").write.options(**FORMATS[fmt]).mode("overwrite").partitionBy("season", "month").format(fmt).save(path))
        return path
    touched = with_partition_columns(games).select("season", "month").distinct()
    kept = (existing.join(F.broadcast(touched), ["season", "month"], "left_semi")
            .join(games, "game_id", "left_anti"))
    merged = kept.unionByName(new)
    stored = existing.select("season", "month").distinct().join(touched, ["season", "month"], "left_semi")
    emptied = stored.join(merged.select("season", "month").distinct(), ["season", "month"], "left_anti")
    merged = merged.unionByName(emptied, allowMissingColumns=True)
    stage = f"{root.rstrip('/')}/_staging/{entity}-{uuid.uuid4().hex[:12]}"
    clustered(merged, "season", "month").write.options(**FORMATS[fmt]).mode("overwrite").partitionBy("season", "month").format(fmt).save(stage)
    staged = spark.read.options(**FORMATS[fmt]).schema(new.schema).format(fmt).load(stage)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.options(**FORMATS[fmt]).mode("overwrite").partitionBy("season", "month").format(fmt).save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return path


def scan_games(spark: SparkSession, root: str, entity: str, game_ids: DataFrame,
               fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Rows of chosen games. The season/month of each id prunes the partitions
    read; the ids themselves are applied with a semi join. JSON needs the
    ``schema`` of the rows to restore their types."""
    df = read_partitioned(spark, root, entity, fmt, schema)
    if df is None:
        raise FileNotFoundError(f"{root}/{entity}")
    parts = with_partition_columns(game_ids.select("game_id")).select("season", "month").distinct()
    pruned = df.join(F.broadcast(parts), ["season", "month"], "left_semi")
    return pruned.join(game_ids.select("game_id").distinct(), "game_id", "left_semi")


def list_lake_games(spark: SparkSession, root: str, entity: str,
                    fmt: str = "parquet") -> DataFrame:
    """Sorted distinct game ids stored for an entity; empty when it is absent."""
    df = read_partitioned(spark, root, entity, fmt)
    if df is None:
        return spark.createDataFrame([], "game_id string")
    return df.select("game_id").where(F.col("game_id").isNotNull()).distinct().orderBy("game_id")

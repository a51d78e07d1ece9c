"""Jobs that land, archive, process and refresh games in the partitioned lake.

``process_games`` is the batch heart of the pipeline: one Spark job over all
chosen games builds the timeline once and writes the five fact tables under
``season=/month=`` folders, replacing only the rows of the games it writes.
The refresh jobs choose which games to process (a date window, a high-water
mark, games not yet stored) and are idempotent: a second run with the same
parameters processes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.functions.columns import game_date
from huckline.operators import incremental, quality
from huckline.operators.facts import THROW_FACT_COLUMNS
from huckline.operators.timeline import log_events
from huckline.plans.game_jobs import BLOCK_COLUMNS, PULL_COLUMNS, STINT_COLUMNS
from huckline.plans.pipeline import GamePipeline
from huckline.plans.season_jobs import PLAYER_SEASON_COLUMNS, TEAM_SEASON_COLUMNS
from huckline.session import fresh_workspace
from huckline.sources import payloads
from huckline.sources.lake import (FORMATS, clustered, list_lake_games, path_exists, read_partitioned,
                                   scan_games, write_partitioned)
from huckline.sources.tables import current_documents, read_table

THROW_POINTS = ["start_x", "start_y", "end_x", "end_y"]
# Fact tables written by process_games: lake entity name -> its rows.
FACT_TABLES = {
    "throws": lambda p: p.throws_full.select(*THROW_FACT_COLUMNS, *THROW_POINTS),
    "pulls": lambda p: p.pulls.select(PULL_COLUMNS),
    "point_lineups": lambda p: p.stints.select(STINT_COLUMNS),
    "blocks": lambda p: p.blocks.select(BLOCK_COLUMNS),
    "games": lambda p: p.team_rows,
}
REPORTS = "_reports"
PROCESSED = "processed_games"


def write_facts(p: GamePipeline, lake: str) -> None:
    """Writes the five fact tables of every processable game in ``p`` to ``lake``.

    The unknown event codes found in their documents go to the lake's report
    folder, and so does, last, the list of the games processed, each with a
    digest of the document that its facts come from.
    """
    games = incremental.materialized(processable_games(p).distinct())
    for entity, build in FACT_TABLES.items():
        rows = build(p)
        if entity == "games":  # summaries also cover games without a document
            rows = rows.join(games, "game_id", "left_semi")
        write_partitioned(rows, lake, entity, games=games)
    unknown = quality.unknown_event_codes(log_events(p.docs))
    write_partitioned(unknown, f"{lake}/{REPORTS}", "unknown_event_codes", games=p.docs)
    loaded = document_digests(p.docs).join(games, "game_id", "left_semi")
    write_partitioned(loaded, f"{lake}/{REPORTS}", PROCESSED, games=games)


def document_digests(documents: DataFrame) -> DataFrame:
    """A digest of both logs per document; equal logs, nulls included, give equal digests."""
    logs = [F.coalesce(F.to_json(log, {"ignoreNullFields": "false"}), F.lit("[]")) for log in ("homeEvents", "awayEvents")]
    return documents.select("game_id", F.sha2(F.concat_ws("\n", *logs), 256).alias("document_digest"))


def fact_counts(spark: SparkSession, lake: str, games: DataFrame) -> DataFrame:
    """Rows stored per game and fact table, zero included, for ``games``."""
    names = F.array(*[F.lit(n) for n in FACT_TABLES])
    grid = games.select("game_id").distinct().withColumn("table_name", F.explode(names))
    counts = None
    for entity in FACT_TABLES:
        stored = read_partitioned(spark, lake, entity)
        if stored is None:
            continue
        c = (stored.join(games.select("game_id").distinct(), "game_id", "left_semi")
             .groupBy("game_id").agg(F.count("*").alias("n_rows"))
             .withColumn("table_name", F.lit(entity)))
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return grid.withColumn("n_rows", F.lit(0).cast("bigint"))
    return (grid.join(counts, ["game_id", "table_name"], "left")
            .select("game_id", "table_name",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def processable_games(p: GamePipeline) -> DataFrame:
    """Games with a current event document and a current summary."""
    return p.docs.select("game_id").join(p.summaries.select("game_id"), "game_id")


def process_games_job(spark: SparkSession, root: str, lake: str | None = None,
                      game_ids: DataFrame | None = None) -> DataFrame:
    """Builds and writes the facts of every processable game (or of ``game_ids``)."""
    lake = lake or fresh_workspace(spark, "lake")
    p = GamePipeline.from_root(spark, root)
    if game_ids is not None:
        chosen = game_ids.select("game_id").distinct()
        p = p.only(chosen)
    try:
        write_facts(p, lake)
    finally:
        p.release()
    return fact_counts(spark, lake, processable_games(p))


def select_date_window_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                           start: dt.date | str | None = None,
                           end: dt.date | str | None = None) -> DataFrame:
    return incremental.select_date_window(read_table(spark, root, "season_games"), start, end,
                                          as_of)


def process_absent_games(spark: SparkSession, root: str, lake: str,
                         window: DataFrame | None = None, override: bool = False) -> DataFrame:
    """Processes the games (of ``window``, if given) that the lake lacks, or all
    of them with ``override``; returns the ids processed."""
    p = GamePipeline.from_root(spark, root)
    ready = processable_games(p)
    if window is not None:
        ready = ready.join(window, "game_id", "left_semi")
    if not override:
        stored = read_partitioned(spark, f"{lake}/{REPORTS}", PROCESSED)
        if stored is not None:
            ready = ready.join(stored.select("game_id").distinct(), "game_id", "left_anti")
    todo = incremental.materialized(ready.distinct())
    if todo.isEmpty():
        return todo
    sub = p.only(todo)
    try:
        write_facts(sub, lake)
    finally:
        sub.release()
    return todo


def stored_throws(spark: SparkSession, lake: str, games: DataFrame, name: str) -> DataFrame:
    """How many throws the lake holds of each of ``games``."""
    counts = fact_counts(spark, lake, games).where("table_name = 'throws'")
    return counts.select("game_id", F.col("n_rows").alias(name))


def reprocess_corrected_games_job(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Rewrites the facts of games whose current document is not the one they came from.

    Without a lake, one is first filled from the earliest landing of every game.
    Returns each corrected game with its landings and its throws before and after;
    a second run over the same landings returns none.
    """
    p = GamePipeline.from_root(spark, root)
    if lake is None:
        lake = fresh_workspace(spark, "lake")
        earliest = GamePipeline(p.game_events, p.game_summaries)
        earliest.docs = current_documents(p.game_events, first=True)
        try:
            write_facts(earliest, lake)
        finally:
            earliest.release()
    loaded = read_partitioned(spark, f"{lake}/{REPORTS}", PROCESSED)
    if loaded is None:
        raise FileNotFoundError(f"{lake} holds no processed games")
    current = document_digests(p.docs).join(p.summaries.select("game_id"), "game_id", "left_semi")
    changed = current.join(loaded.select("game_id", F.col("document_digest").alias("loaded_digest")), "game_id")
    corrected = incremental.materialized(
        changed.where(~F.col("document_digest").eqNullSafe(F.col("loaded_digest"))).select("game_id"))
    before = incremental.materialized(stored_throws(spark, lake, corrected, "throws_before"))
    if not corrected.isEmpty():
        update = p.only(corrected)
        try:
            write_facts(update, lake)
        finally:
            update.release()
    landings = p.game_events.join(corrected, "game_id", "left_semi").groupBy("game_id").agg(F.count("*").alias("landings"))
    return landings.join(before, "game_id").join(stored_throws(spark, lake, corrected, "throws_after"), "game_id")


def refresh_recent_games_job(spark: SparkSession, root: str, as_of: dt.date | str,
                             lake: str | None = None, override: bool = False) -> DataFrame:
    """Processes the games of the 14-day window before ``as_of`` that the lake
    lacks (all of them with ``override``); returns the ids processed."""
    lake = lake or fresh_workspace(spark, "lake")
    window = incremental.select_date_window(read_table(spark, root, "season_games"),
                                            as_of=as_of).select("game_id")
    return process_absent_games(spark, root, lake, window, override)


def write_event_lake(spark: SparkSession, root: str, lake: str) -> None:
    """Stores every game's current document under season and month, once in each format."""
    docs = current_documents(read_table(spark, root, "game_events"))
    for fmt in FORMATS:
        write_partitioned(docs, f"{lake}/{fmt}", "game_events", fmt)


def scan_event_lake(spark: SparkSession, root: str, lake: str, game_ids: DataFrame,
                    fmt: str = "parquet") -> DataFrame:
    """The stored documents of the chosen games, with the landed table's types."""
    schema = read_table(spark, root, "game_events").schema
    return scan_games(spark, f"{lake}/{fmt}", "game_events", game_ids, fmt, schema)


def scan_games_job(spark: SparkSession, root: str, lake: str | None = None,
                   game_ids: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Lengths of both logs of the chosen games in the event lake.

    By default every scheduled game is chosen. Without a lake, the landed
    documents are stored in one first.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported lake format {fmt!r}")
    if lake is None:
        lake = fresh_workspace(spark, "lake")
        write_event_lake(spark, root, lake)
    if game_ids is None:
        game_ids = read_table(spark, root, "season_games").select(F.col("gameID").alias("game_id"))
    return scan_event_lake(spark, root, lake, game_ids, fmt).select(
        "game_id", "season", F.col("month").cast("int").alias("month"),
        F.size("homeEvents").alias("home_events"), F.size("awayEvents").alias("away_events"))


def archive_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Game dates already in the raw archive (empty when there is none)."""
    if not path_exists(spark, archive):
        return spark.createDataFrame([], "game_date date")
    return spark.read.parquet(archive).select("game_date").distinct()


def archive_raw(game_events: DataFrame, archive: str) -> None:
    """Appends untouched documents under season=/game_date=/game_id= folders."""
    (clustered(payloads.archive_layout(game_events), "season", "game_date", "game_id").write.mode("append")
     .partitionBy("season", "game_date", "game_id").parquet(archive))


def refresh_since_high_water_job(spark: SparkSession, root: str, as_of: dt.date | str,
                                 archive: str | None = None) -> DataFrame:
    """Final games that started after the archive's latest date and before
    ``as_of``; their raw documents are archived, which advances the mark."""
    archive = archive or f"{fresh_workspace(spark, 'archive')}/game_events"
    chosen = incremental.materialized(incremental.select_since_high_water(
        read_table(spark, root, "season_games"), archive_dates(spark, archive), as_of))
    docs = read_table(spark, root, "game_events").join(chosen.select("game_id"), "game_id",
                                                       "left_semi")
    archive_raw(docs, archive)
    return chosen


def backfill_missing_games_job(spark: SparkSession, root: str, start: dt.date | str,
                               end: dt.date | str) -> DataFrame:
    events = read_table(spark, root, "game_events").select("game_id")
    return incremental.missing_games(read_table(spark, root, "season_games"), events, start, end)


def append_new_games_job(spark: SparkSession, root: str, as_of: dt.date | str,
                         target: str | None = None) -> DataFrame:
    """Appends the throw facts of games wholly absent from the stored table."""
    target = target or f"{fresh_workspace(spark, 'warehouse')}/stg_throws"
    throws = GamePipeline.from_root(spark, root).throws
    return incremental.append_new_games(throws.withColumn("game_date", game_date("game_id")),
                                        target, as_of)


def archive_raw_payloads_job(spark: SparkSession, root: str,
                             archive: str | None = None) -> DataFrame:
    """Archives every landing untouched; returns landings per partition."""
    archive = archive or f"{fresh_workspace(spark, 'archive')}/game_events"
    archive_raw(read_table(spark, root, "game_events"), archive)
    stored = spark.read.parquet(archive)
    return payloads.landing_counts(stored.withColumn("season", F.col("season").cast("int")))


def list_lake_games_job(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Ids of the games in the event lake; without one, the landed documents are archived first."""
    if lake is None:
        lake = fresh_workspace(spark, "archive")
        archive_raw(read_table(spark, root, "game_events"), f"{lake}/game_events")
    return list_lake_games(spark, lake, "game_events")


def payload_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{fresh_workspace(spark, 'payloads')}/game_events_json"
    return payloads.payload_roundtrip(spark, read_table(spark, root, "game_events"), folder)


def csv_seed_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{fresh_workspace(spark, 'seeds')}/ext_player_ids"
    ids = read_table(spark, root, "season_players").select("playerID")
    return payloads.csv_seed_roundtrip(spark, ids, path)


def quarantine_bad_payloads_job(spark: SparkSession, root: str,
                                quarantine: str | None = None) -> DataFrame:
    """Splits responses into records and quarantined responses; the bad ones
    are also written to the quarantine table."""
    quarantine = quarantine or f"{fresh_workspace(spark, 'landing')}/quarantine"
    out = payloads.quarantine_bad_payloads(read_table(spark, root, "api_responses"))
    bad = payloads.classify_responses(read_table(spark, root, "api_responses")) \
        .where(F.col("reason").isNotNull()).drop("records")
    bad.write.mode("append").parquet(quarantine)
    return out


def land_season_records_job(spark: SparkSession, root: str, target: str | None = None,
                            override: bool = False) -> DataFrame:
    """Lands season records partitioned by season, skipping an (endpoint,
    season) already landed unless ``override``; returns the landed table."""
    landing = target or fresh_workspace(spark, "landing")
    responses = read_table(spark, root, "api_responses")
    bad = payloads.classify_responses(responses).where(F.col("reason").isNotNull()) \
        .drop("records")
    bad.write.mode("append").parquet(f"{landing}/quarantine")
    records = payloads.season_records(responses)
    incremental.write_skip_existing(records, f"{landing}/season_records", ["endpoint", "season"],
                                    override=override, partition_by=["season"])
    return spark.read.parquet(f"{landing}/season_records").select(
        "endpoint", F.col("season").cast("int").alias("season"), "record_id", "record")


def extract_link_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_link_ids(read_table(spark, root, "player_pages"))


def load_player_profiles_job(spark: SparkSession, root: str,
                             target: str | None = None) -> DataFrame:
    """Upserts the latest profile of every player page into the profile table."""
    target = target or f"{fresh_workspace(spark, 'warehouse')}/player_profiles"
    latest = payloads.latest_profiles(read_table(spark, root, "player_pages"))
    rows = latest.select(*payloads.PROFILE_COLUMNS, "fetched_at")
    if path_exists(spark, target):
        current = spark.read.parquet(target)
    else:
        current = spark.createDataFrame([], rows.schema)
    merged = incremental.upsert_by_key(rows, current, ["ext_player_id"],
                                       [F.col("fetched_at").desc()])
    stage = f"{target}__next"
    merged.write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*payloads.PROFILE_COLUMNS)


def publish_serving_tables_job(spark: SparkSession, root: str,
                               out: str | None = None) -> DataFrame:
    """Writes the players, teams and games serving tables as JSON and returns
    their row counts: season lines of the latest season, and the schedule."""
    out = out or fresh_workspace(spark, "serving")
    p = GamePipeline.from_root(spark, root)
    players = p.season_stats.select(PLAYER_SEASON_COLUMNS)
    players = players.join(players.agg(F.max("season").alias("season")), "season")
    teams = p.team_stats.select(*TEAM_SEASON_COLUMNS, "team")
    teams = teams.join(teams.agg(F.max("season").alias("season")), "season")
    games = read_table(spark, root, "season_games").dropDuplicates()
    result = None
    for name, df in (("players", players), ("teams", teams), ("games", games)):
        df.write.mode("overwrite").json(f"{out}/{name}")
        c = spark.read.schema(df.schema).json(f"{out}/{name}").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        result = c if result is None else result.unionByName(c)
    return result

"""Each reference SQL statement shipped with the library, run by DuckDB over the
sample tables, must return the same rows as the job it describes."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from huckline.plans import game_jobs, lake_jobs, season_jobs, warehouse_jobs
from huckline.plans.oracles import oracle_queries


def _as_of(spark, root):
    from pyspark.sql import functions as F

    from huckline.functions.columns import game_date
    from huckline.sources.tables import read_table
    last = read_table(spark, root, "season_games").agg(F.max(game_date("gameID"))).first()[0]
    return last + dt.timedelta(days=1)


def _backfill(spark, root):
    from pyspark.sql import functions as F

    from huckline.functions.columns import game_date
    from huckline.sources.tables import read_table
    row = read_table(spark, root, "season_games").agg(F.min(game_date("gameID")),
                                                      F.max(game_date("gameID"))).first()
    return lake_jobs.backfill_missing_games_job(spark, root, row[0],
                                                row[1] + dt.timedelta(days=1))


JOBS = {
    "dim_calendar": warehouse_jobs.dim_calendar_job,
    "dim_players": warehouse_jobs.dim_players_job,
    "dim_teams": warehouse_jobs.dim_teams_job,
    "dim_games": warehouse_jobs.dim_games_job,
    "dim_season_players": warehouse_jobs.dim_season_players_job,
    "dim_season_teams": warehouse_jobs.dim_season_teams_job,
    "player_derived_metrics": warehouse_jobs.player_derived_metrics_job,
    "team_derived_rates": warehouse_jobs.team_derived_rates_job,
    "holiday_calendar": warehouse_jobs.holiday_calendar_job,
    "conform_to_schema": warehouse_jobs.conform_to_schema_job,
    "select_date_window": lambda s, r: lake_jobs.select_date_window_job(s, r, as_of=_as_of(s, r)),
    "backfill_missing_games": _backfill,
    "unknown_event_codes": game_jobs.unknown_event_codes_job,
    "explode_event_logs": game_jobs.explode_event_logs_job,
    "classify_throws": game_jobs.classify_throws_job,
    "validate_documents": warehouse_jobs.validate_documents_job,
    "shred_game_documents": warehouse_jobs.shred_game_documents_job,
    "team_game_rows": game_jobs.team_game_rows_job,
    "opponent_context": game_jobs.opponent_context_job,
    "extract_link_ids": lake_jobs.extract_link_ids_job,
    "find_documents": warehouse_jobs.find_documents_job,
    "csv_seed_roundtrip": lake_jobs.csv_seed_roundtrip_job,
    "merge_game_documents": warehouse_jobs.merge_game_documents_job,
    "playoff_seeds": season_jobs.playoff_seeds_job,
    "schedule_view": season_jobs.schedule_view_job,
    "upsert_by_key": warehouse_jobs.upsert_by_key_job,
    "replace_by_key": warehouse_jobs.replace_by_key_job,
    "segment_points": game_jobs.segment_points_job,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def test_every_statement_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statement_matches_job(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = JOBS[name](spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck(root, oracle_queries()[name])),
                  key=_key)
    assert len(got) == len(want)
    assert got == want

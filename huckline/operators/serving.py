"""Serving analytics: percentiles, leaderboards, top-k, comparisons, matchups,
the schedule view and throw-chart statistics.

A website computes these for one player or team at a time; here each is one
job over every season, team and player at once. Windows are partitioned by
season (and team or metric), whose size is bounded by a league's roster, never
by the number of games. Ties are broken by an explicit id so results are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.functions.columns import game_season, latest_per_key

# Season metrics that get a percentile, and whether a larger value is better.
BADGE_METRICS = {
    "goals": True, "assists": True, "completions": True, "blocks": True,
    "completion_pct": True, "huck_pct": True, "turnovers": False,
}
# Band thresholds of a percentile: 'hi' from 75, 'mid' from 40, else 'lo'.
BAND_HI = 75
BAND_MID = 40
TOP_CATEGORIES = ("goals", "assists", "blocks", "completions")
THROW_TYPES = ("pass", "dump", "swing", "huck")
# Matchup model: home edge in rating points and the logistic scale.
HOME_EDGE = 0.4
RATING_SCALE = 3.0


def round_half_up(x: Column) -> Column:
    """Rounds to an integer, halves away from zero (JavaScript's rounding for
    the non-negative values used here)."""
    return F.floor(x + F.lit(0.5)).cast("int")


def long_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                 value_type: str = "double") -> DataFrame:
    """Unpivots ``metrics`` into (``ids``, metric, value) rows."""
    return (df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in metrics])
            .unpivot(list(ids), list(metrics), "metric", "value"))


def _band(p: Column) -> Column:
    return F.when(p >= BAND_HI, "hi").when(p >= BAND_MID, "mid").otherwise("lo")


def percentiles(long: DataFrame, partition: Sequence[str],
                higher_better: dict[str, bool] | None = None) -> DataFrame:
    """Adds ``percentile`` and ``band`` to (..., metric, value) rows.

    Within ``partition`` + metric, among non-null values: p = round half up of
    100 x (rows with a strictly smaller value) / n; lower-is-better metrics use
    100 - p. ``rank() - 1`` is exactly the count of strictly smaller values
    (``percent_rank`` would divide by n - 1).
    """
    higher_better = higher_better or BADGE_METRICS
    lower = [m for m, hb in higher_better.items() if not hb]
    rows = long.where(F.col("value").isNotNull())
    w = Window.partitionBy(*partition, "metric")
    smaller = F.rank().over(w.orderBy("value")) - 1
    p = round_half_up(smaller * 100.0 / F.count("*").over(w))
    p = F.when(F.col("metric").isin(*lower), 100 - p).otherwise(p) if lower else p
    return rows.withColumn("percentile", p.cast("int")).withColumn("band", _band(F.col("percentile")))


def percentile_badges(season_stats: DataFrame) -> DataFrame:
    """League percentile and band of every player's season metrics."""
    long = long_metrics(season_stats, ["season", "player_id"], list(BADGE_METRICS))
    return percentiles(long, ["season"]).select("season", "player_id", "metric", "percentile",
                                                "band")


def latest_season(df: DataFrame, col: str = "season") -> DataFrame:
    """The one-row frame holding the largest ``col``; joined, never collected."""
    return df.agg(F.max(col).alias(col))


def season_team_names(season_teams: DataFrame) -> DataFrame:
    """One row per (team slug, year) with its name and division (repeats are copies)."""
    return (season_teams.groupBy(F.col("teamID").alias("team"), F.col("year").alias("season"))
            .agg(F.first("name").alias("name"),
                 F.first("division.name").alias("division"),
                 F.first("division.divisionID").alias("division_id")))


def player_leaderboard(season_stats: DataFrame, season_teams: DataFrame,
                       season: int | None = None, min_games: int = 0, search: str = "",
                       sort: str = "goals") -> DataFrame:
    """One season's filtered, sorted player leaderboard.

    Keeps players with ``gp >= min_games`` whose id or team slug contains
    ``search`` (case-insensitive); ``rank`` orders by ``sort`` descending, then
    player id. The goals percentile is computed over the kept rows only.
    ``season`` defaults to the latest one.
    """
    stats = season_stats
    if season is None:
        stats = stats.join(latest_season(stats), "season")
    else:
        stats = stats.where(F.col("season") == season)
    needle = F.lit(search.lower())
    kept = stats.where((F.col("gp") >= min_games)
                       & (F.contains(F.lower("player_id"), needle)
                          | F.coalesce(F.contains(F.lower("team"), needle), F.lit(False))))
    names = season_team_names(season_teams).select("team", "season", "name")
    kept = kept.join(names, ["team", "season"], "left")
    w = Window.partitionBy("season")
    ranked = kept.withColumns({
        "rank": F.row_number().over(w.orderBy(F.col(sort).desc_nulls_last(), "player_id")),
        "team_name": F.coalesce("name", "team"),
        "goals_percentile": round_half_up(
            (F.rank().over(w.orderBy("goals")) - 1) * 100.0 / F.count("*").over(w)),
    })
    return ranked.select(F.col("rank").cast("int").alias("rank"), "player_id", "team_name",
                         "gp", "goals", "assists", "goals_percentile")


def team_leaderboard(team_stats: DataFrame, season_teams: DataFrame,
                     season: int | None = None, division: str | None = None,
                     sort: str = "win_pct") -> DataFrame:
    """One season's team leaderboard with score differential and positional rank.

    ``team_stats`` carries the team slug in ``team``. The division is the
    team's division name in ``season_teams`` for that year. ``rank`` orders by
    ``sort`` descending, nulls last, then slug.
    """
    stats = team_stats
    if season is None:
        stats = stats.join(latest_season(stats), "season")
    else:
        stats = stats.where(F.col("season") == season)
    names = season_team_names(season_teams).select("team", "season", "division")
    rows = stats.join(names, ["team", "season"], "left")
    if division is not None:
        rows = rows.where(F.col("division") == division)
    rows = rows.withColumn("diff", F.col("score_for") - F.col("score_against"))
    w = Window.partitionBy("season").orderBy(F.col(sort).desc_nulls_last(), "team")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "team", "division",
                       "win_pct", "diff")


def roster_percentiles(badges: DataFrame, season_stats: DataFrame, team: str) -> DataFrame:
    """A team's roster rows of the league-wide percentiles (filter after ranking)."""
    roster = season_stats.where(F.col("team") == team).select("season", "player_id")
    return badges.join(roster, ["season", "player_id"], "left_semi")


def featured_entity(season_stats: DataFrame, metric: str = "goals") -> DataFrame:
    """Per season the player with the largest non-null ``metric``; ties to the
    smaller id. A partial aggregate, so no season is ever gathered whole."""
    v = F.col(metric).cast("double")
    best = (season_stats.where(v.isNotNull())
            .groupBy("season")
            .agg(F.min_by(F.struct(F.col("player_id"), v.alias("value")),
                          F.struct((-v).alias("nv"), F.col("player_id"))).alias("b")))
    return best.select("season", F.col("b.player_id").alias("player_id"),
                       F.col("b.value").alias("value"))


def find_entity(players: DataFrame, labels: DataFrame) -> DataFrame:
    """Resolves labels to players: the exact id, or the trimmed full name
    compared case-insensitively. Unmatched labels keep a null player id."""
    full = F.lower(F.concat_ws(" ", F.trim("firstName"), F.trim("lastName")))
    by_id = players.select(F.col("playerID").alias("_key"), F.col("playerID").alias("player_id"))
    by_name = players.select(full.alias("_key"), F.col("playerID").alias("player_id"))
    lab = labels.select("label").distinct()
    hits = (lab.join(by_id, lab["label"] == by_id["_key"]).select("label", "player_id")
            .unionByName(lab.join(by_name, F.lower(F.trim(lab["label"])) == by_name["_key"])
                         .select("label", "player_id"))
            .distinct())
    missed = lab.join(hits, "label", "left_anti").withColumn(
        "player_id", F.lit(None).cast("string"))
    return hits.unionByName(missed)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each team's latest published ``aec`` per year."""
    return (ratings.groupBy("teamID", "year")
            .agg(F.max_by("aec", F.struct("published_at", "aec")).alias("rating")))


def playoff_seeds(ratings: DataFrame, season_teams: DataFrame,
                  season: int | None = None) -> DataFrame:
    """Top two rated teams of every division with at least two rated teams."""
    r = current_ratings(ratings).withColumnRenamed("year", "season")
    if season is None:
        r = r.join(latest_season(r), "season")
    else:
        r = r.where(F.col("season") == season)
    div = season_team_names(season_teams).select(F.col("team").alias("teamID"), "season",
                                                 "division_id")
    rated = (r.join(div, ["teamID", "season"])
             .where(F.col("division_id").isNotNull() & F.col("rating").isNotNull()))
    w = Window.partitionBy("season", "division_id")
    seeded = rated.withColumns({
        "seed": F.row_number().over(w.orderBy(F.col("rating").desc(), "teamID")),
        "_n": F.count("*").over(w)})
    return (seeded.where((F.col("_n") >= 2) & (F.col("seed") <= 2))
            .select("division_id", F.col("seed").cast("int"),
                    F.col("teamID").alias("team_id"), "rating"))


def top_performers(season_stats: DataFrame, k: int = 3,
                   categories: Sequence[str] = TOP_CATEGORIES) -> DataFrame:
    """The k best players of every team and season in each category."""
    long = long_metrics(season_stats.where(F.col("team").isNotNull()),
                        ["season", "team", "player_id"], list(categories), "bigint")
    w = Window.partitionBy("season", "team", "metric").orderBy(F.col("value").desc_nulls_last(),
                                                               "player_id")
    top = long.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return top.select("season", "team", F.col("metric").alias("category"),
                      F.col("place").cast("int"), "player_id", "value")


def compare_entities(season_stats: DataFrame, pairs: DataFrame) -> DataFrame:
    """Metric-by-metric winner of requested (season, left_id, right_id) pairs.

    The better value wins (the lower one for lower-is-better metrics); a tie
    or a missing value has no winner.
    """
    long = long_metrics(season_stats, ["season", "player_id"], list(BADGE_METRICS))
    metrics = F.array(*[F.lit(m) for m in BADGE_METRICS])
    req = pairs.select("season", "left_id", "right_id").distinct() \
        .withColumn("metric", F.explode(metrics))
    left = long.select("season", F.col("player_id").alias("left_id"), "metric",
                       F.col("value").alias("left_value"))
    right = long.select("season", F.col("player_id").alias("right_id"), "metric",
                        F.col("value").alias("right_value"))
    j = (req.join(left, ["season", "left_id", "metric"], "left")
         .join(right, ["season", "right_id", "metric"], "left"))
    lower = [m for m, hb in BADGE_METRICS.items() if not hb]
    lv, rv = F.col("left_value"), F.col("right_value")
    low = F.col("metric").isin(*lower)
    winner = (F.when(lv.isNull() | rv.isNull() | (lv == rv), F.lit(None).cast("string"))
               .when((lv > rv) != low, "left").otherwise("right"))
    return j.select("season", "left_id", "right_id", "metric", "left_value", "right_value",
                    winner.alias("winner"))


def predict_matchups(season_games: DataFrame, ratings: DataFrame,
                     team_stats: DataFrame) -> DataFrame:
    """Win chances and projected scores of every upcoming scheduled game.

    home_pct = round(100 / (1 + exp(-(r_home - r_away + 0.4) / 3))) from each
    team's latest rating of the season; projected scores are each side's
    scores per game that season, rounded. Missing inputs give nulls.
    """
    games = latest_per_key(season_games.where(F.col("status") == "Upcoming"), ["gameID"],
                           [F.col("updateTimestamp").desc_nulls_last()])
    r = current_ratings(ratings)
    proj = team_stats.select(F.col("team").alias("_t"), F.col("season").alias("_s"),
                             "score_for")

    def side(prefix: str) -> tuple[DataFrame, DataFrame]:
        rr = r.select(F.col("teamID").alias(f"{prefix}TeamID"), F.col("year").alias("season"),
                      F.col("rating").alias(f"r_{prefix}"))
        pp = proj.select(F.col("_t").alias(f"{prefix}TeamID"), F.col("_s").alias("season"),
                         F.col("score_for").alias(f"p_{prefix}"))
        return rr, pp

    g = games.select(F.col("gameID").alias("game_id"), "homeTeamID", "awayTeamID", "season")
    for prefix in ("home", "away"):
        rr, pp = side(prefix)
        g = g.join(rr, [f"{prefix}TeamID", "season"], "left").join(
            pp, [f"{prefix}TeamID", "season"], "left")
    home_pct = round_half_up(100.0 / (1.0 + F.exp(
        -(F.col("r_home") - F.col("r_away") + HOME_EDGE) / RATING_SCALE)))
    return g.select("game_id", home_pct.alias("home_pct"), (100 - home_pct).alias("away_pct"),
                    round_half_up(F.col("p_home")).alias("home_projected"),
                    round_half_up(F.col("p_away")).alias("away_projected"))


def schedule_view(season_games: DataFrame, season_teams: DataFrame, week: str | None = None,
                  team: str | None = None) -> DataFrame:
    """The schedule filtered by week and team, with names, winners and games per day."""
    games = latest_per_key(season_games.dropDuplicates(), ["gameID"],
                           [F.col("updateTimestamp").desc_nulls_last(),
                            F.col("status").asc_nulls_last()])
    if week is not None:
        games = games.where(F.col("week") == week)
    if team is not None:
        games = games.where((F.col("homeTeamID") == team) | (F.col("awayTeamID") == team))
    names = season_team_names(season_teams).select("team", "season", "name")
    home = names.withColumnsRenamed({"team": "homeTeamID", "name": "home_name"})
    away = names.withColumnsRenamed({"team": "awayTeamID", "name": "away_name"})
    g = games.join(home, ["homeTeamID", "season"], "left").join(away, ["awayTeamID", "season"],
                                                                "left")
    final = F.col("status") == "Final"
    g = g.select(
        F.col("gameID").alias("game_id"), F.to_date("startTimestamp").alias("day"), "week",
        F.coalesce("home_name", "homeTeamID").alias("home_name"),
        F.coalesce("away_name", "awayTeamID").alias("away_name"),
        F.coalesce(final & (F.col("homeScore") > F.col("awayScore")), F.lit(False)).alias("home_won"),
        F.coalesce(final & (F.col("awayScore") > F.col("homeScore")), F.lit(False)).alias("away_won"))
    per_day = g.groupBy("day").agg(F.count("*").alias("games_that_day"))
    return g.join(per_day, "day", "left").select(
        "game_id", "day", "week", "home_name", "away_name", "home_won", "away_won",
        "games_that_day")


def game_box_score(player_mart: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each side's players of every game, ordered by goals, then assists, then id."""
    sides = summaries.select("game_id", F.inline(F.array(
        F.struct(F.col("game.team_season_id_home").alias("team_id"), F.lit("home").alias("side")),
        F.struct(F.col("game.team_season_id_away").alias("team_id"), F.lit("away").alias("side")))))
    rows = player_mart.join(sides, ["game_id", "team_id"])
    w = Window.partitionBy("game_id", "side").orderBy(F.col("goals").desc(),
                                                      F.col("assists").desc(), "player_id")
    return rows.select("game_id", "side", F.row_number().over(w).cast("int").alias("place"),
                       "player_id", "goals", "assists", "blocks")


def throw_breakdown(throws: DataFrame) -> DataFrame:
    """Per thrower and season: attempts, completions, rate and share per type.

    Typed throws only. Every type gets a row (zeros included), plus ``all``.
    Rates and shares are percentages, 0 when there is nothing to divide.
    """
    typed = throws.where(F.col("throw_type").isNotNull() & F.col("thrower_id").isNotNull()) \
        .withColumn("season", game_season("game_id"))
    aggs = []
    for t in THROW_TYPES:
        is_t = F.col("throw_type") == t
        aggs += [F.count_if(is_t).alias(f"{t}_a"),
                 F.count_if(is_t & F.col("is_completion")).alias(f"{t}_c")]
    per = typed.groupBy("season", "thrower_id").agg(
        F.count("*").alias("all_a"), F.count_if("is_completion").alias("all_c"), *aggs)
    cells = F.array(*[F.struct(F.lit(t).alias("throw_type"), F.col(f"{t}_a").alias("attempts"),
                               F.col(f"{t}_c").alias("completions"))
                      for t in (*THROW_TYPES, "all")])
    long = per.select("season", "thrower_id", F.col("all_a").alias("_total"),
                      F.inline(cells))

    def pct(n: Column, d: Column) -> Column:
        return F.when(d > 0, n * 100.0 / d).otherwise(F.lit(0.0))

    return long.select("season", "thrower_id", "throw_type", "attempts", "completions",
                       pct(F.col("completions"), F.col("attempts")).alias("completion_pct"),
                       pct(F.col("attempts"), F.col("_total")).alias("share"))


def throws_near(throw_ends: DataFrame, probes: DataFrame, radius: float = 5.0) -> DataFrame:
    """Throws ending strictly within ``radius`` yards of each probe point.

    A range join done as an equi-join: both sides are put on a grid of cells
    of side ``radius``; each probe is copied to its 3 x 3 neighbourhood, so any
    throw within the radius shares a cell key with one copy, and the exact
    distance test runs only on those candidates. One row per probe and throw
    type with at least two near throws; throws without a type form a group.
    """
    cell = F.lit(float(radius))
    ends = throw_ends.where(F.col("end_x").isNotNull() & F.col("end_y").isNotNull()).select(
        "end_x", "end_y", "throw_type", "is_completion",
        F.floor(F.col("end_x") / cell).alias("cx"), F.floor(F.col("end_y") / cell).alias("cy"))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    pr = (probes.select("probe_id", F.col("x").cast("double").alias("px"),
                        F.col("y").cast("double").alias("py"))
          .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
          .select("probe_id", "px", "py",
                  (F.floor(F.col("px") / cell) + F.col("dx")).alias("cx"),
                  (F.floor(F.col("py") / cell) + F.col("dy")).alias("cy")))
    near = (ends.join(pr, ["cx", "cy"])
            .where(F.hypot(F.col("end_x") - F.col("px"), F.col("end_y") - F.col("py")) < radius))
    per = (near.groupBy("probe_id", "throw_type")
           .agg(F.count("*").alias("n"), F.count_if("is_completion").alias("c"),
                F.first("py").alias("py"))
           .where(F.col("n") >= 2))
    zone = F.when(F.col("py") >= 100, F.lit("end zone")).otherwise(
        F.floor("py").cast("bigint").cast("string"))
    return per.select("probe_id", "throw_type", "n",
                      (F.col("c") * 100.0 / F.col("n")).alias("completion_pct"),
                      zone.alias("zone_label"))


def direction_histogram(throw_ends: DataFrame) -> DataFrame:
    """Twelve 30-degree sectors per player for throws and receptions.

    Completions with all four coordinates. The angle is clockwise from
    upfield (``atan2(dx, dy)``, degrees mod 360). Every player with any
    completion gets all twelve sectors; ``scaled`` divides by the player's
    largest sector in that role.
    """
    c = throw_ends.where(F.col("is_completion") & F.col("start_x").isNotNull()
                         & F.col("start_y").isNotNull() & F.col("end_x").isNotNull()
                         & F.col("end_y").isNotNull())
    angle = F.pmod(F.degrees(F.atan2(F.col("end_x") - F.col("start_x"),
                                     F.col("end_y") - F.col("start_y"))), F.lit(360.0))
    sector = F.least(F.floor(angle / 30.0), F.lit(11)).cast("int")
    roles = F.array(F.struct(F.lit("throw").alias("role"), F.col("thrower_id").alias("player_id")),
                    F.struct(F.lit("catch").alias("role"), F.col("receiver_id").alias("player_id")))
    rows = c.select(sector.alias("sector"), F.inline(roles)).where(F.col("player_id").isNotNull())
    counts = rows.groupBy("player_id", "role", "sector").agg(F.count("*").alias("n"))
    grid = (counts.select("player_id", "role").distinct()
            .withColumn("sector", F.explode(F.sequence(F.lit(0), F.lit(11)))))
    full = grid.join(counts, ["player_id", "role", "sector"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("player_id", "role")
    return full.select("player_id", "role", "sector", "n",
                       (F.col("n") / F.max("n").over(w)).alias("scaled"))


def player_connections(throw_mart: DataFrame, k: int = 5) -> DataFrame:
    """Each player's k busiest partners over all games, both directions."""
    out = throw_mart.select(F.col("thrower_id").alias("player_id"),
                            F.col("receiver_id").alias("partner_id"),
                            F.col("attempts").alias("thrown_to"),
                            F.lit(0).cast("bigint").alias("received_from"), "attempts",
                            "completions")
    back = throw_mart.select(F.col("receiver_id").alias("player_id"),
                             F.col("thrower_id").alias("partner_id"),
                             F.lit(0).cast("bigint").alias("thrown_to"),
                             F.col("attempts").alias("received_from"), "attempts",
                             "completions")
    pairs = (out.unionByName(back).groupBy("player_id", "partner_id")
             .agg(F.sum("thrown_to").alias("thrown_to"),
                  F.sum("received_from").alias("received_from"),
                  F.sum("attempts").alias("_a"), F.sum("completions").alias("_c")))
    w = Window.partitionBy("player_id").orderBy(
        (F.col("thrown_to") + F.col("received_from")).desc(), "partner_id")
    top = pairs.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return top.select("player_id", F.col("place").cast("int"), "partner_id", "thrown_to",
                      "received_from",
                      F.when(F.col("_a") > 0, F.col("_c") * 100.0 / F.col("_a"))
                       .alias("completion_pct"))


def team_connections(throw_mart: DataFrame, player_mart: DataFrame, k: int = 14) -> DataFrame:
    """Each team's k heaviest unordered player pairs, relative to its heaviest."""
    team_of = player_mart.select("game_id", F.col("player_id").alias("thrower_id"), "team_id")
    edges = throw_mart.join(team_of, ["game_id", "thrower_id"])
    a = F.least("thrower_id", "receiver_id")
    b = F.greatest("thrower_id", "receiver_id")
    pairs = (edges.groupBy("team_id", a.alias("player_a"), b.alias("player_b"))
             .agg(F.sum("attempts").alias("weight")))
    w = Window.partitionBy("team_id")
    ranked = pairs.withColumns({
        "place": F.row_number().over(w.orderBy(F.col("weight").desc(), "player_a", "player_b")),
        "relative": F.col("weight") / F.max("weight").over(w)})
    return ranked.where(F.col("place") <= k).select(
        "team_id", F.col("place").cast("int"), "player_a", "player_b", "weight", "relative")


def game_head_to_head(team_mart: DataFrame, summaries: DataFrame) -> DataFrame:
    """Home against away per game on yards, completion %, turnovers and huck %."""
    sides = summaries.select("game_id",
                             F.col("game.team_season_id_home").alias("home"),
                             F.col("game.team_season_id_away").alias("away"))
    m = team_mart.join(sides, "game_id").where(
        (F.col("team_id") == F.col("home")) | (F.col("team_id") == F.col("away")))
    side = F.when(F.col("team_id") == F.col("home"), "home").otherwise("away")

    def pct(n: str, d: str) -> Column:
        return F.when(F.col(d) > 0, F.col(n) * 100.0 / F.col(d))

    vals = m.select("game_id", side.alias("side"),
                    F.col("yards_thrown").cast("double").alias("yards"),
                    pct("completions", "attempts").alias("completion_pct"),
                    (F.col("throwaways") + F.col("drops")).cast("double").alias("turnovers"),
                    pct("hucks_completed", "hucks_attempted").alias("huck_pct"))
    long = vals.unpivot(["game_id", "side"], ["yards", "completion_pct", "turnovers", "huck_pct"],
                        "metric", "value")
    return (long.groupBy("game_id", "metric")
            .agg(F.max(F.when(F.col("side") == "home", F.col("value"))).alias("home_value"),
                 F.max(F.when(F.col("side") == "away", F.col("value"))).alias("away_value")))

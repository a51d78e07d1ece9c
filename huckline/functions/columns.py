"""Small column builders used across the library.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def game_date(game_id: Column | str) -> Column:
    """The date in the first ten characters of a game id; null when invalid."""
    c = F.col(game_id) if isinstance(game_id, str) else game_id
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def game_season(game_id: Column | str) -> Column:
    """The season (year) of a game id."""
    return F.year(game_date(game_id))


def game_month(game_id: Column | str) -> Column:
    """Two-digit month text of a game id, as used in the lake's folder names."""
    return F.date_format(game_date(game_id), "MM")


def safe_ratio(num: Column, den: Column) -> Column:
    """True division, null unless the denominator is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def md5_of_id(x: Column) -> Column:
    """Lower-case hexadecimal MD5 of the decimal text of an id."""
    return F.md5(x.cast("string"))


def snake_name(path: str) -> str:
    """Trimmed, lower-cased dotted path with dots as underscores."""
    return path.strip().lower().replace(".", "_")


def snake_case(name: str) -> str:
    """``hockeyAssists`` -> ``hockey_assists``."""
    return re.sub("([A-Z])", r"_\1", name).lower()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps one row per key: the first by ``order``.

    ``row_number() = 1`` lets Spark plan a partial WindowGroupLimit before the
    shuffle, so a key landed thousands of times is cut to one row per map task
    before any data moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))

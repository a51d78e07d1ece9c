"""Column expressions shared by the operators (all JVM-side built-ins)."""

from huckline.functions.columns import (
    game_date,
    game_month,
    game_season,
    latest_per_key,
    md5_of_id,
    safe_ratio,
    snake_name,
)

__all__ = [
    "game_date",
    "game_month",
    "game_season",
    "latest_per_key",
    "md5_of_id",
    "safe_ratio",
    "snake_name",
]

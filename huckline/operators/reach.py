"""How many different teammates a player connected with, over any range of dates.

Distinct counts don't add up over dates, so each player and date keeps a small
sketch of the partners instead. Sketches merge in any order, and merging one twice
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huckline.functions.columns import game_date
from huckline.operators.trends import is_player

#: 2 to this power registers, for a standard error of 0.8%; counts of some hundreds are exact.
SKETCH_SIZE = 14


def partner_sketches(throws: DataFrame) -> DataFrame:
    """player_id, date and a sketch of those the player completed passes with on that date."""
    thrower, receiver = F.col("thrower_id"), F.col("receiver_id")
    passes = throws.where(F.col("is_completion") & is_player(thrower) & is_player(receiver) & (thrower != receiver))
    end = lambda player, partner: F.struct(player.alias("player_id"), partner.alias("partner"))
    rows = passes.select(game_date("game_id").alias("date"), F.inline(F.array(end(thrower, receiver), end(receiver, thrower))))
    return rows.groupBy("player_id", "date").agg(F.hll_sketch_agg("partner", F.lit(SKETCH_SIZE)).alias("partners"))


def partner_reach(sketches: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Different partners of each player from ``start`` to ``end``, both included; by default over all dates."""
    for day, inside in ((start, F.col("date") >= F.lit(start)), (end, F.col("date") <= F.lit(end))):
        if day is not None:
            sketches = sketches.where(inside)
    return sketches.groupBy("player_id").agg(F.hll_sketch_estimate(F.hll_union_agg("partners")).alias("partners"))

"""Wires the landed tables to the timeline, facts, box scores and marts.

One :class:`GamePipeline` builds each intermediate lazily, once, so a job
that needs several fact tables shares one plan for the timeline. Nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from huckline.operators import boxscore, facts, marts, seasons
from huckline.operators.timeline import GameTimeline, only_fields
from huckline.sources.tables import current_documents, current_summaries, read_table
from huckline.session import apply_pipeline_conf


class GamePipeline:
    """Everything derived from ``game_events`` and ``game_summaries``.

    With ``share=True`` the points, the annotated timeline and the throw facts,
    which several fact tables and box scores read, are persisted
    (serialized in memory, spilling to disk) until :meth:`release`. A lost
    executor only means its blocks are rebuilt from lineage. Identical plans
    share one cache entry, so later jobs over the same tables reuse it.
    """

    def __init__(self, game_events: DataFrame, game_summaries: DataFrame,
                 share: bool = True):
        self.game_events = game_events
        self.game_summaries = game_summaries
        self.share = share
        self._persisted: list[DataFrame] = []

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.share:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drops the cached intermediates of this pipeline."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, share: bool = True) -> "GamePipeline":
        apply_pipeline_conf(spark)
        return cls(read_table(spark, root, "game_events"),
                   read_table(spark, root, "game_summaries"), share)

    def only(self, games: DataFrame) -> "GamePipeline":
        """The same for the games of ``games``, whose landings are chosen by id before documents are read."""
        part = GamePipeline(self.game_events, self.game_summaries.join(games, "game_id", "left_semi"))
        part.docs = current_documents(self.game_events, games)
        return part

    @cached_property
    def docs(self) -> DataFrame:
        return current_documents(self.game_events)

    @cached_property
    def summaries(self) -> DataFrame:
        return current_summaries(self.game_summaries)

    def logs_only(self, *fields: str) -> GameTimeline:
        """Timeline of every current document, summary or not.

        Possessions and phases are told by an event's type; ``fields`` names what
        else its rows are read for.
        """
        return GameTimeline(only_fields(self.docs, "type", "defender", *fields))

    @cached_property
    def point_logs(self) -> GameTimeline:
        """The same for points alone, which are told by the types of events and read once."""
        return GameTimeline(only_fields(self.docs, "type"))

    @cached_property
    def timeline(self) -> GameTimeline:
        """Timeline of games with a current document and a current summary."""
        tl = GameTimeline(self.docs, self.summaries)
        tl.points = self._shared(tl.points)
        tl.annotated = self._shared(tl.annotated)
        return tl

    @cached_property
    def throws_full(self) -> DataFrame:
        return self._shared(facts.throw_facts_full(self.timeline))

    @cached_property
    def throws_once(self) -> DataFrame:
        """The same for jobs that read them only once, so that storing them would be lost work."""
        return facts.throw_facts_full(self.timeline)

    @cached_property
    def throws(self) -> DataFrame:
        return self.throws_full.select(facts.THROW_FACT_COLUMNS)

    @cached_property
    def pulls(self) -> DataFrame:
        return facts.pull_facts(self.timeline)

    @cached_property
    def stints(self) -> DataFrame:
        return facts.lineup_stints(self.timeline)

    @cached_property
    def blocks(self) -> DataFrame:
        return facts.block_facts(self.timeline, self.throws_full)

    @cached_property
    def team_rows(self) -> DataFrame:
        return facts.team_game_rows_full(self.summaries)

    @cached_property
    def box(self) -> DataFrame:
        return boxscore.player_box_score(self.throws_full, self.pulls, self.stints,
                                         self.blocks, self.summaries)

    @cached_property
    def player_mart(self) -> DataFrame:
        return marts.mart_player_game_stats_full(self.stints, self.throws_full, self.pulls)

    @cached_property
    def throw_mart(self) -> DataFrame:
        return marts.mart_player_game_throws(self.throws_full)

    @cached_property
    def team_mart(self) -> DataFrame:
        return marts.mart_team_game_stats(self.team_rows, self.player_mart, self.stints,
                                          self.throws_full)

    @cached_property
    def slugs(self) -> DataFrame:
        """(game_id, team_season_id, slug) of both sides of every current summary."""
        return boxscore.team_slugs(self.summaries)

    @cached_property
    def season_stats(self) -> DataFrame:
        """Season lines per player (with the team slug in ``team``)."""
        return seasons.player_season_stats(self.player_mart, self.slugs)

    @cached_property
    def team_stats(self) -> DataFrame:
        """Season lines per team-season (with the team slug in ``team``)."""
        return seasons.team_season_stats(self.team_mart, self.slugs)

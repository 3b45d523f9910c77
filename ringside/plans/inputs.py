"""Shared derived tables of one input folder, built lazily from the raw tables.

These are plain DataFrame plans; nothing is computed until a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import clean as C
from ringside.operators import fights as FT
from ringside.sources.raw import read_table


class Inputs:
    """Raw tables and common cleaned views of one folder of stored tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    # -- cleaned views
    def cards(self) -> DataFrame:
        return C.clean_cards(self.raw("fight_cards"))

    def rounds(self) -> DataFrame:
        return C.type_rounds(self.raw("round_stats"))

    def results(self, formats: list[str] | None = C.STANDARD_FORMATS) -> DataFrame:
        return C.clean_results(self.raw("bout_results"), formats)

    def fighter_bouts(self, measures: list[str], trends: list[str] | None = None) -> DataFrame:
        """Fighter-bout totals of the round statistics (no date)."""
        return FT.fight_totals(self.rounds(), measures, trends)

    def dated_fighter_bouts(self, measures: list[str]) -> DataFrame:
        """Fighter-bout totals that have a card date."""
        dates = self.cards().select("event", "date").filter(F.col("date").isNotNull())
        return self.fighter_bouts(measures).join(dates, "event")

    def rated_bouts(self) -> DataFrame:
        """Dated bouts of every format with red, blue and outcome, ambiguous keys dropped."""
        bouts = C.bout_pairs(C.typed_bouts(self.raw("bout_results"), None))
        dates = self.cards().select("event", "date").filter(F.col("date").isNotNull())
        return bouts.join(dates, "event").select(
            "event", "bout", "date", "fighter_red", "fighter_blue", "outcome")

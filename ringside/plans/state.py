"""Keeping fighters' ratings and career figures up to date as cards arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import fighter_state as FS
from ringside.plans.inputs import Inputs
from ringside.sources.stages import StageStore


def update_fighter_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fighter's rating, bouts and mean of significant strikes after every year in which they fought.

    The cards of a year are one batch.  A later run, with more cards in the
    tables, starts from the last year that it finds unchanged.
    """
    i, year = Inputs(spark, source_dir), F.year("date").alias("year")
    bouts = i.rated_bouts().select("*", year)
    figures = i.dated_fighter_bouts(["sig_str"]).select("fighter", "event", "bout", "date", "sig_str", year)
    store = StageStore.for_code(spark)
    bouts, figures = (StageStore.for_inputs(spark, source_dir).get(name, lambda df=df: df)
                      for name, df in (("rated_bouts", bouts), ("sig_str_bouts", figures)))
    years = sorted(r.year for r in bouts.select("year").union(figures.select("year")).distinct().collect())
    states = FS.versions(store, bouts, figures, years, "year", "sig_str")
    rows = [state.where("in_batch").select(F.lit(y).alias("year"), "fighter", "elo", "bouts", "last_date",
                                           F.try_divide("total", F.col("known").cast("double")).alias("sig_str_mean"))
            for y, state in states]
    empty = spark.createDataFrame([], "year int, fighter string, elo double, bouts int, last_date date, sig_str_mean double")
    return reduce(DataFrame.unionByName, rows, empty)

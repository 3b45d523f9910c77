"""The fighter-bout stage: figures of rounds and opponents, and what later stages add to it."""

import pytest
from pyspark.sql import functions as F

from ringside.operators import clean as C
from ringside.plans import history as PH

# Made up for these tests: event, bout, round, fighter, landed strikes.
ROUNDS = [("E", "A vs. B", 1, "A", 4), ("E", "A vs. B", 1, "B", 1), ("E", "A vs. B", 2, "A", 8), ("E", "A vs. B", 2, "B", None),
          ("E", "A vs. B", 3, "A", 9), ("E", "C vs. D", 1, "C", None), ("E", "C vs. D", None, "D", 6), ("E", "C vs. D", None, "C", 2),
          ("F", "A vs. C", 1, "A", 3), ("F", "A vs. C", 1, "A", 5), ("F", "A vs. C", 1, "C", 7)]


def test_engineered_statistics_move_no_rows(spark):
    columns = [f"{m}{kind} long" for m in C.ROUND_MEASURES for kind in ("", "_allowed")]
    bouts = spark.createDataFrame([], ", ".join(["event string, bout string, fighter string, date date, total_time int",
                                                 "days_since_last_fight int", *columns]))
    assert "Exchange" not in PH.engineered_stats(bouts)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in PH.engineered_stats(bouts)._jdf.queryExecution().executedPlan().toString()

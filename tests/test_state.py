"""The running fighter state against a recomputation from the start for every year."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ringside.operators import fighter_state as FS
from ringside.plans import ratings, state
from ringside.plans.inputs import Inputs
from ringside.sources.stages import StageStore
from tests.test_ratings_brute_force import _bouts, fold


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, tables):
    return {(r.year, r.fighter): r for r in state.update_fighter_state(spark, tables).collect()}


def test_every_year_equals_a_recomputation(spark, tables, rows):
    _, history = fold(_bouts(tables))
    figures = Inputs(spark, tables).dated_fighter_bouts(["sig_str"]).collect()
    want = {}
    for year in sorted({r[2].year for r in fold(_bouts(tables))[0]}):
        bouts, now = fold([b for b in _bouts(tables) if b[2].year <= year])
        for name in {n for b in bouts if b[2].year == year for n in (b[3], b[4])}:
            hits = [f.sig_str for f in figures if f.fighter == name and f.date.year <= year and f.sig_str is not None]
            want[year, name] = (*now[name], sum(hits) / len(hits) if hits else None)
    assert set(rows) == set(want)
    for key, (elo, bouts, last, mean) in want.items():
        got = rows[key]
        assert math.isclose(got.elo, elo, abs_tol=1e-6) and (got.bouts, got.last_date) == (bouts, last)
        assert got.sig_str_mean is None if mean is None else math.isclose(got.sig_str_mean, mean)


def test_the_latest_rows_are_the_current_ratings(spark, tables, rows):
    latest = {}
    for (year, name), r in sorted(rows.items(), key=lambda x: x[0][0]):
        latest[name] = (round(r.elo, 6), r.bouts, r.last_date)
    assert latest == {r.fighter: (round(r.elo, 6), r.bouts, r.last_date) for r in ratings.current_ratings(spark, tables).collect()}


def test_batches_apply_once_and_changed_ones_again(spark, tmp_path):
    rows = [("e", str(i), f"{2000 + i // 2}-01-0{1 + i % 2}", "a", "b", i % 2, 2000 + i // 2) for i in range(6)]
    bouts = spark.createDataFrame(rows, "event string, bout string, date string, fighter_red string, fighter_blue string, outcome int, "
                                        "year int").withColumn("date", F.to_date("date"))
    figures = bouts.select("fighter_red", "year", F.lit(3).alias("hits")).withColumnRenamed("fighter_red", "fighter")

    def run(bouts):
        store = StageStore(spark, str(tmp_path))
        found = FS.versions(store, bouts, figures, [2000, 2001, 2002], "year", "hits")
        return len(store.built), [sorted(map(tuple, s.collect())) for _, s in found]

    built, first = run(bouts)
    assert built == 3 and run(bouts) == (0, first)
    built, changed = run(bouts.withColumn("outcome", F.when(F.col("year") == 2001, 1).otherwise(F.col("outcome"))))
    assert built == 2 and changed[0] == first[0] and changed[2] != first[2]

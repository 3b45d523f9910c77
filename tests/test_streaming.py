"""Streaming landing: files landed in several runs clean to the same rows as one batch."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from ringside.operators import clean as C
from ringside.sources.raw import read_table, standardize_columns
from ringside.streaming.landing import clean_landed_rounds, land_round_stats, landed_table


def _run(spark, landing, stage, checkpoint):
    q = land_round_stats(spark, landing, stage, checkpoint, max_files_per_trigger=1)
    q.awaitTermination(300)
    assert q.exception() is None


def test_landing_in_runs_matches_batch_cleaning(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "round_stats.parquet"))
    work = tempfile.mkdtemp(prefix="ringside-landing-")
    landing, stage, checkpoint = (os.path.join(work, d) for d in ("landing", "stage", "checkpoint"))
    os.makedirs(landing)
    # The two rows of a round can land in different runs; late rows of older
    # bouts sit at the end of the file.
    cut = table.num_rows * 3 // 5
    pq.write_table(table.slice(0, cut // 2), os.path.join(landing, "part-0.parquet"))
    pq.write_table(table.slice(cut // 2, cut - cut // 2), os.path.join(landing, "part-1.parquet"))
    _run(spark, landing, stage, checkpoint)
    assert landed_table(spark, "round_stats", stage).count() == cut

    pq.write_table(table.slice(cut), os.path.join(landing, "part-2.parquet"))
    _run(spark, landing, stage, checkpoint)
    # A run with no new files lands nothing: every row is in the stage once.
    _run(spark, landing, stage, checkpoint)
    assert landed_table(spark, "round_stats", stage).count() == table.num_rows

    got = clean_landed_rounds(spark, stage)
    want = C.clean_rounds(standardize_columns(read_table(spark, src, "round_stats")))
    assert got.columns == want.columns
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_any_raw_table_lands_once(spark, data_root):
    from ringside.streaming.landing import land_table

    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "bout_results.parquet"))
    work = tempfile.mkdtemp(prefix="ringside-landing-")
    landing, stage, checkpoint = (os.path.join(work, d) for d in ("landing", "stage", "checkpoint"))
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))
    for extra in (None, table.slice(half)):
        if extra is not None:
            pq.write_table(extra, os.path.join(landing, "part-1.parquet"))
        q = land_table(spark, "bout_results", landing, stage, checkpoint)
        q.awaitTermination(300)
        assert q.exception() is None
    landed = landed_table(spark, "bout_results", stage)
    want = standardize_columns(read_table(spark, src, "bout_results"))
    assert landed.columns == want.columns
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0

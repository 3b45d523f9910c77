"""Saved stages: reused for the same inputs and code, rebuilt otherwise."""

from __future__ import annotations

import os
import shutil
import tempfile

from ringside.sources.stages import StageStore


def test_store_key_follows_the_input_files(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix="ringside-inputs-")
    for name in ("fight_cards.parquet", "staking_plans.parquet"):
        shutil.copy(os.path.join(src, name), os.path.join(copy, name))
    first = StageStore.for_inputs(spark, copy)
    assert StageStore.for_inputs(spark, copy).root == first.root
    # A changed table gives another store, so its stages are built again.
    with open(os.path.join(copy, "extra.parquet"), "wb") as fh:
        fh.write(b"changed input")
    assert StageStore.for_inputs(spark, copy).root != first.root
    assert StageStore.for_inputs(spark, copy, fresh=True).root != StageStore.for_inputs(spark, copy).root


def test_get_reuses_a_complete_stage(spark, data_root):
    store = StageStore.for_inputs(spark, os.path.join(data_root, "sf0.001"), fresh=True)
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.get("numbers", build).count() == 5
    assert store.get("numbers", build).count() == 5
    assert len(calls) == 1
    assert store.built == ["numbers"] and store.reused == ["numbers"]

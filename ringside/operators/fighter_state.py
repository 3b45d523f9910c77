"""Fighters' ratings and career figures as a state that new bouts bring up to date.

Every applied batch leaves a version of the state.  A version is named by the
batches that led to it, contents included: a batch that was applied before is
found again instead of being applied twice, and one whose rows have changed
starts a new line of versions from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators import ratings as R
from ringside.sources.stages import StageStore

STATE = "fighter string, elo double, bouts int, last_date date, total double, known long, in_batch boolean"


def apply_batch(state: DataFrame, bouts: DataFrame, figures: DataFrame, value: str) -> DataFrame:
    """The state after a batch of later ``bouts`` (rated) and ``figures`` (fighter-bouts with ``value``).

    ``in_batch`` marks the fighters of its bouts.  Only they are rated again.
    """
    known = state.where("elo is not null").select("fighter", "elo", "bouts")
    rated = R.current_ratings(R.elo_history(bouts, start=known)).withColumn("in_batch", F.lit(True))
    sums = figures.groupBy("fighter").agg(F.sum(value).cast("double").alias("total"), F.count(value).alias("known"))
    rows = (state.withColumn("in_batch", F.lit(False)).unionByName(rated, allowMissingColumns=True)
            .unionByName(sums, allowMissingColumns=True))
    # A fighter has one row of each kind at most, and the newer rating has the later date.
    newest = F.max(F.when(F.col("elo").isNotNull(), F.struct("last_date", "in_batch", "elo", "bouts"))).alias("r")
    return (rows.groupBy("fighter").agg(newest, F.sum("total").alias("total"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"))
            .select("fighter", "r.elo", "r.bouts", "r.last_date", "total", "known", F.coalesce("r.in_batch", F.lit(False)).alias("in_batch")))


def contents(rows: DataFrame, batch: str) -> dict:
    """A digest of the rows of each batch, whatever their order."""
    key = F.xxhash64(*(c for c in rows.columns if c != batch)).cast("decimal(38,0)")
    return {r[0]: f"{r[1]} {r[2]}" for r in rows.groupBy(batch).agg(F.count("*"), F.sum(key)).collect()}


def versions(store: StageStore, bouts: DataFrame, figures: DataFrame, batches: Iterable, batch: str, value: str) -> list[tuple]:
    """``(batch, state after it)`` for each of ``batches``, oldest first; only new batches are computed."""
    digests = [contents(rows, batch) for rows in (bouts, figures)]
    state, name, out = store.spark.createDataFrame([], STATE), "", []
    for b in batches:
        name = hashlib.sha1(repr((name, b, value, *(d.get(b) for d in digests))).encode()).hexdigest()[:16]
        mine = [rows.where(F.col(batch) == b).drop(batch) for rows in (bouts, figures)]
        state = store.get(f"fighter_state/{name}", lambda: apply_batch(state, *mine, value))
        out.append((b, state))
    return out

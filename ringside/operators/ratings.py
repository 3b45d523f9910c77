"""Sequential Elo ratings over bouts in date order.

Each bout couples two fighters' states, and one fighter can take part in a
large share of all bouts, so the dependency chain is as long as that
fighter's career: no window or grouping expresses it, and no exact method
runs it in fewer sequential steps.  The bouts are therefore sorted once by
``(date, event, bout)`` with a distributed range sort and cut into runs of
at most ``slice_rows`` bouts; a busy day or event is cut like any other run.
Slice ``k`` streams in that order through one Python task, behind the current
ratings of only the fighters it involves, which are all that the task holds;
the updated ratings are merged into the state table, which is written to the
checkpoint folder before the next slice.  A slice is bounded by
``slice_rows``, the state by the number of fighters; neither passes through
the driver.
"""

from __future__ import annotations

import math
import os
import sys
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.session import work_dir

# Ship the fold with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1000.0

HISTORY_SCHEMA = ("kind string, event string, bout string, date date, fighter_red string, "
                  "fighter_blue string, outcome int, elo_red double, elo_blue double, bouts_red int, "
                  "bouts_blue int, elo_red_after double, elo_blue_after double")
STATE_SCHEMA = "fighter string, elo double, bouts int"


def k_factor(m: int) -> float:
    """K for a bout whose less experienced fighter has ``m`` earlier bouts."""
    return 20.0 if m > 15 else 100.0 - (20.0 * m) ** 0.75


def expected_score(elo_red: float, elo_blue: float) -> float:
    """Red's expected score against blue."""
    return 1.0 / (1.0 + 10.0 ** ((elo_blue - elo_red) / 400.0))


def expected_column(elo_red, elo_blue):
    """:func:`expected_score` as a Spark column expression."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (elo_blue - elo_red) / F.lit(400.0)))


def fold_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold one time slice: emit pre-bout ratings and the updated ratings of its fighters.

    The fighters' earlier ratings come first, as ``fighter_red, elo, bouts`` without a ``_pos``, then the bouts in order.
    """
    ratings: dict[str, tuple[float, int]] = {}
    for batch in batches:
        known = batch.filter(pc.is_null(batch["_pos"]))
        ratings.update(zip(known["fighter_red"].to_pylist(), zip(known["elo"].to_pylist(), known["bouts"].to_pylist())))
        bouts = batch.filter(pc.is_valid(batch["_pos"]))
        rated = []
        for red, blue, outcome in zip(*(bouts[c].to_pylist() for c in ("fighter_red", "fighter_blue", "outcome"))):
            er, nr = ratings.get(red, (START_RATING, 0))
            eb, nb = ratings.get(blue, (START_RATING, 0))
            gain = k_factor(min(nr, nb)) * (outcome - expected_score(er, eb))
            rated.append((er, eb, nr, nb, er + gain, eb - gain))
            ratings[red] = (er + gain, nr + 1)
            ratings[blue] = (eb - gain, nb + 1)
        if rated:
            columns = ["event", "bout", "date", "fighter_red", "fighter_blue", "outcome"]
            yield _history(kind=["bout"] * len(rated), **{c: bouts[c] for c in columns}, **dict(zip(_RATED, zip(*rated))))
    names = iter(ratings)
    while part := list(islice(names, 10_000)):
        elo, bouts = zip(*(ratings[f] for f in part))
        yield _history(kind=["state"] * len(part), fighter_red=part, elo_red=elo, bouts_red=bouts)


_RATED = ["elo_red", "elo_blue", "bouts_red", "bouts_blue", "elo_red_after", "elo_blue_after"]
_KINDS = {"string": pa.string(), "date": pa.date32(), "int": pa.int32(), "double": pa.float64()}


def _history(**columns) -> pa.RecordBatch:
    """A batch of ``HISTORY_SCHEMA``; columns that aren't given are null."""
    schema = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, HISTORY_SCHEMA.split(", "))])
    n = len(columns["kind"])
    return pa.RecordBatch.from_arrays([x if isinstance(x := columns.get(f.name), pa.Array) else
                                       pa.nulls(n, f.type) if x is None else pa.array(x, f.type) for f in schema], schema=schema)


def _id_ranges(ordered: DataFrame, slice_rows: int) -> list[tuple[int, int]]:
    """Consecutive ``_pos`` ranges of at most ``slice_rows`` bouts each.

    ``_pos`` comes from ``monotonically_increasing_id`` after a global sort:
    each partition holds consecutive ids from a base that grows with the
    partition index.  Only one row per partition (base and count) reaches the
    driver, so a day or an event holding a large share of all bouts is cut
    like any other run of rows.
    """
    parts = (ordered.groupBy(F.shiftright("_pos", 33).alias("_p"))
             .agg(F.min("_pos").alias("_lo"), F.count(F.lit(1)).alias("_n"))
             .orderBy("_p").collect())
    # No ids lie between partitions, so a range may span several of them
    # and still holds exactly the rows counted for it.
    ranges: list[tuple[int, int]] = []
    lo, hi, acc = None, None, 0
    for row in parts:
        start, left = row["_lo"], row["_n"]
        while left > 0:
            take = min(left, slice_rows - acc)
            if lo is None:
                lo = start
            hi = start + take - 1
            acc += take
            start, left = start + take, left - take
            if acc == slice_rows:
                ranges.append((lo, hi))
                lo, acc = None, 0
    if lo is not None:
        ranges.append((lo, hi))
    return ranges


def elo_history(bouts: DataFrame, slice_rows: int = 500_000, start: DataFrame | None = None) -> DataFrame:
    """Pre-bout ``elo_red, elo_blue, bouts_red, bouts_blue`` and post-bout ratings per bout.

    ``bouts`` has ``event, bout, date, fighter_red, fighter_blue, outcome``
    (1 if red won), one row per bout, every row dated.  ``start`` has
    ``fighter, elo, bouts`` from before these bouts.
    """
    spark = bouts.sparkSession
    bouts = bouts.select("event", "bout", "date", "fighter_red", "fighter_blue", "outcome")
    root = os.path.join(work_dir(spark), "elo", uuid.uuid4().hex)
    # A distributed range sort fixes the fold order once; ids follow it.
    ordered_path = os.path.join(root, "ordered")
    (bouts.orderBy("date", "event", "bout").withColumn("_pos", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(ordered_path))
    ordered = spark.read.parquet(ordered_path)
    ranges = _id_ranges(ordered, slice_rows)
    state = start if start is not None else spark.createDataFrame([], STATE_SCHEMA)
    for k, (lo, hi) in enumerate(ranges):
        part = ordered.filter(F.col("_pos").between(lo, hi))
        names = part.select(F.col("fighter_red").alias("fighter")).union(
            part.select(F.col("fighter_blue").alias("fighter"))).distinct()
        held = state.join(names, "fighter", "left_semi").withColumnRenamed("fighter", "fighter_red")
        out = (part.unionByName(held, allowMissingColumns=True).repartition(1).sortWithinPartitions(F.asc_nulls_first("_pos"))
               .mapInArrow(fold_slice, HISTORY_SCHEMA))
        out.write.mode("overwrite").parquet(os.path.join(root, f"slice={k}"))
        done = spark.read.parquet(os.path.join(root, f"slice={k}"))
        if k == len(ranges) - 1:
            break
        updated = done.filter(F.col("kind") == "state").select(
            F.col("fighter_red").alias("fighter"), F.col("elo_red").alias("elo"), F.col("bouts_red").alias("bouts"))
        merged = state.join(updated.select("fighter"), "fighter", "left_anti").unionByName(updated)
        merged.write.mode("overwrite").parquet(os.path.join(root, f"state={k}"))
        state = spark.read.parquet(os.path.join(root, f"state={k}"))
    slices = [os.path.join(root, f"slice={k}") for k in range(len(ranges))]
    hist = spark.read.parquet(*slices) if slices else spark.createDataFrame([], HISTORY_SCHEMA)
    return hist.filter(F.col("kind") == "bout").drop("kind")


def rating_events(history: DataFrame) -> DataFrame:
    """One row per fighter and bout with the rating and bout count after it."""
    sides = F.array(
        F.struct(F.col("fighter_red").alias("fighter"), F.col("elo_red_after").alias("elo"),
                 (F.col("bouts_red") + 1).alias("bouts")),
        F.struct(F.col("fighter_blue").alias("fighter"), F.col("elo_blue_after").alias("elo"),
                 (F.col("bouts_blue") + 1).alias("bouts")))
    return history.select("event", "bout", "date", F.inline(sides))


def current_ratings(history: DataFrame) -> DataFrame:
    """Each fighter's rating after their latest bout, bout count and last date."""
    last = F.max_by(F.struct("elo", "bouts", "date"), F.struct("date", "event", "bout"))
    return (rating_events(history).groupBy("fighter").agg(last.alias("_l"))
            .select("fighter", "_l.elo", F.col("_l.bouts").cast("int").alias("bouts"),
                    F.col("_l.date").alias("last_date")))


def ratings_as_of(requests: DataFrame, history: DataFrame, who: str, date_col: str = "date") -> DataFrame:
    """For each request row, ``who``'s rating and count after their last bout before ``date_col``.

    Rating events are first reduced to one row per fighter and day, so a
    prolific fighter contributes at most one row per calendar day to the
    as-of join.  Requests need a unique ``_rid``.  Fighters with no earlier
    bout get the starting rating and 0 bouts.
    """
    ev = rating_events(history)
    daily = ev.groupBy("fighter", "date").agg(
        F.max_by(F.struct("elo", "bouts"), F.struct("event", "bout")).alias("_s"))
    req = requests.select("_rid", F.col(who).alias("_who"), F.col(date_col).alias("_at"))
    j = req.join(daily, (req["_who"] == daily["fighter"]) & (daily["date"] < req["_at"]), "left")
    best = j.groupBy("_rid").agg(F.max_by("_s", "date").alias("_s"))
    return best.select("_rid", F.coalesce(F.col("_s.elo"), F.lit(START_RATING)).alias("elo"),
                       F.coalesce(F.col("_s.bouts"), F.lit(0)).cast("int").alias("bouts"))


def mirror(pairs: DataFrame, red_cols: list[str], blue_cols: list[str], diffs: list[str],
           label: str = "outcome") -> DataFrame:
    """Double each row: orientation 0 as is, 1 with corners swapped and the label flipped.

    ``red_cols[i]`` and ``blue_cols[i]`` swap; each ``d`` in ``diffs`` is
    recomputed as ``d_red - d_blue`` of the orientation and named
    ``d_direct_difference``.
    """
    o = F.col("orientation") == 1
    swapped = {}
    for r, b in zip(red_cols, blue_cols):
        swapped[r] = F.when(o, F.col(b)).otherwise(F.col(r))
        swapped[b] = F.when(o, F.col(r)).otherwise(F.col(b))
    out = pairs.withColumn("orientation", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns(swapped)
    out = out.withColumn(label, F.when(o, 1 - F.col(label)).otherwise(F.col(label)))
    return out.withColumns({f"{d}_direct_difference": F.col(f"{d}_red") - F.col(f"{d}_blue") for d in diffs})


def rank_by_hash(df: DataFrame, key: list[str], seed: int, buckets: int = 4096) -> DataFrame:
    """Add ``_h`` (a seeded hash of the key) and ``_rank``, its 0-based global rank.

    The rank is computed without a global sort into one task: rows are split
    into hash buckets (uniform, so balanced), ranked within a bucket, and
    offset by the sizes of lower buckets (a table of ``buckets`` rows).
    """
    h = F.xxhash64(*key, F.lit(seed))
    df = df.withColumn("_h", h).withColumn("_b", F.floor((F.col("_h").cast("double") + 2.0 ** 63) / 2.0 ** 64 * buckets))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *key)) - 1
    ranked = df.withColumn("_in", within)
    sizes = df.groupBy("_b").count()
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("count").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count")
    return ranked.join(offsets, "_b").withColumn("_rank", F.col("_off") + F.col("_in")).drop("_b", "_in", "_off")


def random_holdout(df: DataFrame, key: list[str], share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: a seeded, shuffled holdout of exactly ``ceil(share * n)`` rows as ``'test'``.

    Rows are ordered by a seeded hash of ``key`` (see :func:`rank_by_hash`),
    so the split is reproducible for a seed and spread over the whole table;
    one row per key is expected.
    """
    n = df.count()
    cut = math.ceil(share * n - 1e-9)
    ranked = rank_by_hash(df, key, seed)
    split = F.when(F.col("_rank") < F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_rank")

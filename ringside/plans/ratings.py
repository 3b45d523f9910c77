"""Rating jobs: Elo history, current and as-of ratings, mirrored rows and splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringside.functions.stats import guarded_corr
from ringside.operators import ratings as R
from ringside.plans.inputs import Inputs
from ringside.plans.sql_common import BOUTS_CTE, CARDS_CTE

# Reference SQL for the rated bouts, in the order the Elo fold takes them: every
# round format, repeats once, ambiguous keys dropped, dated cards only.
_RATED = f"""{CARDS_CTE}, {BOUTS_CTE},
rb AS (
  SELECT ub.event, ub.bout, cards.date, r.fighter AS fighter_red, b.fighter AS fighter_blue,
         CASE WHEN ub.outcome_pair LIKE 'W%' THEN 1 ELSE 0 END AS outcome
  FROM ub JOIN cards USING (event)
  JOIN sides r ON r.event = ub.event AND r.bout = ub.bout AND r.corner = 1
  JOIN sides b ON b.event = ub.event AND b.bout = ub.bout AND b.corner = 2
  WHERE cards.date IS NOT NULL)"""

RATED_BOUTS_SQL = f"""WITH {_RATED} SELECT * FROM rb ORDER BY date, event, bout"""

# The last quarter (rounded up) of the bouts in time order is the test set.
TAIL_SPLIT_SQL = f"""WITH {_RATED},
o AS (SELECT event, bout, date, CAST(row_number() OVER (ORDER BY date, event, bout) AS BIGINT) AS position,
             COUNT(*) OVER () AS n FROM rb)
SELECT event, bout, date, position, CASE WHEN position > n - ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split
FROM o"""

# Cut at the date of the bout at zero-based position floor(0.85 n) in date order.
DATE_QUANTILE_SPLIT_SQL = f"""WITH {_RATED},
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM rb),
cut AS (SELECT MIN(date) AS cut FROM d WHERE i = (SELECT floor(0.85 * COUNT(*)) FROM rb))
SELECT event, bout, date, CASE WHEN date < (SELECT cut FROM cut) THEN 'train' ELSE 'test' END AS split FROM rb"""

ELO_COLUMNS = ["event", "bout", "date", "fighter_red", "fighter_blue", "outcome", "elo_red", "elo_blue",
               "bouts_red", "bouts_blue"]


def elo_of(i: Inputs) -> DataFrame:
    return R.elo_history(i.rated_bouts())


def elo_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-bout Elo ratings and bout counts of both corners, in date order."""
    return elo_of(Inputs(spark, source_dir)).select(*ELO_COLUMNS)


def current_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fighter's rating after their latest bout, bout count and last date."""
    return R.current_ratings(elo_of(Inputs(spark, source_dir)))


def upcoming_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current Elo of both corners of announced bouts and red's expected score."""
    i = Inputs(spark, source_dir)
    hist = elo_of(i)
    up = i.raw("upcoming_bouts").select(
        "date", "fighter_red", "fighter_blue").withColumn("_rid", F.monotonically_increasing_id())
    up = up.withColumns({"_red": F.regexp_replace("fighter_red", r"^[ \t]+|[ \t]+$", ""),
                         "_blue": F.regexp_replace("fighter_blue", r"^[ \t]+|[ \t]+$", "")})
    red = R.ratings_as_of(up, hist, "_red").select("_rid", F.col("elo").alias("elo_red"),
                                                   F.col("bouts").alias("bouts_red"))
    blue = R.ratings_as_of(up, hist, "_blue").select("_rid", F.col("elo").alias("elo_blue"),
                                                     F.col("bouts").alias("bouts_blue"))
    out = up.join(red, "_rid").join(blue, "_rid")
    return out.select("date", "fighter_red", "fighter_blue", "elo_red", "elo_blue", "bouts_red", "bouts_blue",
                      R.expected_column(F.col("elo_red"), F.col("elo_blue")).alias("expected_red"))


def mirrored(hist: DataFrame) -> DataFrame:
    out = R.mirror(hist, ["fighter_red", "elo_red", "bouts_red"], ["fighter_blue", "elo_blue", "bouts_blue"], ["elo"])
    return out


def mirror_matchups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated bouts doubled with a corner-swapped copy; the label flips on the copy."""
    out = mirrored(elo_of(Inputs(spark, source_dir)))
    return out.select("event", "bout", "orientation", "date", "fighter_red", "fighter_blue", "elo_red", "elo_blue",
                      "bouts_red", "bouts_blue", "elo_direct_difference", "outcome")


def quantile_cut(bouts: DataFrame, share: float = 0.85):
    """Date at zero-based position ``floor(share * n)`` of the sorted bout dates.

    Works on per-day counts (one row per calendar day), so only the cut
    date reaches the driver.
    """
    per_day = bouts.groupBy("date").agg(F.count(F.lit(1)).alias("_c"))
    n = per_day.agg(F.sum("_c")).first()[0] or 0
    if n == 0:
        return None
    pos = math.floor(share * n)
    cum = per_day.withColumn("_cum", F.sum("_c").over(Window.orderBy("date")))
    row = cum.filter(F.col("_cum") > pos).agg(F.min("date")).first()
    return row[0]


def with_quantile_split(bouts: DataFrame, share: float = 0.85) -> DataFrame:
    cut = quantile_cut(bouts, share)
    split = F.when(F.col("date") < F.lit(cut), F.lit("train")).otherwise(F.lit("test")) if cut else F.lit("test")
    return bouts.withColumn("split", split)


def date_quantile_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bouts dated before the 85th-percentile bout date train; the rest test."""
    bouts = Inputs(spark, source_dir).rated_bouts()
    return with_quantile_split(bouts).select("event", "bout", "date", "split")


def positions(bouts: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based rank in (date, event, bout) order, without a global window.

    Rows are ranked within their day and offset by the counts of earlier days.
    """
    ranked = bouts.withColumn("_r", F.row_number().over(Window.partitionBy("date").orderBy("event", "bout")))
    per_day = bouts.groupBy("date").agg(F.count(F.lit(1)).alias("_c"))
    per_day = per_day.withColumn("_base", F.coalesce(F.sum("_c").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranked.join(per_day.select("date", "_base"), "date").withColumn(
        "position", (F.col("_base") + F.col("_r")).cast("long")).drop("_r", "_base")


def tail_split(spark: SparkSession, source_dir: str, test_share: float = 0.25) -> DataFrame:
    """The last quarter of bouts in time order test; the rest train."""
    bouts = positions(Inputs(spark, source_dir).rated_bouts())
    n = bouts.count()
    first_test = n - math.ceil(test_share * n) + 1
    return bouts.select("event", "bout", "date", "position",
                        F.when(F.col("position") >= first_test, "test").otherwise("train").alias("split"))


def fold_column(k: int = 5, seed: int = 42):
    """Seeded fold of a bout from its (event, bout) key only."""
    return F.pmod(F.xxhash64("event", "bout", F.lit(seed)), F.lit(k)).cast("int")


def hash_folds(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds per bout, shared by both orientations; fold 0 is the holdout."""
    bouts = Inputs(spark, source_dir).rated_bouts()
    rows = bouts.select("event", "bout", F.explode(F.array(F.lit(0), F.lit(1))).alias("orientation"))
    return rows.select("event", "bout", "orientation", fold_column(k, seed).alias("fold"),
                       (fold_column(k, seed) == 0).cast("int").alias("holdout"))


def random_holdout(spark: SparkSession, source_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """A seeded, shuffled holdout of a fifth of the rated bouts, as an alternative to time-ordered splits."""
    bouts = Inputs(spark, source_dir).rated_bouts().select("event", "bout", "date")
    return R.random_holdout(bouts, ["event", "bout"], share, seed).select("event", "bout", "date", "split")


def rebalance_corners(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """Swap corners on a seeded share of red wins so that labels balance without doubling rows."""
    rows = elo_of(Inputs(spark, source_dir)).select(
        "event", "bout", "fighter_red", "fighter_blue", "elo_red", "elo_blue", "outcome")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0
    # The whole part of (pos / n - 0.5) * pos, in integers.
    flips = (2 * pos - n) * pos // (2 * n) if 2 * pos > n else 0
    ranked = R.rank_by_hash(rows.filter(F.col("outcome") == 1), ["event", "bout"], seed)
    chosen = ranked.filter(F.col("_rank") < flips).select("event", "bout", F.lit(1).alias("flipped"))
    out = rows.join(chosen, ["event", "bout"], "left").withColumn("flipped", F.coalesce("flipped", F.lit(0)))
    f = F.col("flipped") == 1
    return out.select(
        "event", "bout",
        F.when(f, F.col("fighter_blue")).otherwise(F.col("fighter_red")).alias("fighter_red"),
        F.when(f, F.col("fighter_red")).otherwise(F.col("fighter_blue")).alias("fighter_blue"),
        F.when(f, F.col("elo_blue")).otherwise(F.col("elo_red")).alias("elo_red"),
        F.when(f, F.col("elo_red")).otherwise(F.col("elo_blue")).alias("elo_blue"),
        F.when(f, F.lit(0)).otherwise(F.col("outcome")).alias("outcome"), "flipped")


def label_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of pre-fight rating features with the outcome, guarded against constants."""
    rows = elo_of(Inputs(spark, source_dir)).withColumns({
        "elo_direct_difference": F.col("elo_red") - F.col("elo_blue"),
        "bouts_direct_difference": (F.col("bouts_red") - F.col("bouts_blue")).cast("double")})
    feats = ["elo_direct_difference", "bouts_direct_difference", "elo_red", "elo_blue"]
    long = rows.select("outcome", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in feats])))
    both = F.col("x").isNotNull() & F.col("outcome").isNotNull()
    g = long.groupBy("feature").agg(F.count_if(both).alias("n"),
                                    guarded_corr(F.col("outcome").cast("double"), F.col("x")).alias("r"))
    return g.select("feature", "n", F.when(F.col("n") >= 2, F.col("r")).alias("r"))

"""Fighter history jobs: roll-ups, rest days, point-in-time means and progressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import clean as C
from ringside.operators import fights as FT
from ringside.operators import history as H
from ringside.plans.inputs import Inputs
from ringside.plans.sql_common import BOUTS_CTE, CARDS_CTE, DATED_BOUTS_CTE, ROUNDS_CTE, TYPED_ROUNDS_CTE
from ringside.sources.stages import StageStore

FIGHTER_BOUT = ["event", "bout", "fighter"]


def fighter_bout_stage(i: Inputs) -> DataFrame:
    """Fighter-bout totals and trends of every round measure, the opponent's totals, card date, result and rest days.

    Repeated rounds are combined before they are shuffled.  All that is known
    of a fighter-bout is joined while its row is narrow; the figures of the
    rounds are added last, and later stages only read them.
    """
    rounds = i.rounds()
    sides = FT.enrich_fights(rounds.select(*FIGHTER_BOUT).distinct(), i.cards(), FT.result_sides(i.results(formats=None)))
    rest = H.days_since_last(sides.filter(F.col("date").isNotNull()).select(*FIGHTER_BOUT, "date"))
    sides = sides.join(rest.select(*FIGHTER_BOUT, "days_since_last_fight"), FIGHTER_BOUT, "left")
    return FT.roll_up(rounds, sides, C.ROUND_MEASURES)


def fighter_bouts(i: Inputs, store: StageStore) -> DataFrame:
    """The fighter-bout stage, saved once for all jobs over the same inputs."""
    return store.get("fighter_bouts", lambda: fighter_bout_stage(i))


def fighter_bout_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fighter-bout totals with trends, card date, result and duration, saved as a stage."""
    df = fighter_bouts(Inputs(spark, source_dir), StageStore.for_inputs(spark, source_dir))
    return df.select(*FIGHTER_BOUT, "date", "sig_str", "total_str_att", "sig_str_trend",
                     "total_str_att_trend", "outcome", "method", "round", "last_round_time", "total_time")


# The statistics of a fighter-bout that get a mean and a progression over earlier bouts.
STATISTICS = ([f"{m}{kind}{trend}" for trend in ("", "_trend") for kind in ("", "_allowed") for m in C.ROUND_MEASURES]
              + [f"{m}_diff" for m in C.ROUND_MEASURES]
              + [f"{m}{kind}_per_min" for kind in ("", "_allowed") for m in C.ROUND_MEASURES]
              + [f"{m}{kind}_accuracy" for kind in ("", "_allowed") for m in C.PAIRED_MEASURES]
              + ["round", "last_round_time", "total_time", "days_since_last_fight"])


def engineered_stats(bouts: DataFrame) -> DataFrame:
    """The fighter-bout stage with differentials, per-minute rates and accuracies."""
    df = FT.differentials(bouts, C.ROUND_MEASURES)
    own_and_allowed = C.ROUND_MEASURES + [f"{m}_allowed" for m in C.ROUND_MEASURES]
    df = FT.per_minute(df, own_and_allowed)
    return FT.accuracies(df, C.PAIRED_MEASURES)


def engineered(i: Inputs, store: StageStore) -> DataFrame:
    """The engineered stage, saved once for all jobs over the same inputs."""
    return store.get("engineered", lambda: engineered_stats(fighter_bouts(i, store)))


def fight_engineered_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engineered fighter-bout stage, built on the saved fighter-bout stage when present."""
    i = Inputs(spark, source_dir)
    store = StageStore.for_inputs(spark, source_dir)
    eng = engineered(i, store)
    return eng.select(*FIGHTER_BOUT, "date", "sig_str_diff", "sig_str_per_min", "sig_str_allowed_per_min",
                      "sig_str_accuracy", "sig_str_allowed_accuracy", "days_since_last_fight")


def days_since_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each fighter's previous dated bout."""
    fb = Inputs(spark, source_dir).dated_fighter_bouts([])
    return H.days_since_last(fb).select(*FIGHTER_BOUT, "date", "days_since_last_fight")


def prior_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Means of significant strikes and rest days over strictly earlier days."""
    fb = Inputs(spark, source_dir).dated_fighter_bouts(["sig_str"])
    return H.point_in_time(fb, ["sig_str"]).select(*FIGHTER_BOUT, "date", "sig_str_mean", "rest_mean")


def prior_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slope of significant strikes on bout number over strictly earlier days."""
    fb = Inputs(spark, source_dir).dated_fighter_bouts(["sig_str"])
    out = H.point_in_time(fb, [], progression=["sig_str"], rest=False)
    return out.select(*FIGHTER_BOUT, "date", "sig_str_progression")


def career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-career bouts, mean and progression of significant strikes per fighter."""
    fb = Inputs(spark, source_dir).dated_fighter_bouts(["sig_str"])
    return H.career_summary(fb, ["sig_str"]).select("fighter", "bouts", "sig_str_mean",
                                                    "sig_str_progression", "last_date")


def latest_fight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fighter's most recent dated bout with its significant strikes."""
    fb = Inputs(spark, source_dir).dated_fighter_bouts(["sig_str"])
    return H.latest_per_key(fb, "fighter", ["date", "event", "bout"], ["event", "bout", "date", "sig_str"])


def striking_rates_source(i: Inputs) -> DataFrame:
    """Per dated fighter-bout: significant strikes per minute as ``rate``."""
    fb = i.dated_fighter_bouts(["sig_str"])
    times = FT.result_sides(i.results(formats=None)).select(*FIGHTER_BOUT, "total_time")
    fb = FT.per_minute(fb.join(times, FIGHTER_BOUT, "left"), ["sig_str"])
    return fb.select(*FIGHTER_BOUT, "date", F.col("sig_str_per_min").alias("rate"))


def striking_rates(i: Inputs) -> DataFrame:
    """Per dated fighter-bout: earlier mean of significant strikes per minute."""
    pit = H.point_in_time(striking_rates_source(i), ["rate"], rest=False)
    return pit.select(*FIGHTER_BOUT, "date", "rate_mean")


def striking_rate_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dated bout, both corners' earlier strike rates per minute and their difference."""
    i = Inputs(spark, source_dir)
    rates = striking_rates(i)
    bouts = C.bout_pairs(C.typed_bouts(i.raw("bout_results"), None))
    dates = i.cards().select("event", "date").filter(F.col("date").isNotNull())
    bouts = bouts.join(dates, "event").select("event", "bout", "date", "fighter_red", "fighter_blue")
    # One join on the bout brings both corners' rows; picking each corner's
    # rate by name then groups on the join's own partitioning (no shuffle).
    side = F.col("fighter")
    out = (bouts.join(rates.select("event", "bout", "fighter", "rate_mean"), ["event", "bout"], "left")
           .groupBy("event", "bout", "date", "fighter_red", "fighter_blue")
           .agg(F.max(F.when(side == F.col("fighter_red"), F.col("rate_mean"))).alias("rate_mean_red"),
                F.max(F.when(side == F.col("fighter_blue"), F.col("rate_mean"))).alias("rate_mean_blue")))
    return out.select("event", "bout", "date", "fighter_red", "fighter_blue", "rate_mean_red", "rate_mean_blue",
                      (F.col("rate_mean_red") - F.col("rate_mean_blue")).alias("rate_direct_difference"))


def complete_bouts_of(i: Inputs) -> DataFrame:
    fb = i.rounds().select("event", "bout", "fighter").distinct()
    g = fb.groupBy("event", "bout").agg(F.count(F.lit(1)).alias("_n"), F.min("fighter").alias("fighter_a"),
                                        F.max("fighter").alias("fighter_b"))
    return g.filter("_n = 2").select("event", "bout", "fighter_a", "fighter_b")


def complete_bouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bouts whose round statistics name exactly two fighters."""
    return complete_bouts_of(Inputs(spark, source_dir))


def exclude_debuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete dated bouts in which both fighters had fought before (same day counts)."""
    i = Inputs(spark, source_dir)
    rest = H.days_since_last(i.dated_fighter_bouts([])).select(*FIGHTER_BOUT, "days_since_last_fight")
    bouts = complete_bouts_of(i)
    a = rest.select("event", "bout", F.col("fighter").alias("fighter_a"), F.col("days_since_last_fight").alias("_ra"))
    b = rest.select("event", "bout", F.col("fighter").alias("fighter_b"), F.col("days_since_last_fight").alias("_rb"))
    out = bouts.join(a, ["event", "bout", "fighter_a"]).join(b, ["event", "bout", "fighter_b"])
    return out.filter(F.col("_ra").isNotNull() & F.col("_rb").isNotNull()).select(
        "event", "bout", "fighter_a", "fighter_b")


def stamina(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fighter's mean within-bout trend of total strikes attempted."""
    fb = Inputs(spark, source_dir).fighter_bouts(["total_str_att"], ["total_str_att"])
    return fb.groupBy("fighter").agg(F.count(F.lit(1)).alias("bouts"),
                                     F.avg("total_str_att_trend").alias("stamina"))


def chronological_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fighter-bouts in fighter and time order with a per-fighter sequence, exported as CSV.

    The sequence is numbered within (fighter, date) groups plus the count of
    the fighter's earlier dates, so no window spans a whole fighter history.
    """
    from ringside.sources.raw import write_csv

    i = Inputs(spark, source_dir)
    fb = FT.enrich_fights(i.fighter_bouts(["sig_str"]), i.cards())
    seq = H.sequence_numbers(fb)
    out = seq.select("fighter", "seq", "event", "bout", "date", "sig_str")
    store = StageStore.for_inputs(spark, source_dir, fresh=True)
    write_csv(out.orderBy("fighter", "seq"), store.path("chronological_csv"))
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)


DAYS_SINCE_LAST_SQL = f"""WITH {DATED_BOUTS_CTE}
SELECT event, bout, fighter, date,
       CAST(date_diff('day', lag(date) OVER (PARTITION BY fighter ORDER BY date, event, bout), date) AS INTEGER)
         AS days_since_last_fight
FROM dfb"""

PRIOR_MEANS_SQL = f"""WITH {DATED_BOUTS_CTE}
SELECT a.event, a.bout, a.fighter, a.date, AVG(b.sig_str) AS sig_str_mean, AVG(b.rest) AS rest_mean
FROM o a LEFT JOIN o b ON a.fighter = b.fighter AND b.date < a.date
GROUP BY a.event, a.bout, a.fighter, a.date"""

PRIOR_PROGRESSION_SQL = f"""WITH {DATED_BOUTS_CTE}
SELECT a.event, a.bout, a.fighter, a.date,
       CASE WHEN COUNT(b.i) - COUNT(b.sig_str) > 0 THEN NULL WHEN COUNT(b.i) < 2 THEN 0.0
            ELSE regr_slope(b.sig_str, b.i) END AS sig_str_progression
FROM o a LEFT JOIN o b ON a.fighter = b.fighter AND b.date < a.date
GROUP BY a.event, a.bout, a.fighter, a.date"""

CAREER_SUMMARY_SQL = f"""WITH {DATED_BOUTS_CTE}
SELECT fighter, COUNT(*) AS bouts, AVG(sig_str) AS sig_str_mean,
       CASE WHEN COUNT(*) - COUNT(sig_str) > 0 THEN NULL WHEN COUNT(*) < 2 THEN 0.0
            ELSE regr_slope(sig_str, i) END AS sig_str_progression,
       MAX(date) AS last_date
FROM o GROUP BY fighter"""

LATEST_FIGHT_SQL = f"""WITH {DATED_BOUTS_CTE}
SELECT fighter, event, bout, date, sig_str FROM o
QUALIFY row_number() OVER (PARTITION BY fighter ORDER BY date DESC, event DESC, bout DESC) = 1"""

COMPLETE_BOUTS_SQL = f"""WITH {ROUNDS_CTE}
SELECT event, bout, MIN(fighter) AS fighter_a, MAX(fighter) AS fighter_b
FROM (SELECT DISTINCT event, bout, fighter FROM rs) GROUP BY event, bout HAVING COUNT(*) = 2"""

STAMINA_SQL = f"""WITH {ROUNDS_CTE},
t AS (
  SELECT event, bout, fighter,
         CASE WHEN COUNT(total_str_att) = 1 THEN SUM(total_str_att) / 2.0
              WHEN COUNT(total_str_att) > 1 AND var_pop(CASE WHEN total_str_att IS NOT NULL THEN round END) > 0
              THEN regr_slope(total_str_att, round) END AS trend
  FROM rs GROUP BY ALL)
SELECT fighter, COUNT(*) AS bouts, AVG(trend) AS stamina FROM t GROUP BY fighter"""


def _trend_sql(m: str) -> str:
    return (f"CASE WHEN COUNT({m}) = 1 THEN SUM({m}) / 2 "
            f"WHEN COUNT({m}) > 1 AND regr_sxx({m}, round) > 0 THEN regr_slope({m}, round) END")


# Per fighter and bout of every format: result, final round, its time and the fight's total time.
_RESULT_SIDES = """res AS (
  SELECT s.event, s.bout, s.fighter, s.outcome, ub.method, ub.round, ub.time_sec AS last_round_time,
         (ub.round - 1) * 300 + ub.time_sec AS total_time
  FROM sides s JOIN ub ON s.event = ub.event AND s.bout = ub.bout)"""

FIGHTER_BOUT_TOTALS_SQL = f"""WITH {CARDS_CTE}, {TYPED_ROUNDS_CTE}, {BOUTS_CTE},
fb AS (SELECT event, bout, fighter, CAST(COALESCE(SUM(sig_str), 0) AS BIGINT) AS sig_str,
              CAST(COALESCE(SUM(total_str_att), 0) AS BIGINT) AS total_str_att,
              {_trend_sql('sig_str')} AS sig_str_trend, {_trend_sql('total_str_att')} AS total_str_att_trend
       FROM tr GROUP BY event, bout, fighter),
{_RESULT_SIDES}
SELECT fb.event, fb.bout, fb.fighter, cards.date, fb.sig_str, fb.total_str_att, fb.sig_str_trend,
       fb.total_str_att_trend, res.outcome, res.method, res.round, res.last_round_time, res.total_time
FROM fb LEFT JOIN cards ON cards.event = fb.event
LEFT JOIN res ON res.event = fb.event AND res.bout = fb.bout AND res.fighter = fb.fighter"""

STRIKING_RATE_COMPARISON_SQL = f"""WITH {DATED_BOUTS_CTE}, {BOUTS_CTE}, {_RESULT_SIDES},
rt AS (SELECT dfb.event, dfb.bout, dfb.fighter, dfb.date, dfb.sig_str / NULLIF(res.total_time, 0) * 60 AS rate
       FROM dfb LEFT JOIN res ON res.event = dfb.event AND res.bout = dfb.bout AND res.fighter = dfb.fighter),
pit AS (SELECT a.event, a.bout, a.fighter, AVG(b.rate) AS rate_mean
        FROM rt a LEFT JOIN rt b ON a.fighter = b.fighter AND b.date < a.date GROUP BY a.event, a.bout, a.fighter),
bouts AS (SELECT ub.event, ub.bout, cards.date, r.fighter AS fighter_red, b.fighter AS fighter_blue
          FROM ub JOIN cards ON cards.event = ub.event
          JOIN sides r ON r.event = ub.event AND r.bout = ub.bout AND r.corner = 1
          JOIN sides b ON b.event = ub.event AND b.bout = ub.bout AND b.corner = 2
          WHERE cards.date IS NOT NULL)
SELECT bouts.event, bouts.bout, bouts.date, bouts.fighter_red, bouts.fighter_blue, pr.rate_mean AS rate_mean_red,
       pb.rate_mean AS rate_mean_blue, pr.rate_mean - pb.rate_mean AS rate_direct_difference
FROM bouts
LEFT JOIN pit pr ON pr.event = bouts.event AND pr.bout = bouts.bout AND pr.fighter = bouts.fighter_red
LEFT JOIN pit pb ON pb.event = bouts.event AND pb.bout = bouts.bout AND pb.fighter = bouts.fighter_blue"""

EXCLUDE_DEBUTS_SQL = f"""WITH cb AS ({COMPLETE_BOUTS_SQL}), ds AS ({DAYS_SINCE_LAST_SQL})
SELECT cb.event, cb.bout, cb.fighter_a, cb.fighter_b FROM cb
JOIN ds a ON a.event = cb.event AND a.bout = cb.bout AND a.fighter = cb.fighter_a
JOIN ds b ON b.event = cb.event AND b.bout = cb.bout AND b.fighter = cb.fighter_b
WHERE a.days_since_last_fight IS NOT NULL AND b.days_since_last_fight IS NOT NULL"""

FIGHT_ENGINEERED_STATS_SQL = f"""WITH {CARDS_CTE}, {TYPED_ROUNDS_CTE}, {BOUTS_CTE}, {_RESULT_SIDES},
own AS (SELECT event, bout, fighter, COALESCE(SUM(sig_str), 0) AS sig_str, COALESCE(SUM(sig_str_att), 0) AS sig_str_att
        FROM tr GROUP BY event, bout, fighter),
ok AS (SELECT event, bout, round FROM tr GROUP BY ALL HAVING COUNT(*) = 2 AND COUNT(DISTINCT fighter) = 2),
allowed AS (
  SELECT a.event, a.bout, a.fighter, COALESCE(SUM(b.sig_str), 0) AS sig_str_allowed,
         COALESCE(SUM(b.sig_str_att), 0) AS sig_str_att_allowed
  FROM tr a
  JOIN ok ON ok.event = a.event AND ok.bout = a.bout AND ok.round IS NOT DISTINCT FROM a.round
  JOIN tr b ON b.event = a.event AND b.bout = a.bout AND b.round IS NOT DISTINCT FROM a.round AND b.fighter <> a.fighter
  GROUP BY a.event, a.bout, a.fighter),
base AS (
  SELECT own.event, own.bout, own.fighter, cards.date, own.sig_str, own.sig_str_att,
         COALESCE(allowed.sig_str_allowed, 0) AS sig_str_allowed,
         COALESCE(allowed.sig_str_att_allowed, 0) AS sig_str_att_allowed, res.total_time
  FROM own LEFT JOIN cards ON cards.event = own.event
  LEFT JOIN allowed ON allowed.event = own.event AND allowed.bout = own.bout AND allowed.fighter = own.fighter
  LEFT JOIN res ON res.event = own.event AND res.bout = own.bout AND res.fighter = own.fighter),
ds AS (SELECT event, bout, fighter,
              CAST(date_diff('day', lag(date) OVER (PARTITION BY fighter ORDER BY date, event, bout), date) AS INTEGER)
                AS days_since_last_fight
       FROM base WHERE date IS NOT NULL)
SELECT base.event, base.bout, base.fighter, base.date, CAST(base.sig_str - base.sig_str_allowed AS BIGINT) AS sig_str_diff,
       base.sig_str / NULLIF(base.total_time, 0) * 60 AS sig_str_per_min,
       base.sig_str_allowed / NULLIF(base.total_time, 0) * 60 AS sig_str_allowed_per_min,
       base.sig_str / NULLIF(base.sig_str_att, 0) AS sig_str_accuracy,
       base.sig_str_allowed / NULLIF(base.sig_str_att_allowed, 0) AS sig_str_allowed_accuracy,
       ds.days_since_last_fight
FROM base LEFT JOIN ds ON ds.event = base.event AND ds.bout = base.bout AND ds.fighter = base.fighter"""

CHRONOLOGICAL_EXPORT_SQL = f"""WITH {CARDS_CTE}, {ROUNDS_CTE},
fb AS (SELECT event, bout, fighter, CAST(COALESCE(SUM(sig_str), 0) AS BIGINT) AS sig_str FROM rs GROUP BY ALL)
SELECT fighter, CAST(row_number() OVER (PARTITION BY fighter ORDER BY cards.date NULLS LAST, fb.event, fb.bout) AS INTEGER)
         AS seq, fb.event, fb.bout, cards.date, fb.sig_str
FROM fb LEFT JOIN cards ON cards.event = fb.event"""

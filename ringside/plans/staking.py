"""Staking jobs over scored bouts, bookmaker lines and staking plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions.parse import implied_probability
from ringside.operators import clean as C
from ringside.operators import staking as S
from ringside.plans import sql_common as SQL
from ringside.plans.inputs import Inputs
from ringside.plans.ratings import RATED_BOUTS_SQL
from ringside.sources.raw import BOOKS

BOOK = "betonline"


def _scores(i: Inputs) -> DataFrame:
    return i.raw("model_scores")


def _lines(i: Inputs, book: str = BOOK) -> DataFrame:
    return C.clean_odds(i.raw("odds_lines"), book)


def symmetrize_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symmetric probabilities of both orientations of each scored bout."""
    out = S.symmetrize(_scores(Inputs(spark, source_dir)))
    return out.select("event", "bout", "fighter_red", "fighter_blue", "p", "winner")


def join_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bookmaker's prices of both sides for each scored orientation, listed direction only."""
    i = Inputs(spark, source_dir)
    out = S.join_odds(_scores(i), _lines(i))
    return out.select("event", "bout", "fighter_red", "fighter_blue", "date", "odds_red", "odds_blue")


def price_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implied probabilities of the quoted prices and the model's edge on each side."""
    i = Inputs(spark, source_dir)
    out = S.price_edges(S.join_odds(_scores(i), _lines(i)))
    return out.select("event", "bout", "fighter_red", "prediction", "q_red", "q_blue", "edge_red", "edge_blue")


def bets_of(i: Inputs) -> DataFrame:
    """Kelly bets per plan and scored orientation, on symmetric probabilities."""
    priced = S.price_edges(S.join_odds(S.symmetrize(_scores(i)), _lines(i)), prob="p")
    return S.select_bets(S.with_plans(priced, i.raw("staking_plans")))


def select_bets(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most one Kelly-sized bet per scored orientation and plan."""
    out = bets_of(Inputs(spark, source_dir))
    return out.select("plan_id", "event", "bout", "fighter_red", "side", "f", "stake", "payout")


def settle_bets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per unit of bankroll of each chosen bet (0 without a bet)."""
    out = S.settle(bets_of(Inputs(spark, source_dir)))
    return out.select("plan_id", "event", "bout", "fighter_red", "side", "won", "r")


def daily_curve(i: Inputs) -> DataFrame:
    settled = S.settle(bets_of(i)).filter(S.within_end())
    plans = i.raw("staking_plans")
    dates = _scores(i).select("date").distinct()
    periods = S.with_plans(dates, plans).filter(S.within_end()).select("plan_id", "date", "bankroll")
    return S.bankroll_by_date(settled, periods)


def backtest_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bankroll curve per staking plan, from an opening row to the last period or ruin."""
    return daily_curve(Inputs(spark, source_dir)).select("plan_id", "date", "bankroll", "bets")


def period_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return of each period of the daily curve per plan."""
    return S.period_returns(daily_curve(Inputs(spark, source_dir))).select("plan_id", "date", "bankroll", "ret")


def return_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final bankroll, ROI, mean and spread of period returns and Sharpe ratio per plan."""
    i = Inputs(spark, source_dir)
    rets = S.period_returns(daily_curve(i))
    return S.return_stats(rets, i.raw("staking_plans"))


def bankroll_by_bet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bankroll after every placed bet per plan."""
    i = Inputs(spark, source_dir)
    placed = S.settle(bets_of(i)).filter(F.col("side").isNotNull() & S.within_end())
    out = S.bankroll_by_bet(placed.select("plan_id", "date", "event", "bout", "fighter_red", "r"),
                            i.raw("staking_plans"))
    return out.select("plan_id", "seq", "event", "bout", "fighter_red", "bankroll")


def bet_tallies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins, losses and declined quoted bouts per plan with hit rate and share placed."""
    i = Inputs(spark, source_dir)
    return S.bet_tallies(S.settle(bets_of(i)).filter(S.within_end()), i.raw("staking_plans"))


def card_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per plan and card: total stake, expected return and expected ROI of the chosen bets."""
    return S.card_summary(bets_of(Inputs(spark, source_dir))).select(
        "plan_id", "event", "bets", "stake", "expected_return", "expected_roi")


def flat_stake_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash after staking 1% on red whenever the raw prediction picks red."""
    i = Inputs(spark, source_dir)
    return S.flat_stake_profit(S.price_edges(S.join_odds(_scores(i), _lines(i))))


def reliability_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prediction and observed share of red wins in ten probability bins."""
    return S.reliability_curve(_scores(Inputs(spark, source_dir)))


def prediction_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orientations whose rounded prediction, raw and symmetric, equals the outcome."""
    sym = S.symmetrize(_scores(Inputs(spark, source_dir)))
    raw_win = (F.col("prediction") > 0.5).cast("int")
    return sym.agg(F.count(F.lit(1)).alias("rows"),
                   F.avg((raw_win == F.col("outcome")).cast("double")).alias("accuracy"),
                   F.avg((F.col("winner") == F.col("outcome")).cast("double")).alias("symmetric_accuracy"))


def card_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implied probabilities, overround and margin-free red probability of announced bouts."""
    up = Inputs(spark, source_dir).raw("upcoming_bouts")
    q = up.select("date", "fighter_red", "fighter_blue", implied_probability("odds_red").alias("q_red"),
                  implied_probability("odds_blue").alias("q_blue"))
    return q.withColumns({"overround": F.col("q_red") + F.col("q_blue") - 1,
                          "fair_red": F.col("q_red") / (F.col("q_red") + F.col("q_blue"))})


def consensus_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean implied probability of each ordinary bet across all bookmakers."""
    return S.consensus(C.ordinary_lines(Inputs(spark, source_dir).raw("odds_lines")), BOOKS)


def bookmaker_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average overround per bookmaker over two-sided ordinary markets."""
    return S.bookmaker_margins(C.ordinary_lines(Inputs(spark, source_dir).raw("odds_lines")), BOOKS)


def market_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """What betting without a model earned at each bookmaker and price level: the bar for a staking plan."""
    i = Inputs(spark, source_dir)
    return S.market_baseline(C.ordinary_lines(i.raw("odds_lines")), i.rated_bouts(), BOOKS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PRICED = f"""ord AS (
  SELECT CASE WHEN regexp_full_match(card_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(card_date AS DATE) END
           AS card_date,
         {SQL.strip('fighter1')} AS fighter1, {SQL.strip('fighter2')} AS fighter2, {SQL.strip('bet')} AS bet,
         CASE WHEN isnan(betonline) THEN NULL ELSE betonline END AS price
  FROM (SELECT DISTINCT * FROM odds_lines) WHERE bet_type = 'Ordinary'),
mk AS (SELECT card_date, fighter1, fighter2, MAX(CASE WHEN bet = fighter1 THEN price END) AS p1,
              MAX(CASE WHEN bet = fighter2 THEN price END) AS p2 FROM ord GROUP BY ALL),
sc AS (SELECT s.*, mk.p1 AS odds_red, mk.p2 AS odds_blue FROM model_scores s LEFT JOIN mk
       ON mk.card_date = s.date AND mk.fighter1 = {SQL.strip('s.fighter_red')}
       AND mk.fighter2 = {SQL.strip('s.fighter_blue')}),
sym AS (SELECT a.*, CASE WHEN b.prediction IS NULL THEN a.prediction ELSE (a.prediction + 1 - b.prediction) / 2 END AS p
        FROM sc a LEFT JOIN model_scores b ON a.event = b.event AND a.bout = b.bout AND b.fighter_red = a.fighter_blue),
q AS (SELECT *, {SQL.implied('odds_red')} AS q_red, {SQL.implied('odds_blue')} AS q_blue FROM sym)"""

_BETS = f"""{_PRICED},
b1 AS (SELECT pl.plan_id, pl.threshold, pl.fraction, pl.bankroll AS plan_bankroll, pl.end_date, q.*,
              CASE WHEN q_red IS NOT NULL AND p - q_red >= threshold THEN 'red'
                   WHEN q_blue IS NOT NULL AND (1 - p) - q_blue >= threshold THEN 'blue' END AS side
       FROM q CROSS JOIN staking_plans pl),
b2 AS (SELECT *, CASE side WHEN 'red' THEN p WHEN 'blue' THEN 1 - p END AS big_p,
              CASE side WHEN 'red' THEN q_red WHEN 'blue' THEN q_blue END AS qq FROM b1),
bets AS (SELECT *, COALESCE(fraction * (big_p - qq) / (1 - qq), 0) AS f FROM b2),
settled AS (SELECT *, CASE side WHEN 'red' THEN CAST(outcome = 1 AS INTEGER) WHEN 'blue' THEN CAST(outcome = 0 AS INTEGER) END
                        AS won FROM bets),
ledger AS (SELECT *, CASE WHEN won = 1 THEN f * (1 / qq - 1) WHEN won = 0 THEN -f ELSE 0 END AS r FROM settled)"""

SYMMETRIZE_SCORES_SQL = f"""WITH {_PRICED}
SELECT event, bout, fighter_red, fighter_blue, p, CAST(p > 0.5 AS INTEGER) AS winner FROM q"""

JOIN_ODDS_SQL = f"""WITH {_PRICED}
SELECT event, bout, fighter_red, fighter_blue, date, odds_red, odds_blue FROM sc"""

PRICE_EDGES_SQL = f"""WITH {_PRICED}
SELECT event, bout, fighter_red, prediction, q_red, q_blue, prediction - q_red AS edge_red,
       (1 - prediction) - q_blue AS edge_blue FROM q"""

SELECT_BETS_SQL = f"""WITH {_BETS}
SELECT plan_id, event, bout, fighter_red, side, f, plan_bankroll * f AS stake,
       COALESCE(plan_bankroll * f / qq, 0) AS payout FROM bets"""

SETTLE_BETS_SQL = f"""WITH {_BETS}
SELECT plan_id, event, bout, fighter_red, side, won, r FROM ledger"""

CARD_SUMMARY_SQL = f"""WITH {_BETS}
SELECT plan_id, event, COUNT(side) AS bets, SUM(plan_bankroll * f) AS stake,
       COALESCE(SUM(CASE WHEN side IS NOT NULL THEN big_p * plan_bankroll * f / qq END), 0) AS expected_return,
       CASE WHEN SUM(plan_bankroll * f) = 0 THEN NULL
            ELSE (COALESCE(SUM(CASE WHEN side IS NOT NULL THEN big_p * plan_bankroll * f / qq END), 0)
                  / SUM(plan_bankroll * f) - 1) * 100 END AS expected_roi
FROM bets GROUP BY plan_id, event"""

BET_TALLIES_SQL = f"""WITH {_BETS}
, t AS (SELECT plan_id, COUNT(*) FILTER (WHERE won = 1) AS wins, COUNT(*) FILTER (WHERE won = 0) AS losses,
        COUNT(*) FILTER (WHERE (odds_red IS NOT NULL OR odds_blue IS NOT NULL) AND side IS NULL) AS not_placed,
        COUNT(*) FILTER (WHERE odds_red IS NOT NULL OR odds_blue IS NOT NULL) AS quoted
        FROM ledger WHERE end_date IS NULL OR date <= end_date GROUP BY plan_id)
SELECT plan_id, COALESCE(wins, 0) AS wins, COALESCE(losses, 0) AS losses, COALESCE(not_placed, 0) AS not_placed,
       CASE WHEN losses > 0 THEN wins / losses END AS win_loss_ratio,
       CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS hit_rate,
       CASE WHEN quoted > 0 THEN (wins + losses) / quoted END AS placed_share
FROM staking_plans LEFT JOIN t USING (plan_id)"""

BACKTEST_BY_DATE_SQL = f"""WITH {_BETS},
periods AS (SELECT pl.plan_id, pl.bankroll, d.date FROM (SELECT DISTINCT date FROM model_scores) d, staking_plans pl
            WHERE pl.end_date IS NULL OR d.date <= pl.end_date),
day AS (SELECT plan_id, date, SUM(r) AS sr, COUNT(side) AS bets FROM ledger GROUP BY ALL),
curve AS (SELECT p.plan_id, p.date, p.bankroll * product(1 + COALESCE(d.sr, 0)) OVER
                 (PARTITION BY p.plan_id ORDER BY p.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bankroll,
                 CAST(COALESCE(d.bets, 0) AS INTEGER) AS bets
          FROM periods p LEFT JOIN day d USING (plan_id, date)),
opening AS (SELECT plan_id, CAST(MIN(date) - 1 AS DATE) AS date, ANY_VALUE(bankroll) AS bankroll, 0 AS bets
            FROM periods GROUP BY plan_id),
allc AS (SELECT * FROM opening UNION ALL SELECT * FROM curve)
SELECT plan_id, date, bankroll, bets FROM allc
QUALIFY COALESCE(MAX(CASE WHEN bankroll <= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY plan_id ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0"""

FLAT_STAKE_PROFIT_SQL = f"""WITH {_PRICED}
SELECT COUNT(*) FILTER (WHERE prediction > 0.5 AND q_red IS NOT NULL) AS bets,
       1000 * COALESCE(product(CASE WHEN prediction > 0.5 AND q_red IS NOT NULL THEN
                 CASE WHEN outcome = 1 THEN 1 + 0.01 * (1 / q_red - 1) ELSE 0.99 END END), 1) AS final_cash
FROM q"""

RELIABILITY_CURVE_SQL = """SELECT CAST(greatest(ceil(prediction * 10) - 1, 0) AS INTEGER) AS bin, COUNT(*) AS rows,
       AVG(prediction) AS mean_prediction, AVG(outcome) AS fraction_positive
FROM model_scores GROUP BY 1"""

PREDICTION_ACCURACY_SQL = f"""WITH {_PRICED}
SELECT COUNT(*) AS rows, AVG(CAST(CAST(prediction > 0.5 AS INTEGER) = outcome AS DOUBLE)) AS accuracy,
       AVG(CAST(CAST(p > 0.5 AS INTEGER) = outcome AS DOUBLE)) AS symmetric_accuracy FROM q"""

CARD_PRICES_SQL = f"""SELECT date, fighter_red, fighter_blue, {SQL.implied('CAST(odds_red AS DOUBLE)')} AS q_red,
       {SQL.implied('CAST(odds_blue AS DOUBLE)')} AS q_blue,
       {SQL.implied('CAST(odds_red AS DOUBLE)')} + {SQL.implied('CAST(odds_blue AS DOUBLE)')} - 1 AS overround,
       {SQL.implied('CAST(odds_red AS DOUBLE)')} / ({SQL.implied('CAST(odds_red AS DOUBLE)')}
         + {SQL.implied('CAST(odds_blue AS DOUBLE)')}) AS fair_red
FROM upcoming_bouts"""

CONSENSUS_ODDS_SQL = f"""WITH ord AS (SELECT * FROM (SELECT DISTINCT * FROM odds_lines) WHERE bet_type = 'Ordinary')
SELECT CASE WHEN regexp_full_match(card_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(card_date AS DATE) END
         AS card_date,
       {SQL.strip('fighter1')} AS fighter1, {SQL.strip('fighter2')} AS fighter2, {SQL.strip('bet')} AS bet,
       CAST(({' + '.join(f"CASE WHEN {SQL.implied(b)} IS NULL THEN 0 ELSE 1 END" for b in BOOKS)}) AS INTEGER) AS books,
       ({' + '.join(f"COALESCE({SQL.implied(b)}, 0)" for b in BOOKS)})
         / NULLIF({' + '.join(f"CASE WHEN {SQL.implied(b)} IS NULL THEN 0 ELSE 1 END" for b in BOOKS)}, 0)
         AS consensus_prob
FROM ord"""

PERIOD_RETURNS_SQL = f"""WITH bt AS ({BACKTEST_BY_DATE_SQL})
SELECT plan_id, date, bankroll,
       CASE WHEN lag(bankroll) OVER w = 0 THEN NULL ELSE bankroll / lag(bankroll) OVER w - 1 END AS ret
FROM bt WINDOW w AS (PARTITION BY plan_id ORDER BY date)"""

RETURN_STATS_SQL = f"""WITH pr AS ({PERIOD_RETURNS_SQL})
, g AS (SELECT plan_id, arg_max(bankroll, date) AS final_bankroll,
              arg_max(bankroll, date) / arg_min(bankroll, date) - 1 AS roi,
              100 * AVG(ret) AS mean_return_pct, stddev_pop(ret) AS return_stdev,
              CASE WHEN stddev_pop(ret) = 0 THEN 0 ELSE AVG(ret) / stddev_pop(ret) END AS sharpe
       FROM pr GROUP BY plan_id)
SELECT plan_id, final_bankroll, roi, mean_return_pct, return_stdev, sharpe
FROM staking_plans LEFT JOIN g USING (plan_id)"""

BANKROLL_BY_BET_SQL = f"""WITH {_BETS},
placed AS (SELECT plan_id, plan_bankroll, date, event, bout, fighter_red, r FROM ledger
           WHERE side IS NOT NULL AND (end_date IS NULL OR date <= end_date)),
curve AS (SELECT plan_id, CAST(row_number() OVER w AS INTEGER) AS seq, event, bout, fighter_red,
                 plan_bankroll * product(1 + r) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bankroll
          FROM placed WINDOW w AS (PARTITION BY plan_id ORDER BY date, event, bout, fighter_red)),
allc AS (SELECT plan_id, 0 AS seq, NULL AS event, NULL AS bout, NULL AS fighter_red, bankroll FROM staking_plans
         UNION ALL SELECT * FROM curve)
SELECT * FROM allc
QUALIFY COALESCE(MAX(CASE WHEN bankroll <= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY plan_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0"""

BOOKMAKER_MARGINS_SQL = f"""WITH ord AS (
  SELECT CASE WHEN regexp_full_match(card_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(card_date AS DATE) END
           AS card_date,
         {SQL.strip('fighter1')} AS fighter1, {SQL.strip('fighter2')} AS fighter2, {SQL.strip('bet')} AS bet,
         {', '.join(BOOKS)}
  FROM (SELECT DISTINCT * FROM odds_lines) WHERE bet_type = 'Ordinary'),
books AS (SELECT * FROM (VALUES {', '.join(f"('{b}')" for b in BOOKS)}) t(book)),
long AS ({' UNION ALL '.join(
    f"SELECT card_date, fighter1, fighter2, bet, '{b}' AS book, CASE WHEN isnan({b}) THEN NULL ELSE {b} END AS price FROM ord"
    for b in BOOKS)}),
m AS (SELECT book, card_date, fighter1, fighter2,
             COUNT(DISTINCT CASE WHEN bet = fighter1 THEN price END) AS n1,
             COUNT(DISTINCT CASE WHEN bet = fighter2 THEN price END) AS n2,
             MAX(CASE WHEN bet = fighter1 THEN price END) AS p1, MAX(CASE WHEN bet = fighter2 THEN price END) AS p2
      FROM long GROUP BY ALL),
ok AS (SELECT book, {SQL.implied('p1')} + {SQL.implied('p2')} - 1 AS overround FROM m WHERE n1 = 1 AND n2 = 1)
SELECT books.book, COUNT(ok.book) AS markets, AVG(ok.overround) AS mean_overround
FROM books LEFT JOIN ok USING (book) GROUP BY books.book"""

MARKET_BASELINE_SQL = f"""WITH rb AS ({RATED_BOUTS_SQL}),
ord AS (
  SELECT CASE WHEN regexp_full_match(card_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(card_date AS DATE) END AS card_date,
         {SQL.strip('fighter1')} AS fighter1, {SQL.strip('fighter2')} AS fighter2, {SQL.strip('bet')} AS bet, book, price
  FROM (UNPIVOT odds_lines ON {', '.join(BOOKS)} INTO NAME book VALUE price)
  WHERE bet_type = 'Ordinary' AND NOT isnan(price)),
one AS (SELECT book, card_date, fighter1, fighter2, bet, MAX(price) AS price FROM ord
        WHERE bet = fighter1 OR bet = fighter2 GROUP BY ALL),
bets AS (
  SELECT one.book, {SQL.implied('MAX(one.price)')} AS q,
         MAX(CASE WHEN rb.outcome = 1 THEN fighter_red ELSE fighter_blue END) = one.bet AS won
  FROM one JOIN rb ON rb.date = card_date AND (fighter_red = fighter1 AND fighter_blue = fighter2
                                               OR fighter_red = fighter2 AND fighter_blue = fighter1)
  GROUP BY one.book, card_date, fighter1, fighter2, one.bet HAVING COUNT(*) = 1)
SELECT book, CAST(greatest(ceil(q * 10) - 1, 0) AS INTEGER) AS bin, COUNT(*) AS bets, AVG(q) AS mean_q,
       AVG(CAST(won AS INTEGER)) AS win_share, AVG(CASE WHEN won THEN 1 / q - 1 ELSE -1 END) AS roi
FROM bets GROUP BY ALL"""

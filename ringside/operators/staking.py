"""Staking: prices, edges, Kelly bets, settlement and bankroll curves as queries.

A stake is a share ``f`` of the current bankroll, so a bet's return per unit
of bankroll ``r`` does not depend on the bankroll and a curve is a running
product of ``1 + r``.  Running products are taken per plan over *days* (a
table bounded by the calendar) and, for per-bet curves, within each day, so
no window holds a plan's whole ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions.parse import implied_probability, nan_to_null
from ringside.functions.text import strip

SCORE_KEY = ["event", "bout", "fighter_red"]


def symmetrize(scores: DataFrame) -> DataFrame:
    """Add ``p = (prediction + 1 - mirror prediction) / 2`` and ``winner`` (1 if p > 0.5).

    The mirror is the row of the same bout whose red is this row's blue; a
    row without one keeps its prediction.
    """
    m = scores.select(F.col("event").alias("_e"), F.col("bout").alias("_b"), F.col("fighter_red").alias("_mr"),
                      F.col("prediction").alias("_mp"))
    cond = (scores["event"] == m["_e"]) & (scores["bout"] == m["_b"]) & (scores["fighter_blue"] == m["_mr"])
    j = scores.join(m, cond, "left")
    p = F.when(F.col("_mp").isNotNull(), (F.col("prediction") + 1 - F.col("_mp")) / 2).otherwise(F.col("prediction"))
    j = j.withColumn("p", p).drop("_e", "_b", "_mr", "_mp")
    return j.withColumn("winner", (F.col("p") > 0.5).cast("int"))


def market_prices(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (card_date, fighter1, fighter2) and ``by``: the greatest price of each side."""
    return lines.groupBy(*by, "card_date", "fighter1", "fighter2").agg(
        F.max(F.when(F.col("bet") == F.col("fighter1"), F.col("price"))).alias("price1"),
        F.max(F.when(F.col("bet") == F.col("fighter2"), F.col("price"))).alias("price2"))


def join_odds(scores: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``odds_red`` and ``odds_blue`` quoted for the pair in the listed direction only.

    With ``by``, columns of the lines such as the bookmaker, a score has a row for each of their values.
    """
    mk = market_prices(lines, by)
    s = scores.withColumns({"_r": strip("fighter_red"), "_bl": strip("fighter_blue")})
    cond = (s["date"] == mk["card_date"]) & (s["_r"] == mk["fighter1"]) & (s["_bl"] == mk["fighter2"])
    j = s.join(mk, cond, "left")
    return j.select(*by, *scores.columns, F.col("price1").alias("odds_red"), F.col("price2").alias("odds_blue"))


def price_edges(priced: DataFrame, prob: str = "prediction") -> DataFrame:
    """Implied ``q_red``, ``q_blue`` and the edges ``p - q_red`` and ``(1 - p) - q_blue``."""
    q_red, q_blue = implied_probability("odds_red"), implied_probability("odds_blue")
    return priced.withColumns({"q_red": q_red, "q_blue": q_blue}).withColumns({
        "edge_red": F.col(prob) - F.col("q_red"), "edge_blue": (1 - F.col(prob)) - F.col("q_blue")})


def with_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Repeat every row once per staking plan: the product is the result asked for."""
    return df.crossJoin(plans)


def select_bets(edges: DataFrame, prob: str = "p") -> DataFrame:
    """At most one Kelly bet per row and plan: red first if its edge clears the threshold.

    Needs ``p``, ``q_red``, ``q_blue``, ``threshold``, ``fraction`` and ``bankroll``.
    """
    p = F.col(prob)
    red_ok = F.col("q_red").isNotNull() & (p - F.col("q_red") >= F.col("threshold"))
    blue_ok = F.col("q_blue").isNotNull() & ((1 - p) - F.col("q_blue") >= F.col("threshold"))
    side = F.when(red_ok, F.lit("red")).when(blue_ok, F.lit("blue"))
    df = edges.withColumn("side", side)
    big_p = F.when(F.col("side") == "red", p).when(F.col("side") == "blue", 1 - p)
    q = F.when(F.col("side") == "red", F.col("q_red")).when(F.col("side") == "blue", F.col("q_blue"))
    df = df.withColumns({"_P": big_p, "_q": q})
    f = F.col("fraction") * (F.col("_P") - F.col("_q")) / (1 - F.col("_q"))
    df = df.withColumn("f", F.coalesce(f, F.lit(0.0)))
    stake = F.col("bankroll") * F.col("f")
    df = df.withColumn("stake", stake)
    return df.withColumn("payout", F.coalesce(F.col("stake") / F.col("_q"), F.lit(0.0)))


def settle(bets: DataFrame) -> DataFrame:
    """``won`` (null without a bet) and return ``r``: ``f (1/q - 1)`` on a win, ``-f`` on a loss."""
    won = (F.when(F.col("side") == "red", (F.col("outcome") == 1).cast("int"))
           .when(F.col("side") == "blue", (F.col("outcome") == 0).cast("int")))
    df = bets.withColumn("won", won)
    r = (F.when(F.col("won") == 1, F.col("f") * (1 / F.col("_q") - 1))
         .when(F.col("won") == 0, -F.col("f")).otherwise(F.lit(0.0)))
    return df.withColumn("r", r)


def within_end(date_col: str = "date") -> Column:
    """Rows dated on or before the plan's end date, or any date without one."""
    return F.col("end_date").isNull() | (F.col(date_col) <= F.col("end_date"))


def until_ruin(curve: DataFrame, order: list[str], part: str = "plan_id") -> DataFrame:
    """Keep rows up to and including the first with bankroll at or below 0."""
    w = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ruined_before = F.coalesce(F.max((F.col("bankroll") <= 0).cast("int")).over(w), F.lit(0))
    return curve.withColumn("_ruined", ruined_before).filter("_ruined = 0").drop("_ruined")


def bankroll_by_date(settled: DataFrame, periods: DataFrame) -> DataFrame:
    """Daily curve per plan: all bets of a day use its opening bankroll.

    ``settled`` has plan columns, ``date`` and ``r``; ``periods`` has
    ``plan_id, date, bankroll`` (the plan's initial bankroll) for every period.
    An opening row is dated one day before the first period.
    """
    day = settled.groupBy("plan_id", "date").agg(F.sum("r").alias("_sr"),
                                                 F.count_if(F.col("side").isNotNull()).alias("bets"))
    per = periods.join(day, ["plan_id", "date"], "left").fillna({"_sr": 0.0, "bets": 0})
    w = Window.partitionBy("plan_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    curve = per.select("plan_id", "date", (F.col("bankroll") * F.product(1 + F.col("_sr")).over(w)).alias("bankroll"),
                       F.col("bets").cast("int").alias("bets"))
    opening = periods.groupBy("plan_id").agg(F.date_sub(F.min("date"), 1).alias("date"),
                                             F.first("bankroll").alias("bankroll")).withColumn("bets", F.lit(0))
    return until_ruin(opening.unionByName(curve), ["date"])


def bankroll_by_bet(placed: DataFrame, openings: DataFrame) -> DataFrame:
    """Per plan, compound after every placed bet in (date, event, bout, fighter_red) order.

    The running product is split into a product over earlier days (a window
    over one row per plan and day) and a running product within the day.
    """
    within = Window.partitionBy("plan_id", "date").orderBy("event", "bout", "fighter_red")
    ranked = placed.withColumns({
        "_k": F.row_number().over(within),
        "_pin": F.product(1 + F.col("r")).over(within.rowsBetween(Window.unboundedPreceding, 0))})
    day = placed.groupBy("plan_id", "date").agg(F.product(1 + F.col("r")).alias("_pd"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("plan_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    day = day.select("plan_id", "date", F.coalesce(F.product("_pd").over(earlier), F.lit(1.0)).alias("_pe"),
                     F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    j = ranked.join(day, ["plan_id", "date"]).join(openings.select("plan_id", F.col("bankroll").alias("_b0")), "plan_id")
    curve = j.select("plan_id", (F.col("_base") + F.col("_k")).cast("int").alias("seq"), "event", "bout",
                     "fighter_red", (F.col("_b0") * F.col("_pe") * F.col("_pin")).alias("bankroll"))
    opening = openings.select("plan_id", F.lit(0).alias("seq"), F.lit(None).cast("string").alias("event"),
                              F.lit(None).cast("string").alias("bout"), F.lit(None).cast("string").alias("fighter_red"),
                              "bankroll")
    full = opening.unionByName(curve)
    # Factors are never negative, so after the first bankroll at or below 0 every later one is 0.
    first_ruin = full.filter(F.col("bankroll") <= 0).groupBy("plan_id").agg(F.min("seq").alias("_stop"))
    out = full.join(first_ruin, "plan_id", "left")
    return out.filter(F.col("_stop").isNull() | (F.col("seq") <= F.col("_stop"))).drop("_stop")


def period_returns(curve: DataFrame) -> DataFrame:
    """``ret = bankroll / previous - 1`` per plan in date order; null on the opening row."""
    w = Window.partitionBy("plan_id").orderBy("date")
    return curve.withColumn("ret", F.try_divide(F.col("bankroll"), F.lag("bankroll").over(w)) - 1)


def return_stats(returns: DataFrame, plans: DataFrame) -> DataFrame:
    """Final bankroll, ROI, mean return in percent, population deviation and Sharpe ratio of every plan.

    A plan that ends before the first scored date has no curve; its figures are null.
    """
    g = returns.groupBy("plan_id").agg(
        F.max_by("bankroll", "date").alias("final_bankroll"),
        (F.avg("ret") * 100).alias("mean_return_pct"), F.stddev_pop("ret").alias("return_stdev"),
        F.avg("ret").alias("_mean"))
    g = plans.select("plan_id", F.col("bankroll").alias("_b0")).join(g, "plan_id", "left")
    sharpe = F.when(F.col("return_stdev") == 0, F.lit(0.0)).otherwise(F.col("_mean") / F.col("return_stdev"))
    return g.select("plan_id", "final_bankroll", (F.col("final_bankroll") / F.col("_b0") - 1).alias("roi"),
                    "mean_return_pct", "return_stdev", sharpe.alias("sharpe"))


def bet_tallies(settled: DataFrame, plans: DataFrame) -> DataFrame:
    """Wins, losses, declined quoted rows, win/loss ratio, hit rate and share placed of every plan.

    A plan without rows counts 0 and has null ratios.
    """
    quoted = F.col("odds_red").isNotNull() | F.col("odds_blue").isNotNull()
    g = settled.groupBy("plan_id").agg(
        F.count_if(F.col("won") == 1).alias("wins"), F.count_if(F.col("won") == 0).alias("losses"),
        F.count_if(quoted & F.col("side").isNull()).alias("not_placed"), F.count_if(quoted).alias("_quoted"))
    g = plans.select("plan_id").join(g, "plan_id", "left").fillna(0, ["wins", "losses", "not_placed", "_quoted"])
    placed = F.col("wins") + F.col("losses")
    return g.select("plan_id", "wins", "losses", "not_placed",
                    F.try_divide(F.col("wins").cast("double"), F.col("losses").cast("double")).alias("win_loss_ratio"),
                    F.try_divide(F.col("wins").cast("double"), placed.cast("double")).alias("hit_rate"),
                    F.try_divide(placed.cast("double"), F.col("_quoted").cast("double")).alias("placed_share"))


def card_summary(bets: DataFrame, prob: str = "p") -> DataFrame:
    """Per plan and card: stake, expected return ``sum(P * stake / q)`` and expected ROI in percent."""
    exp_ret = F.when(F.col("side").isNotNull(), F.col("_P") * F.col("stake") / F.col("_q"))
    g = bets.groupBy("plan_id", "event").agg(
        F.count_if(F.col("side").isNotNull()).alias("bets"), F.sum("stake").alias("stake"),
        F.coalesce(F.sum(exp_ret), F.lit(0.0)).alias("expected_return"))
    return g.withColumn("expected_roi", (F.try_divide(F.col("expected_return"), F.col("stake")) - 1) * 100)


def flat_stake_profit(priced: DataFrame, start: float = 1000.0, share: float = 0.01) -> DataFrame:
    """Cash after staking ``share`` of current cash on red whenever the model picks red.

    Each bet multiplies cash by a factor that does not depend on the cash, so
    the final cash is a product aggregate, computed with partial aggregation.
    """
    q = F.col("q_red")
    bet = (F.col("prediction") > 0.5) & q.isNotNull()
    factor = F.when(bet & (F.col("outcome") == 1), 1 + share * (1 / q - 1)).when(bet, F.lit(1 - share))
    return priced.agg(F.count_if(bet).alias("bets"),
                      (F.lit(start) * F.coalesce(F.product(factor), F.lit(1.0))).alias("final_cash"))


def probability_bin(prob: Column, bins: int = 10) -> Column:
    """Right-closed bin of equal width, counted from 0; a probability of 0 joins the first."""
    return F.greatest(F.ceil(prob * bins) - 1, F.lit(0)).cast("int")


def reliability_curve(scored: DataFrame, prob: str = "prediction", label: str = "outcome", bins: int = 10) -> DataFrame:
    """Mean prediction and share of positives per non-empty right-closed bin."""
    return scored.groupBy(probability_bin(F.col(prob), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(prob).alias("mean_prediction"),
        F.avg(F.col(label).cast("double")).alias("fraction_positive"))


def consensus(lines: DataFrame, books: list[str]) -> DataFrame:
    """Number of quoting books and the mean implied probability across them."""
    qs = F.array(*[implied_probability(b) for b in books])
    present = F.filter(qs, lambda x: x.isNotNull())
    n = F.size(present)
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return lines.select("card_date", "fighter1", "fighter2", "bet", n.cast("int").alias("books"),
                        F.when(n > 0, total / n).alias("consensus_prob"))


def bookmaker_margins(lines: DataFrame, books: list[str]) -> DataFrame:
    """Mean overround per book over markets with exactly one price for each side."""
    long = lines.select("card_date", "fighter1", "fighter2", "bet", F.inline(F.array(*[
        F.struct(F.lit(b).alias("book"), implied_probability(b).alias("q"),
                 F.when(~F.isnan(F.col(b)), F.col(b)).alias("price")) for b in books])))
    long = long.filter(F.col("price").isNotNull())
    side1, side2 = F.col("bet") == F.col("fighter1"), F.col("bet") == F.col("fighter2")
    mk = long.groupBy("book", "card_date", "fighter1", "fighter2").agg(
        F.count_distinct(F.when(side1, F.col("price"))).alias("_n1"),
        F.count_distinct(F.when(side2, F.col("price"))).alias("_n2"),
        F.max(F.when(side1, F.col("q"))).alias("_q1"), F.max(F.when(side2, F.col("q"))).alias("_q2"))
    ok = mk.filter((F.col("_n1") == 1) & (F.col("_n2") == 1))
    g = ok.groupBy("book").agg(F.count(F.lit(1)).alias("markets"), F.avg(F.col("_q1") + F.col("_q2") - 1).alias("mean_overround"))
    all_books = lines.sparkSession.createDataFrame([(b,) for b in books], "book string")
    return all_books.join(g, "book", "left").select(
        "book", F.coalesce("markets", F.lit(0)).cast("long").alias("markets"), "mean_overround")


def market_baseline(lines: DataFrame, bouts: DataFrame, books: list[str]) -> DataFrame:
    """What one unit on every price earned, per book and bin of implied probability.

    ``lines`` are ordinary odds lines and ``bouts`` rated bouts.  A market
    belongs to the only bout of its date between its two fighters, in either
    order; without exactly one it is left out.
    """
    pair = lambda a, b: (F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    winner = F.when(F.col("outcome") == 1, F.col("fighter_red")).otherwise(F.col("fighter_blue"))
    fought = (bouts.dropna(subset=["fighter_red", "fighter_blue"])
              .groupBy(F.col("date").alias("card_date"), *pair("fighter_red", "fighter_blue"))
              .agg(F.count("*").alias("bouts"), F.max(winner).alias("winner")).filter("bouts = 1"))
    quoted = (lines.filter("bet in (fighter1, fighter2)").groupBy("card_date", "fighter1", "fighter2", "bet")
              .agg(*(F.max(nan_to_null(b)).alias(b) for b in books)))
    bets = quoted.select("card_date", *pair("fighter1", "fighter2"), "bet", *books).join(fought, ["card_date", "low", "high"])
    q = F.col("q")
    won = F.col("bet") == F.col("winner")
    prices = bets.select("bet", "winner", F.inline(F.array(*(
        F.struct(F.lit(b).alias("book"), implied_probability(b).alias("q")) for b in books)))).filter("q is not null")
    return prices.groupBy("book", probability_bin(q).alias("bin")).agg(
        F.count("*").alias("bets"), F.avg("q").alias("mean_q"), F.avg(won.cast("double")).alias("win_share"),
        F.avg(F.when(won, F.try_divide(F.lit(1.0), q) - 1).otherwise(-1.0)).alias("roi"))

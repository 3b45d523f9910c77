"""Worked examples with small invented rows, covering parsing, roll-ups, history and ratings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.functions.text import standardize_name
from ringside.operators import clean as C
from ringside.operators import history as H
from ringside.operators import ratings as R
from ringside.operators import staking as S

D = dt.date


def test_standardize_name():
    assert standardize_name("SIG.STR. %") == "sig_str_pct"
    assert standardize_name("TOTAL STR.") == "total_str"
    assert standardize_name("TIME_FORMAT") == "time_format"


def test_scraped_number_parsers(spark):
    df = spark.createDataFrame([("12 of 30", "1:05", '5\' 11"', '72"', "155 lbs.", "March 04, 2019", "Jul 03, 1990"),
                                ("---", "--", "--", "--", "--", "Mar 04, 2019", "--"),
                                (None, None, None, None, None, None, None)],
                               "xy string, t string, h string, r string, w string, d string, b string")
    rows = df.select(P.landed("xy"), P.attempted("xy"), P.clock_seconds("t"), P.length_inches("h"),
                     P.length_inches("r"), P.pounds("w"), P.card_date("d"), P.birth_date("b")).collect()
    assert tuple(rows[0]) == (12, 30, 65, 71, 72, 155, D(2019, 3, 4), D(1990, 7, 3))
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_method_flags_and_divisions(spark):
    df = spark.createDataFrame([("Decision - Majority", "Light Heavyweight Bout"),
                                ("KO/TKO", "Women's Featherweight Bout"), ("Submission", "Catch Weight Bout")],
                               "m string, w string")
    rows = df.select(*C.method_flags(F.col("m")), C.canonical_division(F.col("w")).alias("d")).collect()
    assert tuple(rows[0]) == (0, 0, 0, 0, 0, 1, "light_heavyweight")
    assert tuple(rows[1]) == (1, 0, 0, 0, 0, 0, "featherweight")
    assert tuple(rows[2]) == (0, 0, 0, 1, 0, 0, None)


def test_record_text(spark):
    df = spark.createDataFrame([("Record: 12-4-1 (1 NC)",), ("Record: 0-0-0",), ("Record: 3-1-0 (NC 2)",),
                                ("Record:",), ("",)], "html string")
    cols = C.record_columns(F.col("html"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert tuple(rows[0]) == (12, 4, 1, 1, 0.75, 1)
    assert tuple(rows[1]) == (0, 0, 0, 0, None, 1)
    assert tuple(rows[2]) == (3, 1, 0, 2, 0.75, 1)
    assert tuple(rows[3]) == (None, None, None, None, None, 0)


def test_career_record_draws(spark):
    raw = spark.createDataFrame([(" A ", "5", "0", "1 (2 NC)"), ("B", "3", "2", "0")],
                                "name string, wins string, losses string, draws string")
    for c in ["height", "weight", "reach", "stance", "dob", "sslpm", "ssa", "ssapm", "ssd", "td_avg_15", "td_acc",
              "td_def", "sub_avg_15"]:
        raw = raw.withColumn(c, F.lit("--"))
    rows = {r["name"]: r for r in C.clean_career_records(raw).collect()}
    assert (rows["A"]["draws"], rows["A"]["nc"], rows["A"]["wl_ratio"]) == (1, 2, None)
    assert (rows["B"]["draws"], rows["B"]["nc"], rows["B"]["wl_ratio"]) == (0, 0, 1.5)


def test_point_in_time_same_day_bouts(spark):
    # One fighter, four bouts; bouts 2 and 3 share a day and must not see each other.
    df = spark.createDataFrame(
        [("e1", "b", "A", D(2000, 1, 1), 10), ("e2", "b", "A", D(2000, 4, 10), 20),
         ("e3", "b", "A", D(2000, 4, 10), 60), ("e4", "b", "A", D(2001, 4, 10), 5)],
        "event string, bout string, fighter string, date date, sig_str bigint")
    out = {r["event"]: r for r in H.point_in_time(df, ["sig_str"], ["sig_str"]).collect()}
    assert [out[e]["days_since_last_fight"] for e in ("e1", "e2", "e3", "e4")] == [None, 100, 0, 365]
    assert [out[e]["sig_str_mean"] for e in ("e1", "e2", "e3", "e4")] == [None, 10.0, 10.0, 30.0]
    assert [out[e]["sig_str_progression"] for e in ("e1", "e2", "e3", "e4")] == [0.0, 0.0, 0.0, 25.0]
    assert out["e4"]["rest_mean"] == pytest.approx(100 / 2)


def test_point_in_time_ignores_later_bouts(spark):
    base = [("e1", "b", "A", D(2000, 1, 1), 10), ("e2", "b", "A", D(2000, 2, 1), 14),
            ("e3", "b", "A", D(2000, 3, 1), None)]
    later = base + [("e9", "b", "A", D(2001, 1, 1), 99)]
    schema = "event string, bout string, fighter string, date date, sig_str bigint"
    a = {r["event"]: tuple(r) for r in H.point_in_time(spark.createDataFrame(base, schema), ["sig_str"], ["sig_str"]).collect()}
    b = {r["event"]: tuple(r) for r in H.point_in_time(spark.createDataFrame(later, schema), ["sig_str"], ["sig_str"]).collect()}
    assert all(a[k] == b[k] for k in a)
    assert b["e9"][-1] is None  # an earlier missing value makes the progression unknown


def test_elo_worked_example(spark):
    bouts = spark.createDataFrame(
        [("e1", "A vs. B", D(2000, 1, 1), "A", "B", 1), ("e2", "A vs. C", D(2000, 2, 1), "A", "C", 0),
         ("e3", "B vs. C", D(2000, 3, 1), "B", "C", 1)],
        "event string, bout string, date date, fighter_red string, fighter_blue string, outcome int")
    rows = {r["event"]: r for r in R.elo_history(bouts).collect()}
    assert (rows["e1"]["elo_red_after"], rows["e1"]["elo_blue_after"]) == (1050.0, 950.0)
    assert rows["e2"]["elo_red_after"] == pytest.approx(992.853688, abs=1e-6)
    assert rows["e3"]["elo_red_after"] == pytest.approx(1008.806205, abs=1e-6)
    assert rows["e3"]["elo_blue_after"] == pytest.approx(998.340107, abs=1e-6)
    assert R.k_factor(15) == pytest.approx(27.915658, abs=1e-6) and R.k_factor(16) == 20.0


def test_elo_slices_match_single_pass(spark):
    import random

    rng = random.Random(3)
    names = [f"f{k}" for k in range(12)]
    rows = []
    for n in range(300):
        a, b = rng.sample(names, 2)
        rows.append((f"e{n // 5:03d}", f"{a} vs. {b}", D(2000, 1, 1) + dt.timedelta(days=n // 5), a, b,
                     rng.randint(0, 1)))
    bouts = spark.createDataFrame(rows, "event string, bout string, date date, fighter_red string, "
                                        "fighter_blue string, outcome int")
    one = sorted(tuple(r) for r in R.elo_history(bouts).collect())
    many = sorted(tuple(r) for r in R.elo_history(bouts, slice_rows=37).collect())
    assert len(one) == len(many) == 300
    for x, y in zip(one, many):
        assert x[:6] == y[:6] and all(abs(p - q) < 1e-9 for p, q in zip(x[6:8], y[6:8])) and x[8:10] == y[8:10]
    # Zero sum: the total rating equals the starting total.
    cur = R.current_ratings(R.elo_history(bouts)).agg(F.sum("elo"), F.count("*")).first()
    assert cur[0] == pytest.approx(1000.0 * cur[1])


def test_symmetrize_example(spark):
    df = spark.createDataFrame([("e", "A vs. B", "A", "B", 0.7), ("e", "A vs. B", "B", "A", 0.4),
                                ("e", "C vs. D", "C", "D", 0.6)],
                               "event string, bout string, fighter_red string, fighter_blue string, prediction double")
    out = {r["fighter_red"]: r for r in S.symmetrize(df).collect()}
    assert out["A"]["p"] == pytest.approx(0.65) and out["B"]["p"] == pytest.approx(0.35)
    assert out["C"]["p"] == pytest.approx(0.6) and out["A"]["winner"] == 1 and out["B"]["winner"] == 0


def _ledger(spark):
    rows = [(D(2019, 1, 5), "e1", "b1", -200.0, 170.0, 0.75, 1), (D(2019, 1, 5), "e1", "b2", -180.0, 150.0, 0.50, 1),
            (D(2019, 1, 12), "e2", "b3", -110.0, -110.0, 0.54, 0), (D(2019, 1, 19), "e3", "b4", 100.0, -120.0, 0.60, 1)]
    df = spark.createDataFrame(rows, "date date, event string, bout string, odds_red double, odds_blue double, "
                                     "p double, outcome int").withColumn("fighter_red", F.col("bout"))
    plans = spark.createDataFrame([(1, 0.03, 0.5, 1000.0, None)],
                                  "plan_id bigint, threshold double, fraction double, bankroll double, end_date date")
    priced = S.price_edges(df, prob="p")
    return S.settle(S.select_bets(S.with_plans(priced, plans))), plans


def test_ledger_worked_example(spark):
    settled, plans = _ledger(spark)
    got = {r["bout"]: r for r in settled.collect()}
    assert [got[b]["side"] for b in ("b1", "b2", "b3", "b4")] == ["red", "blue", None, "red"]
    assert got["b1"]["f"] == pytest.approx(0.125) and got["b2"]["f"] == pytest.approx(0.083333, abs=1e-6)
    assert [got[b]["r"] for b in ("b1", "b3", "b4")] == pytest.approx([0.0625, 0.0, 0.1])
    periods = settled.select("plan_id", "date", "bankroll").distinct()
    curve = {r["date"]: r["bankroll"] for r in S.bankroll_by_date(settled, periods).collect()}
    assert curve[D(2019, 1, 4)] == 1000.0
    assert [curve[d] for d in (D(2019, 1, 5), D(2019, 1, 12), D(2019, 1, 19))] == pytest.approx(
        [979.166667, 979.166667, 1077.083333])
    by_bet = S.bankroll_by_bet(settled.filter(F.col("side").isNotNull()), plans).orderBy("seq").collect()
    assert [r["bankroll"] for r in by_bet] == pytest.approx([1000, 1062.5, 973.958333, 1071.354167])
    stats = S.return_stats(S.period_returns(S.bankroll_by_date(settled, periods)), plans).first()
    assert stats["mean_return_pct"] == pytest.approx(2.638889, abs=1e-6)
    assert stats["return_stdev"] == pytest.approx(0.052741, abs=1e-6)
    assert stats["sharpe"] == pytest.approx(0.500347, abs=1e-6)
    idle = plans.withColumn("plan_id", F.lit(2).cast("long"))  # a plan without any bout still has its row
    tallies, none = S.bet_tallies(settled, plans.unionByName(idle)).orderBy("plan_id").collect()
    assert (tallies["wins"], tallies["losses"], tallies["not_placed"]) == (2, 1, 1)
    assert tuple(none) == (2, 0, 0, 0, None, None, None)
    card = S.card_summary(settled.withColumn("event", F.lit("card"))).first()
    assert card["stake"] == pytest.approx(308.333333, abs=1e-6)
    assert card["expected_return"] == pytest.approx(364.791667, abs=1e-6)
    assert card["expected_roi"] == pytest.approx(18.310811, abs=1e-6)


def test_elo_slices_cut_a_busy_day(spark):
    import random

    rng = random.Random(5)
    names = [f"f{k}" for k in range(9)]
    rows = []
    for n in range(240):
        a, b = rng.sample(names, 2)
        day = 0 if n < 120 else 1 + n // 40  # half of all bouts fall on the first day
        rows.append((f"e{n // 60:02d}", f"{a} vs. {b} {n:03d}", D(2001, 1, 1) + dt.timedelta(days=day), a, b,
                     rng.randint(0, 1)))
    bouts = spark.createDataFrame(rows, "event string, bout string, date date, fighter_red string, "
                                        "fighter_blue string, outcome int")
    one = sorted(tuple(r) for r in R.elo_history(bouts).collect())
    many = sorted(tuple(r) for r in R.elo_history(bouts, slice_rows=25).collect())
    assert len(one) == len(many) == 240
    for x, y in zip(one, many):
        assert x[:6] == y[:6] and all(abs(p - q) < 1e-9 for p, q in zip(x[6:8], y[6:8])) and x[8:10] == y[8:10]

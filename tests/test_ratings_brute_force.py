"""Elo jobs over whole tables against a plain Python fold of the same bouts."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
import os

import pyarrow as pa
import pytest

from ringside.operators import ratings as R
from ringside.plans import ratings
from ringside.sources.raw import read_table
from tests.conftest import duck_rows


def fold(bouts):
    """The rating rules applied bout by bout: pre-bout rows and the final state."""
    state = {}
    rows = []
    for event, bout, date, red, blue, outcome in bouts:
        er, nr = state.get(red, (1000.0, 0, None))[:2]
        eb, nb = state.get(blue, (1000.0, 0, None))[:2]
        m = min(nr, nb)
        k = 20.0 if m > 15 else 100.0 - (20.0 * m) ** 0.75
        gain = k * (outcome - 1.0 / (1.0 + 10.0 ** ((eb - er) / 400.0)))
        rows.append((event, bout, date, red, blue, outcome, er, eb, nr, nb))
        state[red] = (er + gain, nr + 1, date)
        state[blue] = (eb - gain, nb + 1, date)
    return rows, state


def _bouts(src):
    return duck_rows(src, ratings.RATED_BOUTS_SQL)[1]


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elo_history_matches_fold(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    want, _ = fold(_bouts(src))
    got = {(r.event, r.bout): tuple(r) for r in ratings.elo_history(spark, src).collect()}
    assert len(got) == len(want)
    for w in want:
        g = got[(w[0], w[1])]
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_ratings_match_fold_and_conserve_total(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    _, state = fold(_bouts(src))
    got = {r.fighter: (r.elo, r.bouts, r.last_date) for r in ratings.current_ratings(spark, src).collect()}
    assert got.keys() == state.keys()
    for f, (elo, n, last) in state.items():
        assert math.isclose(got[f][0], elo, abs_tol=1e-6) and got[f][1:] == (n, last), (f, got[f], state[f])
    # Every update moves rating from one corner to the other.
    assert math.isclose(sum(v[0] for v in got.values()), 1000.0 * len(got), abs_tol=1e-4)


def test_upcoming_ratings_use_only_earlier_bouts(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    bouts = _bouts(src)
    got = ratings.upcoming_ratings(spark, src).collect()
    upcoming = read_table(spark, src, "upcoming_bouts").collect()
    assert len(got) == len(upcoming)
    for r in got:
        _, state = fold([b for b in bouts if b[2] < r.date])
        er, nr = state.get(r.fighter_red.strip(" \t"), (1000.0, 0))[:2]
        eb, nb = state.get(r.fighter_blue.strip(" \t"), (1000.0, 0))[:2]
        assert math.isclose(r.elo_red, er, abs_tol=1e-6) and math.isclose(r.elo_blue, eb, abs_tol=1e-6)
        assert (r.bouts_red, r.bouts_blue) == (nr, nb)
        assert math.isclose(r.expected_red, 1.0 / (1.0 + 10.0 ** ((eb - er) / 400.0)), abs_tol=1e-9)


def test_mirror_matchups_balance_labels(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    rows = ratings.mirror_matchups(spark, src).collect()
    want, _ = fold(_bouts(src))
    assert len(rows) == 2 * len(want)
    assert sum(r.outcome for r in rows) * 2 == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault((r.event, r.bout), {})[r.orientation] = r
    for event, bout, date, red, blue, outcome, er, eb, nr, nb in want:
        a, b = by_key[(event, bout)][0], by_key[(event, bout)][1]
        assert (a.fighter_red, a.fighter_blue, a.outcome) == (red, blue, outcome)
        assert (b.fighter_red, b.fighter_blue, b.outcome) == (blue, red, 1 - outcome)
        assert math.isclose(a.elo_direct_difference, er - eb, abs_tol=1e-6)
        assert math.isclose(a.elo_direct_difference + b.elo_direct_difference, 0.0, abs_tol=1e-9)


def test_random_holdout_takes_an_exact_seeded_share(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    n = len(_bouts(src))
    a = {(r.event, r.bout): r.split for r in ratings.random_holdout(spark, src).collect()}
    b = {(r.event, r.bout): r.split for r in ratings.random_holdout(spark, src).collect()}
    c = {(r.event, r.bout): r.split for r in ratings.random_holdout(spark, src, seed=7).collect()}
    assert len(a) == n
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * n)
    assert a == b
    assert a != c and sum(v == "test" for v in c.values()) == math.ceil(0.2 * n)


def _pearson(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    return sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None


def test_label_correlations_match_plain_pearson(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    rows, _ = fold(_bouts(src))
    outcome = [float(r[5]) for r in rows]
    feats = {"elo_direct_difference": [r[6] - r[7] for r in rows],
             "bouts_direct_difference": [float(r[8] - r[9]) for r in rows],
             "elo_red": [r[6] for r in rows], "elo_blue": [r[7] for r in rows]}
    got = {r.feature: (r.n, r.r) for r in ratings.label_correlations(spark, src).collect()}
    assert got.keys() == feats.keys()
    for name, xs in feats.items():
        want = _pearson(xs, outcome)
        assert got[name][0] == len(rows)
        assert (got[name][1] is None) == (want is None)
        if want is not None:
            assert math.isclose(got[name][1], want, abs_tol=1e-9)


def test_hash_folds_keep_orientations_together_and_balance(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    first = ratings.hash_folds(spark, src).collect()
    again = {(r.event, r.bout, r.orientation): r.fold for r in ratings.hash_folds(spark, src).collect()}
    per_bout = {}
    for r in first:
        assert 0 <= r.fold < 5 and r.holdout == int(r.fold == 0)
        assert again[(r.event, r.bout, r.orientation)] == r.fold
        per_bout.setdefault((r.event, r.bout), set()).add(r.fold)
    assert all(len(f) == 1 for f in per_bout.values())
    n = len(per_bout)
    assert n >= 1000
    for k in range(5):
        share = sum(1 for f in per_bout.values() if k in f) / n
        assert 0.15 <= share <= 0.25


def test_rebalance_corners_flips_the_stated_number_of_red_wins(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    rows, _ = fold(_bouts(src))
    pos = sum(r[5] for r in rows)
    want_flips = max(0, math.floor((Fraction(pos, len(rows)) - Fraction(1, 2)) * pos))
    got = ratings.rebalance_corners(spark, src).collect()
    assert len(got) == len(rows)
    assert sum(r.flipped for r in got) == want_flips
    before = {(r[0], r[1]): r for r in rows}
    pairs_before = sorted(tuple(sorted((str(r[3]), str(r[4])))) for r in rows)
    pairs_after = sorted(tuple(sorted((str(r.fighter_red), str(r.fighter_blue)))) for r in got)
    assert pairs_before == pairs_after
    for r in got:
        b = before[(r.event, r.bout)]
        if r.flipped:
            assert b[5] == 1 and r.outcome == 0
            assert (r.fighter_red, r.fighter_blue) == (b[4], b[3])
            assert math.isclose(r.elo_red, b[7], abs_tol=1e-6) and math.isclose(r.elo_blue, b[6], abs_tol=1e-6)
        else:
            assert (r.fighter_red, r.fighter_blue, r.outcome) == (b[3], b[4], b[5])


def test_a_small_surplus_of_red_wins_flips_no_bout(spark, monkeypatch):
    # Of 100 made-up bouts red wins 51: a surplus of 0.51 bouts, of which the whole part counts.
    bouts = spark.range(100).selectExpr("'e' as event", "string(id) as bout", "date'2020-01-01' as date", "'a' as fighter_red",
                                        "'b' as fighter_blue", "int(id < 51) as outcome", "1D as elo_red", "2D as elo_blue")
    monkeypatch.setattr(ratings, "elo_of", lambda inputs: bouts)
    assert ratings.rebalance_corners(spark, "").where("flipped = 1").count() == 0


def test_ratings_follow_bouts_as_they_stream():
    """Bouts that were rated leave the task before later ones are read."""
    taken = []

    def batches():
        for k in range(3):
            taken.append(k)
            yield pa.RecordBatch.from_pydict({
                "event": ["e"], "bout": [f"A vs. B {k}"], "date": [dt.date(2020, 1, 1 + k)], "fighter_red": ["A"], "fighter_blue": ["B"],
                "outcome": pa.array([1], pa.int32()), "_pos": [k], "elo": pa.nulls(1, pa.float64()), "bouts": pa.nulls(1, pa.int32())})

    out = R.fold_slice(batches())
    first = next(out)
    assert taken == [0] and first["elo_red_after"].to_pylist() == [1050.0]
    rest = [row for batch in out for row in batch.to_pylist()]
    assert [(r["fighter_red"], r["bouts_red"]) for r in rest if r["kind"] == "state"] == [("A", 3), ("B", 3)]

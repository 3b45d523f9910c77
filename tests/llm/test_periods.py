"""Runs of repeated words against a plain search over all periods."""

import random

import numpy as np

from ringside.llm.periods import find_periods, find_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words, few = [], rng.choice([1, 2, 3, 5])
        while len(words) < 70 and rng.random() < 0.9:
            block = rng.choices(range(few + 1), k=rng.randint(1, 12))
            words += (block * rng.randint(1, 6))[:rng.randint(1, 60)]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_long_runs_need_more_than_one_prime():
    words = np.concatenate([np.arange(5000), np.tile(np.arange(3000) * 7 % 3001, 5), [9999]])
    assert (5000, 15000, 3000) in find_runs(words)


def test_tables_with_odd_rows(spark):
    # Texts made up for the test.
    texts = ["", None, " \t\n", "once only", "go go go go go go\x0bgo end", "so it so it  so it so it",
             "a b " * 6, "x y z " * 4 + "q " + "x y z " * 4]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[4], 1), (0, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(1)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_periods(docs).collect()}
    assert found == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "once only"), 4: ([(0, 7, 1)], "go end"), 5: ([(0, 8, 2)], "so it"),
        6: ([(0, 6, 1)], "a b"), 7: ([(0, 12, 3), (13, 12, 3)], "x y z q x y z"), None: ([(0, 7, 1)], "go end")}
    assert find_periods(docs).count() == len(rows)
    assert find_periods(docs.limit(0)).count() == 0

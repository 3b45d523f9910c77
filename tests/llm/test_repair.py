"""Repairs of conversations against all possible edits, on turns made up for the test."""

import itertools
import random
import re

from ringside.llm.repair import Costs, audit, cheapest, repair
from ringside.session import work_dir


def plain_repair(rows, costs):
    """The least ``(cost, audit)`` over every choice of edits and up to two insertions between rows."""
    inserts = [("I" * n, "".join(x), n * costs.insert) for n in range(3) for x in itertools.product("ua", repeat=n)]
    steps = [inserts]
    for initial, fault in rows:
        more = costs.truncated if fault == "truncated" else 0
        steps.append([("D", "", costs.delete)])
        if fault not in ("blank", "duplicate"):
            steps[-1] += [("K", initial, more), ("R", "u", costs.rerole + more), ("R", "a", costs.rerole + more)]
        steps.append(inserts)
    scripts = (tuple(zip(*s)) for s in itertools.product(*steps))
    return min((sum(cost), "".join(letters)) for letters, roles, cost in scripts
               if re.fullmatch("(s?(ua)+)?", "".join(roles)))


def test_weights_decide_as_all_edits_do():
    rng = random.Random(3)
    for _ in range(300):
        rows = tuple((rng.choice("suuaat "), rng.choice(["", "", "truncated", "blank", "duplicate"]))
                     for _ in range(rng.randint(0, 3)))
        # Cheap insertions make repairs that the default costs never choose.
        costs = rng.choice([Costs(), Costs(1, 2, 1, 5), Costs(2, 3, 2, 4), Costs(1, 4, 3, 1)])
        assert cheapest(rows, costs) == plain_repair(rows, costs)


def test_tables_with_odd_rows(spark):
    work_dir(spark)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 5, "user", "More"),
            (2, None, None, None), (3, 0, "system", "Rules."), (3, 1, "assistant", "Go on!"), (3, 2, "assistant", "Yes."),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "No id.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    audits = audit(turns).checkpoint()
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (3, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 2, 1, "KRK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repair(turns, audits).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in repaired] == [
        (None, 0, "user", "Who?"), (None, 1, "assistant", "No id."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (3, 0, "system", "Rules."), (3, 1, "user", "Go on!"), (3, 2, "assistant", "Yes.")]
    assert audit(turns.limit(0)).count() == repair(turns.limit(0), audits.limit(0)).count() == 0


def test_inserted_turns_take_the_missing_role(spark):
    work_dir(spark)
    turns = spark.createDataFrame([(1, 0, "user", "One."), (1, 1, "user", "Two.")], "conv_id long, turn int, role string, text string")
    audits = audit(turns, Costs(rerole=9, delete=9, insert=1)).checkpoint()
    assert audits.first().audit == "KIKI"
    assert [(r.role, r.text) for r in repair(turns, audits).orderBy("place").collect()] == [
        ("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "")]

"""Repairing the turns of broken conversations at the least cost.

A conversation should be an optional system turn, then user and assistant in
turn, ending with the assistant.  Every edit of a row is an edge of an acyclic
graph over the rows and what the template expects next.  An edge weighs one
integer: its cost stands in the high digits, and in the low ones, a fixed width
for all, the letter of the edit at its place in the audit, with zeros behind the
last letter.  The smallest integer from the start to the end is then the
cheapest repair, and of equals the one whose audit comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringside.llm.arrow import CHUNK_BYTES, TEXT_BYTES

#: Edits by the digit that stands for them; the digits order as the letters do, and 0 ends an audit.
EDITS = " DIKR"
DIGIT = 3
#: What may follow: for each state, the state that a role's initial leads to.  An audit ends in the first or the last state.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Characters that don't count as text.
WHITE = " \t\n\v\f\r"


class Costs(NamedTuple):
    """What the edits cost; a truncated text that stays costs ``truncated`` more."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=100_000)
def cheapest(rows: tuple[tuple[str, str], ...], costs: Costs = Costs()) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair of rows ``(initial, fault)``.

    Rows with the faults ``blank`` and ``duplicate`` must go.  Time and memory
    grow with the square of the rows, by a machine word for each 20 letters.
    """
    # From anywhere on, deleting the rest and inserting two turns is a repair, so none needs more insertions.
    width = DIGIT * (len(rows) + (costs.delete * len(rows)) // costs.insert + 2)
    letters, never = (1 << width) - 1, 1 << width + 64

    def first(edit: str, cost: int, rest: int) -> int:
        """The weight of an edit followed by ``rest``, whose letters move one place on."""
        return ((rest >> width) + cost << width) + (EDITS.index(edit) << width - DIGIT) + ((rest & letters) >> DIGIT)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):  # a third one would leave a pair that can be spared
            best = [min(best[s], *(first("I", costs.insert, best[t]) for x, t in to.items() if x != "s"))
                    for s, to in enumerate(NEXT)]
        return best

    best = with_inserts([0, never, never, 0])
    for initial, fault in reversed(rows):
        more = costs.truncated if fault == "truncated" else 0
        now = []
        for state, to in enumerate(NEXT):
            edges = [first("D", costs.delete, best[state])]
            if fault not in ("blank", "duplicate"):
                edges += [first("R", costs.rerole + more, best[t]) for x, t in to.items() if x != "s"]
                if initial in to:
                    edges.append(first("K", more, best[to[initial]]))
            now.append(min(edges))
        best = with_inserts(now)
    digits = [best[0] >> at & 7 for at in range(width - DIGIT, -1, -DIGIT)]
    return best[0] >> width, "".join(EDITS[d] for d in digits if d)


def _fault(text: Column) -> Column:
    """What is wrong with a text by itself."""
    last = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")


def _keyed(turns: DataFrame, id_col: str) -> DataFrame:
    """``id, turn, same, role, text`` with nulls as empty texts; ``same`` is equal where role and text are."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("same"),
                        role.alias("role"), text.alias("text"))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with those of one conversation in one partition and one after the other."""
    return rows.repartition("id").sortWithinPartitions("id", *order)


def audit(turns: DataFrame, costs: Costs = Costs(), *, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``id_col, turn, role, text``: what is wrong with it and its cheapest repair.

    Rows order by ``turn``, nulls first, then by a hash of role and text.
    ``gaps`` counts the turns missing between the first and the last;
    ``blank``, ``duplicate`` (role and text stood there before) and
    ``truncated`` (no sentence end) count rows by their first fault;
    ``illegal`` counts neighbours whose roles can't follow each other;
    ``cost`` and ``audit`` tell the edits: K(eep), R(erole), D(elete), I(nsert).
    Null roles and texts count as empty; a null id is a conversation too.
    Texts aren't shuffled, and a worker holds a few bytes of each row of one conversation.
    """
    keyed = _keyed(turns, id_col)
    rows = _in_order(keyed.select("id", "turn", "same", F.substring("role", 1, 1).alias("initial"),
                                  _fault(F.col("text")).alias("fault")), "turn", "same")

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        of, now = None, None
        for batch in batches:
            for i, turn, same, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or i != of:
                    if now:
                        yield now
                    of, now = i, {"id": i, "turns": [], "seen": set(), "rows": []}
                if turn is not None and now["turns"][-1:] != [turn]:
                    now["turns"].append(turn)
                if fault != "blank" and same in now["seen"]:
                    fault = "duplicate"
                now["seen"].add(same)
                now["rows"].append((initial, fault))
        if now:
            yield now

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for c in conversations(batches):
            turns, faults = c["turns"], [f for _, f in c["rows"]]
            roles = "".join(x or " " for x, _ in c["rows"])
            cost, letters = cheapest(tuple(c["rows"]), costs)
            yield {"id": c["id"], "gaps": turns[-1] - turns[0] + 1 - len(turns) if turns else 0,
                   **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                   "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(roles))),
                   "cost": cost, "audit": letters}

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _map_rows(rows, judge, f"{counts}, audit string").withColumnRenamed("id", id_col)


def repair(turns: DataFrame, audits: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """``id_col, place, role, text``: the turns of each conversation after the edits that :func:`audit` gives.

    Rows of a conversation follow each other by ``place``, from 0, in one
    partition, so that a reader can take them in as a stream.  Inserted turns
    have empty texts; a conversation of which all rows go has none.
    """
    keyed = _keyed(turns, id_col).withColumn("edits", F.lit(None).cast("string"))
    # A conversation's edits sort ahead of its turns, so that a worker holds only them.
    ahead = audits.select(F.col(id_col).alias("id"), F.col("audit").alias("edits"))
    rows = _in_order(keyed.unionByName(ahead, allowMissingColumns=True).withColumn("is_turn", F.col("edits").isNull()),
                     "is_turn", "turn", "same")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        of, place, users_turn, edits = None, 0, True, iter("")

        def said(role: str | None, text: str) -> dict:
            nonlocal place, users_turn
            role = role if role is not None else "user" if users_turn else "assistant"
            users_turn = not users_turn or role[:1] == "s"
            place += 1
            return {"id": of, "place": place - 1, "role": role, "text": text}

        for batch in batches:
            for row in batch.to_pylist():
                if not row["is_turn"]:
                    yield from (said(None, "") for _ in edits)
                    of, place, users_turn, edits = row["id"], 0, True, iter(row["edits"])
                    continue
                for letter in edits:
                    if letter == "I":
                        yield said(None, "")
                        continue
                    if letter != "D":
                        yield said(row["role"] if letter == "K" else None, row["text"])
                    break
        yield from (said(None, "") for _ in edits)

    return _map_rows(rows, edit, "place long, role string, text string").withColumnRenamed("id", id_col)


def _map_rows(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], fields: str) -> DataFrame:
    """The rows that a function makes of a partition's, each with an ``id`` of the same type and ``fields`` (a DDL list)."""
    schema = StructType([rows.schema["id"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in make(batches):
            out.append(row)
            size += TEXT_BYTES + len(row.get("text", ""))
            if size > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, arrow)

    return rows.mapInArrow(run, schema)

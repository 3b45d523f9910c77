"""Chat formatting of reply trees.

Messages point to the message they answer.  Self-joins that double their
reach each time find every message's root and the score of its path; the leaves
of each tree are ranked by it, the best are followed back to the root, and each
of their paths becomes one conversation.  A template marks the turns, control strings inside texts are
escaped reversibly, and spans tell which text a model should learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ringside.session import work_dir

OPEN, CLOSE, END = "<|turn ", "|>", "<|end|>\n"
_TURN = re.compile(re.escape(OPEN) + r"(.*?)" + re.escape(CLOSE) + r"(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    r"""Keep ``<|`` and ``|>`` out of a text: a backslash goes between, beside any that stand there already."""
    return re.sub(r"\|(\\*)>", r"|\1\\>", re.sub(r"<(\\*)\|", r"<\1\\|", text))


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", re.sub(r"\|(\\*)\\>", r"|\1>", text))


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the texts of role ``learn`` in it, in code points."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escape(role) + CLOSE, escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``tree, rank, at, id``: the messages, numbered from the root, on each tree's best ``paths`` paths.

    Takes ``tree, id, parent, score``, with one row per ``tree`` and ``id``.
    The path with the highest sum of scores ranks first, then the longer one,
    then the smaller leaf.  A message whose parent is missing is a root, and a
    tree may have several; messages that answer each other in a circle have no
    root and are left out.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    reach = (nodes.join(known, ["tree", "parent"], "left")
             .select("tree", "id", F.when(F.col("there"), F.col("parent")).alias("up"), "score",
                     F.lit(1).cast("long").alias("depth")).checkpoint())
    leaves = nodes.join(nodes.select("tree", F.col("parent").alias("id")).distinct(), ["tree", "id"], "left_anti").select("tree", "id")
    jumps, total = [reach], reach.count()
    # Each round doubles the distance that `up` spans.
    while (1 << len(jumps) - 1) < total and jumps[-1].where("up is not null").limit(1).count():
        last = jumps[-1]
        above = last.select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                            F.col("score").alias("more"), F.col("depth").alias("further"))
        # Messages that have reached their root are done; only the others are joined.
        further = last.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"))
        jumps.append(last.where("up is null").unionByName(further).checkpoint())
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "id")
    path = (jumps[-1].where("up is null").join(leaves, ["tree", "id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= paths).select("tree", "rank", "id", F.col("depth").alias("at")))
    # Back to the root: what lies 2^i above the messages found so far, from the longest reach down.
    for i in reversed(range(len(jumps) - 1)):
        up = path.join(jumps[i].where("up is not null").select("tree", "id", "up"), ["tree", "id"])
        more = up.select("tree", "rank", F.col("up").alias("id"), (F.col("at") - (1 << i)).alias("at"))
        path = path.unionByName(more).distinct().checkpoint()
    return path


def as_tree(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Rows of ``id_col, turn, role, text`` as a tree in which each turn answers the one before.

    Turns order by ``turn``, nulls first; rows that share it follow each
    other by a hash of their content, so repeated rows stay turns of their own.
    """
    order = Window.partitionBy("tree").orderBy("turn", F.xxhash64("role", "text"))
    return (turns.select(F.col(id_col).alias("tree"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("id", F.row_number().over(order).cast("long"))
            .select("tree", "id", (F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def format_trees(messages: DataFrame, learn: str = "assistant", *, paths: int = 1) -> DataFrame:
    """``tree, rank, formatted, spans`` for the best ``paths`` paths of each tree of ``tree, id, parent, score, role, text``.

    ``spans`` are the texts of role ``learn``.  Null roles and texts count as
    empty, and a null tree is a tree too.  Of messages that share their tree
    and id, the first by parent, score, role and text counts.  Only messages on
    a chosen path bring their texts.
    """
    work_dir(messages.sparkSession)
    kind = messages.schema["tree"]
    # As fields, null trees meet each other in joins.
    said = messages.groupBy(F.struct("tree").alias("tree"), "id").agg(
        F.min(F.struct("parent", "score", "role", "text")).alias("m")).select("tree", "id", "m.*").checkpoint()
    chosen = best_paths(said.select("tree", "id", "parent", "score"), paths).join(said.select("tree", "id", "role", "text"), ["tree", "id"])
    turns = (chosen.groupBy("tree", "rank").agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))
             .select("tree.tree", "rank", "turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                formatted, spans = format_turns([(t["role"] or "", t["text"] or "") for t in batch.column(2)[at].as_py()], learn)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 1), batch.column(1).slice(at, 1), pa.array([formatted]),
                     pa.array([[{"start": a, "end": b} for a, b in spans]],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["tree", "rank", "formatted", "spans"])

    fields = StructType.fromDDL("rank int, formatted string, spans array<struct<start:long,end:long>>")
    return turns.mapInArrow(write, StructType([kind, *fields]))

"""SimHash fingerprints of whole texts, with DataFrame functions only.

Each distinct term of a text votes with its length, as long terms are rarer,
on the 64 bits of its hash; the fingerprint holds the majorities.  Similar
texts differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: The lowest bit of either half of a hash: one sum counts the votes on two bits.
_HALVES = 0x0000000100000001


def fingerprint(docs: DataFrame, keys: list[str], *, text_col: str = "text") -> DataFrame:
    """``keys, fingerprint`` (a long) by distinct keys; equal texts have equal fingerprints.

    Null and empty texts have no terms and the fingerprint 0.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), "\n\r\t\f\v", "     ")
    terms = docs.select(*keys, F.explode(F.array_distinct(F.split(text, " "))).alias("_term"))
    hashed = terms.select(*keys, F.xxhash64("_term").alias("_h"), F.char_length("_term").cast("long").alias("_w"))
    votes = hashed.groupBy(*keys).agg(F.sum("_w").alias("_all"), *(
        F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(_HALVES)) * F.col("_w")).alias(f"_v{i}")
        for i in range(BITS // 2)))

    def bit(i: int) -> Column:
        sums = F.col(f"_v{i % 32}")
        count = F.shiftrightunsigned(sums, 32) if i >= 32 else sums.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(2 * count > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    return votes.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs ``a, b`` (``a < b``) of distinct values of ``fingerprint`` that differ in 1 to ``radius`` bits.

    The bits form ``radius + spare`` blocks.  Whatever bits differ, ``spare``
    blocks are equal: for each choice of so many, a table puts those first,
    and equal beginnings are compared.  Copies share one row, so they make
    no pairs; nulls are left out.
    """
    blocks = radius + spare
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), spare)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    distinct = prints.where("fingerprint is not null").select("fingerprint").distinct()
    tables = distinct.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "head"))
    a, b = (tables.withColumnRenamed("fingerprint", side) for side in "ab")
    return (a.join(b, ["table", "head"]).where("a < b and bit_count(a ^ b) <= " + str(int(radius)))
            .select("a", "b").distinct())

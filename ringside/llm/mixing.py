"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A source whose target reaches its size
gives certain whole copies of all its documents.  For the rest of the target,
a document is included with a probability in proportion to its size, or for
certain where that reaches 1: documents are ranked by random odds divided by
their inclusion odds, and the lowest ranks are taken until the words are
reached.  What a document contributes follows from its own id and size and one
row of its source's plan, so the texts are never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringside.session import work_dir

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the ranks; words are summed by slice first, so that no source is sorted as a whole.
SLICES = 4096
#: Of the documents taken last, how many may make room for another one that brings the words closer to the target.
LAST = 16


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source_col: str = "source") -> Column:
    """The source as a key that orders by code point, null last."""
    return F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(source_col, F.lit("")).alias("name"))


def _stored(df: DataFrame) -> DataFrame:
    """The rows written and read again: Spark then knows their size, and sends small tables to every executor."""
    path = f"{work_dir(df.sparkSession).rstrip('/')}/mix-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows ``key, weight, source_size``.

    Targets share ``share`` times all sizes by weight, stop at ``most`` times
    the source's size, and what is above goes to the others by weight until
    none is above.
    """
    # Sources reach their limit in the order of limit by weight: the level at
    # which the others share what is left tells where that ends.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sources.withColumn("limit", most * F.col("source_size"))
              .withColumn("total", share * F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return (ranked.withColumn("level", F.max(open_level).over(Window.partitionBy()))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
            .select("key", "source_size", "target"))


def _chance(id_col: str, seed: int) -> Column:
    """A number in (0, 1) that only the id and the seed decide."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11).cast("double") + 0.5) / float(1 << 53)


def _rank(planned: DataFrame) -> Column:
    """Random odds by inclusion odds, as a number in (0, 1) that keeps their order; certain documents come first."""
    inclusion = F.least(F.greatest(F.col("size") * F.col("by_size"), F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = (F.col("chance") / (1 - F.col("chance"))) / (inclusion / (1 - inclusion))
    return odds / (1 + odds)


def plan_mix(docs: DataFrame, weigh: Column, *, share: float = 1.5, most: float = 2.0, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix; returns ``(sized, plan)``.

    ``weigh`` gives a source's weight from ``place``, its place by code point
    from 0, null last.  ``sized`` has ``id, key, size, chance`` for every
    document, ``plan`` one row per source: its size and target, the certain
    copies, the last rank taken for one more, and up to one document to add
    and one to leave out, which bring the words closest to the target.  Null
    texts have no words; repeated ids share their chance and so their fate.
    """
    work_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), source_key(source_col).alias("key"),
                        word_count(text_col).alias("size"), _chance(id_col, seed).alias("chance")).checkpoint()
    sources = (sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
               .withColumn("place", F.row_number().over(Window.orderBy("key")) - 1)
               .select("key", "source_size", "squares", weigh.cast("double").alias("weight")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Within rounding of a whole number, the copies are certain.
    aimed = _stored(targets(sources, share, most).join(sources.select("key", "squares"), "key")
                    .withColumn("copies", F.floor(ratio + 1e-9).cast("int"))
                    .withColumn("wanted", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
                    # With probabilities of size times this, the words expected are the words wanted.
                    .withColumn("by_size", F.coalesce(F.try_divide("wanted", "squares"), F.lit(0.0))).drop("squares"))
    joined = sized.join(aimed, "key")
    ranked = joined.select("key", "id", "size", "wanted", _rank(joined).alias("rank")).withColumn(
        "slice", F.floor(F.col("rank") * SLICES).cast("int"))
    slices = _stored(ranked.groupBy("key", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
                     .withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("slice")) - F.col("words"))
                     .where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted")))
                     .groupBy("key").agg(F.min("slice").alias("slice"), F.min("before").alias("before")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    within = (ranked.join(slices, ["key", "slice"]).withColumn("running", running)
              .where(F.col("running") <= F.col("wanted"))
              .groupBy("key").agg(F.max("rank").alias("cut"), F.max("running").alias("reached")))
    # Where the last slice gives nothing, its lower end is the cut.
    cuts = _stored(aimed.join(slices, "key", "left").join(within, "key", "left")
                   .withColumn("missing", F.col("wanted") - F.coalesce("reached", "before", F.lit(0.0)))
                   .select("key", "source_size", "target", "copies", "by_size", "missing",
                           F.coalesce("cut", F.col("slice") / SLICES - 1e-15, F.when(F.col("wanted") > 0, 2.0).otherwise(-1.0)).alias("cut")))
    aside = ranked.select("key", "id", "size", "rank").join(cuts.select("key", "cut", "missing"), "key").where("missing > 0 and size > 0")
    last = Window.partitionBy("key").orderBy(F.desc("rank"), "id")
    taken = aside.where("rank <= cut").withColumn("n", F.row_number().over(last)).where(F.col("n") <= LAST)
    nobody = cuts.select("key", F.lit(None).cast(sized.schema["id"].dataType).alias("gone"), F.lit(0).cast("long").alias("room"))
    leaving = taken.select("key", F.col("id").alias("gone"), F.col("size").alias("room")).unionByName(nobody)
    # One document of each size stands for all.
    spare = aside.where("rank > cut").groupBy("key", "size", "missing").agg(F.min("id").alias("extra"))
    off = F.abs(F.col("size") - F.col("room") - F.col("missing"))
    best = (spare.join(leaving, "key").where(off < F.col("missing")).groupBy("key")
            .agg(F.min(F.struct(off.alias("off"), "room", "size", "extra", "gone")).alias("best")))
    return sized, _stored(cuts.drop("missing").join(best.select("key", "best.extra", "best.gone"), "key", "left"))


def copies(planned: DataFrame) -> Column:
    """How often the mix takes a row of ``sized`` joined with its source's plan."""
    gone = F.coalesce(F.col("id") == F.col("gone"), F.lit(False))
    more = ((_rank(planned) <= F.col("cut")) & ~gone) | F.coalesce(F.col("id") == F.col("extra"), F.lit(False))
    return F.col("copies") + more.cast("int")


def mix_table(docs: DataFrame, weigh: Column, **options) -> DataFrame:
    """``id, size, source_size, target, taken`` for every document: the words that the mix takes of it."""
    sized, plan = plan_mix(docs, weigh, **options)
    planned = sized.join(plan, "key")
    return planned.select("id", "size", "source_size", "target", (copies(planned) * F.col("size")).alias("taken"))


def mix(docs: DataFrame, weigh: Column, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 7, **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: each as often as the plan takes it."""
    _, plan = plan_mix(docs, weigh, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **options)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(row.alias("row"), F.col(id_col).alias("id"), source_key(source_col).alias("key"),
                        word_count(text_col).alias("size"), _chance(id_col, seed).alias("chance"))
    planned = keyed.join(plan, "key")
    return (planned.select("row", copies(planned).alias("n")).where("n > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*"))

"""Shards of near-equal bytes by sampled splitters, with DataFrame functions only.

Records are ordered by a hash of their text, so equal texts stay together.  A
sample that takes records by size gives the boundaries of many key ranges; a
range that still holds too much (one text with very many copies) is
subdivided by the records' ids.  The bytes before each range then place every
record, and each shard is one stretch of that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringside.session import work_dir

#: Bytes a record takes beside its text.
OVERHEAD = 16


def _share(*cols: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def splitters(records: DataFrame, total: int, ranges: int, per_range: int = 32) -> list[int]:
    """Boundaries of about equal bytes from a sample of about ``per_range`` keys a range, taken by size."""
    wanted = ranges * per_range
    sample = records.where(_share(F.lit("sample"), F.col("id"), F.col("key")) < F.col("size") * (wanted / max(total, 1)))
    keys = sorted(r.key for r in sample.select("key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                  ranges_per_shard: int = 8) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every record.

    Shards hold near-equal bytes; ``slot`` counts a shard's records from 0
    without gaps.  A null text has no bytes, and repeated records each get a
    slot of their own.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")).checkpoint()
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    bounds = splitters(records, total, ranges)
    index = F.expr(f"size(filter(array({','.join(f'{b}L' if b > -2**63 else 'cast(-9223372036854775808 as bigint)' for b in bounds)}), s -> s < key))") if bounds else F.lit(0)
    ranged = records.withColumn("range", index)
    # Ranges above twice their share are subdivided; one row per range is broadcast.
    usual = max(total / ranges, 1)
    parts = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", F.when(F.col("bytes") > 2 * usual, F.ceil(F.col("bytes") / usual)).otherwise(1).alias("parts"))
    cut = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.floor(_share(F.lit("part"), F.col("id")) * F.col("parts")).cast("int")).drop("parts")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    order = Window.partitionBy("range", "part").orderBy("key", "id", "size", "text_crc32")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    placed = (cut.withColumn("running", running).withColumn("row", F.row_number().over(order))
              .join(F.broadcast(starts), ["range", "part"])
              .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("row") - 1).alias("place"),
                      F.least(F.floor(middle * (shards / max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"))
              .checkpoint())
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, *, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in slot order; ids must be unique."""
    placed = docs.select(F.col(id_col).alias("_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")).join(
        assigned.select(F.col(id_col).alias("_id"), "shard", "slot"), "_id")
    files = max(placed.sparkSession.sparkContext.defaultParallelism, math.isqrt(assigned.count()) + 1)
    (placed.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("_row").alias("record")).write.partitionBy("shard").parquet(path))

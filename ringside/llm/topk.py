"""Exact top-k inner-product search, a block of documents at a time.

Vectors lie in blocks of neighbouring ids, each with its highest and lowest
value by dimension and its vectors as one matrix (the block's forward index).
For a query, the sum of the best contributions any vector of a block could
make bounds the block's scores.  Blocks are visited from the highest bound
down until the bounds fall below the query's k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringside.session import work_dir

BLOCK_ROWS = 512
#: Blocks and queries that meet in one task.
SLICE_BLOCKS, GROUP_QUERIES = 24, 2048


def quantised(vectors: DataFrame, scale: float, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, v`` with each component as ``floor(scale * x)``; vectors null or with null or non-finite parts are left out."""
    x = F.col("x")
    bad = F.exists("x", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
            .where(x.isNotNull() & F.col("id").isNotNull()).where(~bad)
            .select("id", F.transform("x", lambda e: F.floor(F.lit(float(scale)) * e).cast("long")).alias("v")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array; shorter vectors end in zeros."""
    size = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), int(size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def blocks(vectors: DataFrame) -> DataFrame:
    """``first, ids, dims, v``: up to 512 vectors of neighbouring ids in a row, as bytes of 64-bit integers."""
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids, v = part.column(0).to_numpy(), _matrix(part.column(1))
                yield pa.RecordBatch.from_pylist([{"first": int(ids[0]), "ids": ids.astype(np.int64).tobytes(),
                                                   "dims": v.shape[1], "v": v.tobytes()}],
                                                 pa.schema([("first", pa.int64()), ("ids", pa.binary()),
                                                            ("dims", pa.int32()), ("v", pa.binary())]))

    return (vectors.repartitionByRange(parts, "id").sortWithinPartitions("id")
            .mapInArrow(pack, "first long, ids binary, dims int, v binary"))


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ``(scores, ids)`` per query over blocks of ``(ids, vectors)``, ties to smaller ids; -1 ids are empty."""
    dims = max([queries.shape[1], *(v.shape[1] for _, v in held)])
    pad = lambda m: np.pad(m, ((0, 0), (0, dims - m.shape[1])))
    queries, held = pad(queries), [(i, pad(v)) for i, v in held]
    largest = max((int(np.abs(v).max(initial=0)) for _, v in held), default=0) * int(np.abs(queries).max(initial=0))
    exact = np.float64 if largest * max(dims, 1) < 2 ** 53 else np.int64  # both exact; doubles multiply faster
    q = queries.astype(exact)
    tops = np.stack([v.max(0) for _, v in held]).astype(exact)
    lows = np.stack([v.min(0) for _, v in held]).astype(exact)
    bound = (np.maximum(q, 0) @ tops.T + np.minimum(q, 0) @ lows.T).astype(np.int64)
    order = np.argsort(-bound, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    scores, ids = np.full((len(q), k), none), np.full((len(q), k), -1, np.int64)
    index = [(i, v.astype(exact).T) for i, v in held]
    for step in range(len(held)):
        block = order[:, step]
        live = (bound[np.arange(len(q)), block] >= scores[:, -1]) | (ids[:, -1] == -1) & (scores[:, -1] == none)
        if not live.any():
            break
        for b in np.unique(block[live]):
            rows = np.flatnonzero(live & (block == b))
            found, vectors = index[b]
            new = (q[rows] @ vectors).astype(np.int64)
            new_ids = np.broadcast_to(found, new.shape).copy()
            own = new_ids == query_ids[rows, None]
            new[own], new_ids[own] = none, -1
            all_scores, all_ids = np.hstack([scores[rows], new]), np.hstack([ids[rows], new_ids])
            best = np.lexsort((all_ids, -all_scores.astype(np.float64) if exact is np.float64 else ~all_scores))[:, :k]
            scores[rows] = np.take_along_axis(all_scores, best, 1)
            ids[rows] = np.take_along_axis(all_ids, best, 1)
    return scores, ids


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, *, scale: float = 256.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: each query's k highest integer inner products, ties to smaller ids.

    ``is_query`` picks the queries by ``id``.  Every other row is a candidate;
    repeated rows count as often as they stand there.  Queries meet slices of
    the blocks, so that no task holds all of either.
    """
    work_dir(vectors.sparkSession)
    ready = quantised(vectors, scale, id_col=id_col, vector_col=vector_col).checkpoint()
    queries, held = ready.where(is_query), blocks(ready)
    slices = math.ceil(ready.count() / (BLOCK_ROWS * SLICE_BLOCKS)) or 1
    groups = math.ceil(queries.count() / GROUP_QUERIES) or 1
    asked = queries.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("g"), "id", "v",
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("s"))
    given = held.select("*", F.pmod(F.xxhash64("first"), F.lit(slices)).alias("s"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("g"))

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(asked) or not len(given):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        asked, ids = asked.combine_chunks(), asked["id"].to_numpy()
        held = [(np.frombuffer(i.as_py(), np.int64), np.frombuffer(v.as_py(), np.int64).reshape(-1, d.as_py()))
                for i, d, v in zip(given["ids"], given["dims"], given["v"]) if d.as_py()]
        if not held:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        scores, found = search_blocks(ids, _matrix(asked["v"].chunk(0)), held, k)
        real = scores > np.iinfo(np.int64).min
        return pa.table([np.repeat(ids, k)[real.ravel()], found[real], scores[real]], names=names)

    partial = (asked.groupBy("g", "s").cogroup(given.groupBy("g", "s"))
               .applyInArrow(meet, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

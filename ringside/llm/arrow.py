"""Applying a function to the texts of a table in Arrow chunks of bounded bytes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 2 << 20
#: What every text counts for beside its bytes, as an operator also holds fixed-size figures of each.
TEXT_BYTES = 1 << 10


def byte_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of consecutive runs of texts that hold about ``chunk_bytes`` each."""
    if not len(texts):
        return
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + TEXT_BYTES
    chunk = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(texts)]):
        yield int(a), int(b - a)


def let_go() -> None:
    """Free what a task has left: workers outlive it, and idle ones should not hold memory that the JVM beside them needs."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], list]], fields: str, *,
              id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: its id and what a function makes of its text.

    ``start()`` runs once in each task and returns the function, which takes
    an Arrow array of texts and returns one array per column of ``fields`` (a
    DDL list).  Null texts arrive as empty ones.  Other columns stay behind,
    so their names can't clash.
    """
    slim = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    made_fields = StructType.fromDDL(fields)
    schema = StructType([slim.schema["_id"], *made_fields])
    names = made_fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            texts = batch.column(1)
            for at, n in byte_chunks(texts, chunk_bytes):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in apply(texts.slice(at, n))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), *made], names=["_id", *names])
        apply = None
        let_go()

    return slim.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def rows_as_ids(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, text`` with the whole row as one column, to serve as the id where rows are filtered by what their text gives."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))


def words(texts: pa.Array, sep: str = " ") -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Texts split at ``sep``: the code of each piece, the distinct pieces and each text's first piece.

    Returns ``(codes, distinct, offsets)``: the pieces of text ``i`` are
    ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """
    pieces = pc.split_pattern(texts, sep) if sep else pc.utf8_split_whitespace(texts)
    coded = pc.dictionary_encode(pieces.flatten())
    offsets = pieces.offsets.to_numpy()
    return coded.indices.to_numpy(), coded.dictionary, offsets - offsets[0]

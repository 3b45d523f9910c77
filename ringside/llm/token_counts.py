"""Token counts of whole texts, with only the lengths leaving the workers.

Texts are handled in chunks of equal bytes and cut at spaces between words.
No piece of the vocabulary reaches over such a space, so the pieces encode
apart exactly as they do inside the text, and each distinct piece of a chunk
is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.arrow import map_texts, words

#: SentencePiece writes a space as this character.
MARK = "▁"
#: A space after a character other than a space or its mark, and not at the end: the text may be cut here.
_SAFE = re.compile(f"(?<=[^ {MARK}]) (?!\\Z)")
#: Lengths of distinct pieces remembered by a worker; beyond it the memory starts anew.
REMEMBERED = 100_000


def safe_to_cut(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether cutting at spaces between words leaves the tokens of this model as they are."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
            and model.encode(" a  b ", out_type=str)[0].startswith(MARK)
            and model.encode("a b") == model.encode("a") + model.encode("b")
            and len(model.encode("a  b")) > len(model.encode("a b")))


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = 2 << 20) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row, as the SentencePiece model encodes the whole text.

    No begin, end or other special token is added, and their strings inside a
    text are ordinary text.  Null and empty texts have no tokens.  A model
    that joins words over spaces, or that changes spaces, encodes whole texts.
    """
    with open(os.path.expanduser(model_file), "rb") as f:
        proto = f.read()
    cut = safe_to_cut(sentencepiece.SentencePieceProcessor(model_proto=proto))

    def start() -> Callable[[pa.Array], list]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        known: dict[str, int] = {}

        def lengths(texts: list[str]) -> list[int]:
            return [len(x) for x in model.encode(texts, num_threads=1)]

        def count(texts: pa.Array) -> list:
            n_bytes = pa.compute.binary_length(texts).cast(pa.int64())
            if not cut:
                return [n_bytes, lengths(texts.to_pylist())]
            codes, distinct, offsets = words(texts)
            pieces = distinct.to_pylist()
            new = [p for p in pieces if p not in known]
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = pieces
            known.update(zip(new, lengths(new)))
            # Next to a run of spaces, pieces don't encode apart.
            odd = np.array([not p or p.endswith(MARK) for p in pieces], dtype=bool)
            size = np.fromiter((known[p] for p in pieces), np.int64, len(pieces))
            total = np.add.reduceat(size[codes], offsets[:-1])
            for i in np.flatnonzero(np.logical_or.reduceat(odd[codes], offsets[:-1])):
                total[i] = sum(lengths(_SAFE.split(texts[int(i)].as_py())))
            return [n_bytes, total]

        return count

    return map_texts(docs, start, "n_bytes long, n_tokens long", id_col=id_col, text_col=text_col,
                     chunk_bytes=chunk_bytes)


def with_limit(counts: DataFrame, limit: int) -> DataFrame:
    """Add ``over_limit``: whether a text needs more than ``limit`` tokens."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

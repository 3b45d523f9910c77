"""Quality scores from compression: does a text compress better beside good or beside bad text?

Two zstandard dictionaries are built, one from labelled good text and one from
labelled bad text.  A text is cut into blocks, each block is compressed with
either dictionary, and the normalised difference of the two sizes is the
evidence.  A logistic curve fitted on other labelled documents turns it, given
how well the text compresses at all, into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.arrow import map_texts
from ringside.session import work_dir

#: Blocks are compressed apart, so a long text can't outgrow the dictionaries.
BLOCK = 2048
LEVEL = 3


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def sample_labelled(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id, text, label`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Null labels are left out; a document labelled twice takes the smaller label.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows)
              .groupBy("id").agg(F.min("label").alias("label")))
    # At most `rows` pairs of numbers are broadcast.
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id"))


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the weights of the logistic curve; small enough to travel with each task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def sizes(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Function of texts: bytes of each, and compressed beside good and bad text."""
        packers = []
        for raw in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(raw)
            d.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False))

        def measure(texts: pa.Array) -> list[np.ndarray]:
            out = np.zeros((3, len(texts)))
            for i, text in enumerate(texts.cast(pa.binary())):
                raw = text.as_py()
                blocks = _blocks(raw)
                out[:, i] = len(raw), *(sum(len(p.compress(b)) for b in blocks) for p in packers)
            return list(out)

        return measure

    def probability(self, n: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(n, good, bad) @ np.array(self.weights), -30, 30)))

    def score(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, score`` for every row: the probability that its whole text is good.

        Null and empty texts give no evidence and take the score of a text
        that compresses alike beside both.
        """
        def start() -> Callable[[pa.Array], list[np.ndarray]]:
            measure = self.sizes()
            return lambda texts: [self.probability(*measure(texts))]

        return map_texts(docs, start, "score double", id_col=id_col, text_col=text_col)


def _features(n: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Constant, normalised size difference and compressed share; an empty text counts as incompressible."""
    both = np.maximum(good + bad, 1)
    return np.stack([np.ones(len(n)), 10 * (bad - good) / both, np.where(n > 0, 2.5 * both / np.maximum(n, 1), 2.5)], 1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by damped Newton steps."""
    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.05 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        t = 1.0
        while t > 1e-4 and loss(w + t * step) > loss(w):
            t /= 2
        w = w + t * step
        if np.abs(t * step).max() < 1e-8:
            break
    return w


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-size:] or b"        "


def fit_quality(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", max_rows: int = 12_000, blocks_per_class: int = 3_000,
                dictionary_bytes: int = 65_536) -> CompressionClassifier:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Half of them give the blocks for the dictionaries, of which at most
    ``blocks_per_class`` for either label reach the driver; of the other half
    only three sizes each do.  Without labelled rows every text scores 0.5.
    """
    work_dir(docs.sparkSession)
    sample = sample_labelled(docs, labels, label_col, max_rows, id_col=id_col, text_col=text_col).checkpoint()
    first = F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks = _blocks(text.as_py().encode())
                if blocks:
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(blocks), pa.int32()),
                                                      pa.array(blocks, pa.binary())], names=["label", "block"])

    blocks = sample.where(first).select("label", "text").mapInArrow(cut, "label int, block binary")

    def dictionary(which: Column) -> bytes:
        rows = blocks.where(which).orderBy(F.xxhash64("block"), "block").limit(blocks_per_class).collect()
        return _dictionary([bytes(r.block) for r in rows], dictionary_bytes)

    model = CompressionClassifier(dictionary(F.col("label") > 0), dictionary(F.col("label") <= 0), (0.0, 0.0, 0.0))
    sized = map_texts(sample.where(~first), model.sizes, "n double, good double, bad double", id_col="label")
    rows = np.array([tuple(r) for r in sized.collect()], dtype=float).reshape(-1, 4)
    if not len(rows):
        return model
    weights = _logistic(_features(rows[:, 1], rows[:, 2], rows[:, 3]), (rows[:, 0] > 0).astype(float))
    return CompressionClassifier(model.good, model.bad, tuple(map(float, weights)))

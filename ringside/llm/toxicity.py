"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text is the set of its words, neighbouring pairs and pairs with one word
between, each hashed to one of 2^20 coordinates.  FTRL-proximal gives every
coordinate its own learning rate and sets most weights to exactly zero, so
that the model is a short list of coordinates and weights that travels with
each task.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.arrow import map_texts, words
from ringside.llm.quality import sample_labelled
from ringside.session import work_dir

BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _coordinates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, coordinate)`` of every word, pair and skip-pair of the texts, repeats included.

    Case and punctuation around words don't count.
    """
    codes, distinct, offsets = words(pc.utf8_lower(texts), "")
    hashes = np.array([zlib.crc32((w.strip(string.punctuation) or w).encode()) for w in distinct.to_pylist()],
                      dtype=np.uint64)
    word = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    grams, owners = [word], [owner]
    for gap, factor in ((1, 3), (2, 5)):
        same = owner[:-gap] == owner[gap:]
        grams.append((word[:-gap] * np.uint64(factor) + word[gap:])[same])
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(grams) * _MIX >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The nonzero weights by coordinate, and the bias."""

    at: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, score`` for every row: the probability that its whole text is toxic.

        Null and empty texts have no words and score by the bias alone.
        """
        def start() -> Callable[[pa.Array], list[np.ndarray]]:
            table = np.zeros(1 << BITS, np.float32)
            table[self.at] = self.weights

            def score(texts: pa.Array) -> list[np.ndarray]:
                owner, at = _coordinates(texts)
                live = np.flatnonzero(table[at])
                once = np.unique((owner[live].astype(np.int64) << BITS) | at[live])
                total = np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], len(texts)) + self.bias
                return [1 / (1 + np.exp(-np.clip(total, -30, 30)))]

            return score

        return map_texts(docs, start, "score double", id_col=id_col, text_col=text_col)


def ftrl(examples: list[tuple[int, np.ndarray]], *, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0,
         l2: float = 1.0, epochs: int = 3) -> ToxicityModel:
    """FTRL-proximal over ``(label, coordinates)`` examples with binary features."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for label, at in examples:
            zs, ns = z[at], n[at]
            w, bias = weights(zs, ns), -bias_z * alpha / (beta + bias_n ** 0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[at] = ns + g * g
            bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n ** 0.5) / alpha * bias
            bias_n += g * g
    w = weights(z, n)
    at = np.flatnonzero(w)
    return ToxicityModel(at.astype(np.int32), w[at].astype(np.float32), float(-bias_z * alpha / (beta + bias_n ** 0.5)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", max_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Online learning sees one example after another, so the sample trains on
    the driver.  Coordinates of a single document stay behind: each epoch moves
    them by less than 1, so three never pass ``l1`` and their weight is zero
    throughout.  The model equals one trained on whole texts.  Without labelled
    rows every text scores 0.5.
    """
    work_dir(docs.sparkSession)
    sample = sample_labelled(docs, labels, label_col, max_rows, id_col=id_col, text_col=text_col)

    def start() -> Callable[[pa.Array], list]:
        def features(texts: pa.Array) -> list:
            owner, at = _coordinates(texts)
            once = np.unique((owner.astype(np.int64) << BITS) | at)
            starts = np.searchsorted(once >> BITS, np.arange(len(texts) + 1))
            return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                             pa.array((once & ((1 << BITS) - 1)).astype(np.int32)))]

        return features

    tagged = sample.select(F.struct("label", "id").alias("key"), "text")
    made = map_texts(tagged, start, "at array<int>", id_col="key").checkpoint()
    counts = made.select(F.explode("at").alias("at")).groupBy("at").count()
    common = np.zeros(1 << BITS, bool)
    common[counts.where("count > 1").select("at").toArrow()["at"].to_numpy()] = True

    def keep_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1)
            flat, offsets = at.flatten().to_numpy(), at.offsets.to_numpy()
            kept = common[flat]
            ends = np.append(0, np.cumsum(kept))[offsets - offsets[0]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(flat[kept]))], names=["key", "at"])

    # Arrow buffers hold the whole sample; each example is a view of them.
    examples = []
    for batch in made.mapInArrow(keep_common, made.schema).toArrow().to_batches():
        values, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
        for key, a, b in zip(batch.column(0).to_pylist(), ends, ends[1:]):
            examples.append((zlib.crc32(str(key["id"]).encode()), str(key["id"]), int(key["label"] > 0), values[a:b]))
    examples.sort(key=lambda e: e[:2])
    return ftrl([e[2:] for e in examples])

"""Turns raw documents into token ids ready for training, stage by stage.

Bad and toxic documents go, one document of each group of near copies stays,
sources are mixed to their weights, and the mix is encoded.  Each stage is
written as Parquet and read again by the next, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm.arrow import rows_as_ids
from ringside.llm.bpe import build_codec
from ringside.llm.jobs import THRESHOLD, table, weights_in_turn
from ringside.llm.mixing import mix
from ringside.llm.near_duplicates import one_of_each
from ringside.llm.quality import fit_quality
from ringside.llm.toxicity import fit_toxicity
from ringside.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is probably good; null and empty texts give no evidence against them."""
    model = fit_quality(docs, table(spark, source_dir, "labels"))
    scored = model.score(rows_as_ids(docs), id_col="row")
    empty = F.coalesce(F.length("row.text"), F.lit(0)) == 0
    return scored.where((F.col("score") >= THRESHOLD) | empty).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is probably not toxic; null and empty texts aren't."""
    model = fit_toxicity(docs, table(spark, source_dir, "labels"))
    scored = model.score(rows_as_ids(docs), id_col="row")
    empty = F.coalesce(F.length("row.text"), F.lit(0)) == 0
    return scored.where((F.col("score") < THRESHOLD) | empty).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of copies and near copies, the one with the smallest id."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mix(docs, weights_in_turn())


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, token_ids`` of every document of the mix."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return build_codec(docs, vocabulary).encode(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over ``documents``; the stages' tables lie in a new folder below the shared work folder."""
    root = f"{work_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

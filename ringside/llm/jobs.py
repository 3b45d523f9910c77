"""Jobs over a folder of stored tables: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm.bpe import build_codec
from ringside.llm.mixing import mix_table
from ringside.llm.near_duplicates import near_duplicates
from ringside.llm.pieces import piece_digests
from ringside.llm.quality import fit_quality
from ringside.llm.shards import assign_shards
from ringside.llm.token_counts import count_tokens, with_limit
from ringside.llm.topk import top_k
from ringside.llm.toxicity import fit_toxicity

#: A document is called good, or toxic, from this probability on.
THRESHOLD = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good text, learnt without the held-out fifth of the labels."""
    docs = table(spark, source_dir, "documents")
    model = fit_quality(docs, table(spark, source_dir, "labels").where(_fold(5) != 0))
    return _decided(model.score(docs), _fold(5) == 0)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt without the held-out quarter of the labels."""
    docs = table(spark, source_dir, "documents")
    model = fit_toxicity(docs, table(spark, source_dir, "labels").where(_fold(4) != 2))
    return _decided(model.score(docs), _fold(4) == 2)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each whole document, and whether it outgrows a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_limit(count_tokens(table(spark, source_dir, "documents"), model), 4096)


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, proving the round trip."""
    docs = table(spark, source_dir, "documents")
    return build_codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).digest(docs)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, an end id behind them, and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(table(spark, source_dir, "documents"), model, end=True)


def weights_in_turn() -> Column:
    """Sources weigh 5, 2 and 1 in turn, in the order of their names."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, sources weighing 5, 2, 1 in turn."""
    return mix_table(table(spark, source_dir, "documents"), weights_in_turn()).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes over all documents, with each document's slot in its shard."""
    shards = assign_shards(table(spark, source_dir, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors by inner product of every fiftieth vector, searched exactly among all."""
    return top_k(table(spark, source_dir, "embeddings"), F.col("id") % 50 == 0)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to, named by its smallest id."""
    return near_duplicates(table(spark, source_dir, "documents"))

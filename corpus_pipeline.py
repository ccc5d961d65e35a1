"""Training corpus pipeline: from raw documents to token ids.

Each stage takes what the one before it kept: quality rules, one document of
each family of near copies, removal of repeated passages, a mix of the sources
by weight, and byte-level BPE. Stages are written as tables and read again, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, jaccard, mixing, quality, repeats
from fleetlens.session import materialize, run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document or earlier in the same one."""
    return repeats.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight; a document that the mix takes twice is there twice."""
    mix = mixing.plan_mix(mixing.word_sizes(docs))
    return mixing.mix_documents(docs, mix).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the number of tokens."""
    encoded = bpe.encode(docs, bpe.rank_encoder(bpe.read_ranks()), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", remove_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{out}/{number}")
    return docs

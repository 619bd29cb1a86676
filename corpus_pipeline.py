"""Clean a document table and encode it for training, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.config import state_dir
from sparkrec.llm import byte_bpe, exact_dedup, language_id, simhash, source_mixing
from sparkrec.llm.queries import byte_bpe_definition
from sparkrec.sources.tables import read_table


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without any letter go.

    Where no document says its language, none can be learned, and all with letters stay.
    """
    model = language_id.fit_languages(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = language_id.language_column(model)
    return docs.filter(language["lang_pred"] != language_id.UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of under-weighted sources up to twice, stored in training order."""
    counted = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.col("doc_id").alias("key"),
        F.col("source").alias("origin"),
        source_mixing.token_estimate("text").alias("n_tokens"),
    )
    mixed = source_mixing.mix_sources(counted, "n_tokens", key="key", source="origin")
    return mixed.orderBy("mix_block", "mix_order").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, in place of its text."""
    return byte_bpe.encode_documents(docs, byte_bpe_definition(), ids="token_ids").drop("text")


STAGES = [
    ("language identification", drop_unknown_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next stage."""
    folder = f"{state_dir(spark, sf_dir, 'corpus')}/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs

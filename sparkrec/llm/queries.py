"""The training-data operators on whole tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    fill_in_middle,
    language_id,
    personal_data,
    phrase_mining,
    repeated_passages,
    secret_scan,
    simhash,
    source_mixing,
    unigram_tokens,
)
from sparkrec.llm.spans import joined_spans
from sparkrec.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_definition(folder: str | None = None) -> str:
    with open(vocabulary(BYTE_BPE_FILE, folder), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a document is kept from training: one of ``parts`` equal parts, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's places in a training order that mixes sources to target weights."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", source_mixing.token_estimate("text").alias("n_tokens")
    )
    return source_mixing.mix_sources(docs, "n_tokens")


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document when passages of 400 bytes that repeat are removed."""
    found = repeated_passages.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.round_trip(read_table(spark, sf_dir, "documents"), byte_bpe_definition())


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every text, with the size of its group."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    held = held_out(4, 2)
    model = language_id.fit_languages(docs.filter(~held))
    return docs.select(
        "doc_id", held.alias("held_out"), language_id.language_column(model).alias("language")
    ).select("doc_id", "held_out", "language.*")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary: the pieces and scores of a public model file."""
    pieces = unigram_tokens.read_vocabulary(vocabulary(PIECE_FILE))
    return unigram_tokens.count_tokens(read_table(spark, sf_dir, "documents"), pieces)


def _span_report(found: DataFrame, kinds: list[str], base: list[str]) -> DataFrame:
    """doc_id, a count for each base kind, a digest of the base spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    in_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined_spans(in_base, base), 256).alias("base_sha256"),
        joined_spans(F.col("spans"), kinds).alias("spans"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: assignments, access keys, long hex strings and more."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    return _span_report(found, [r.name for r in secret_scan.RULES], ["assign", "access", "hex"])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: addresses, card, phone and account numbers."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return _span_report(found, [k.name for k in personal_data.KINDS], ["email", "ip", "card", "phone"])


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.similar_vectors(read_table(spark, sf_dir, "embeddings"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's best phrases of 2 to 5 words, which occur together far more often than apart."""
    return phrase_mining.mine_phrases(read_table(spark, sf_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256"),
    )

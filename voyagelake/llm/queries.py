"""Named corpus jobs over a data folder: ``(spark, root) -> DataFrame``.

``root`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
for the quality rules ``labels.parquet`` (``doc_id, quality``), for the vector
codes ``embeddings.parquet`` (``vec_id, embedding, label``) and for the search
``benchmark.parquet`` (``item_id, text``). Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.llm import (
    encoding, exact_dedup, lexical_search, line_dedup, mixing, near_dedup, personal_data, quality_rules, secrets, sharding, token_files,
    vector_codes,
)
from voyagelake.llm.frames import documents
from voyagelake.session import workspace


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_text(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level encoding of every document and its decoding, as digests."""
    return encoding.round_trip(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned out, in random order."""
    docs = documents(spark, root)
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document and how many of them look live."""
    return secrets.find_secrets(documents(spark, root))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(documents(spark, root))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as a packed token file and lists its documents from that file."""
    path = f"{workspace(spark, 'corpus')}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_file(documents(spark, root), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_documents(spark, path)


def rated_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    return quality_rules.quality_report(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, at least 85% alike."""
    return near_dedup.near_duplicates(documents(spark, root), percent=85)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in 40 shards of near-equal bytes."""
    return sharding.shard_documents(documents(spark, root), shards=40)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every vector, with its error."""
    return vector_codes.compression_report(spark.read.parquet(f"{root}/embeddings.parquet"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.best_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_items(spark: SparkSession, root: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers and other personal data per document."""
    return personal_data.personal_data_report(documents(spark, root))

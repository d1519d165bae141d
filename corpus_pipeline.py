"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame that is written and read again
before the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.llm import encoding, line_dedup, mixing, near_dedup, quality_rules
from voyagelake.llm.frames import documents, stored
from voyagelake.llm.queries import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that consist of such lines only."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source gets its target share, and shuffle them."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document; ``decodes`` says whether its ids give back the text."""
    codec = encoding.Codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    both = docs.select("doc_id", "lang", "source", "text", codec.there_and_back(F.col("text")).alias("both")).select("*", "both.*")
    back = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "lang", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", back.alias("decodes"))


STAGES = [("quality", quality), ("lines", lines), ("near duplicates", near_duplicates), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs

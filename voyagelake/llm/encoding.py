"""Encode documents to token ids and decode ids to text, with the byte-pair transducer."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.llm.byte_pairs import TextEncoder, decode_stream, read_ranks


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TextEncoder:
    """The process's encoder; tasks that run later in the same worker find its tables filled."""
    return TextEncoder(read_ranks(ranks))


class Codec:
    """Column functions for one rank file, which the driver reads and broadcasts."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        def packed(texts: pd.Series) -> pd.Series:
            encoder = _encoder(ranks.value)
            return texts.map(lambda text: encoder.encode(text or ""))

        def unpacked(ids: pd.Series) -> pd.Series:
            tokens = _encoder(ranks.value).transducer.tokens
            return ids.map(lambda one: "".join(decode_stream(tokens, one or b"")))

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return packed(texts)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            return unpacked(ids)

        @F.pandas_udf("ids binary, decoded string")
        def there_and_back(texts: pd.Series) -> pd.DataFrame:
            ids = packed(texts)
            return pd.DataFrame({"ids": ids, "decoded": unpacked(ids)})

        self._encode, self._decode, self._there_and_back = encode, decode, there_and_back

    def encode(self, text: Column) -> Column:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null or empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of such ids; empty for null."""
        return self._decode(ids)

    def there_and_back(self, text: Column) -> Column:
        """The ``ids`` of a text and the text ``decoded`` from them.

        Spark would encode each text twice for ``encode`` beside a ``decode`` of its result.
        """
        return self._there_and_back(text)


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``, whole texts, nothing shuffled."""
    return docs.select("doc_id", Codec(docs.sparkSession, ranks_path).encode(F.col("text")).alias("ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. Null and empty texts
    have no tokens. Rows with null or repeated ids each get a result; other
    columns are ignored.
    """
    codec = Codec(docs.sparkSession, ranks_path)
    both = docs.select("doc_id", codec.there_and_back(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )

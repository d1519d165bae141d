"""Token ids on disk in the fewest bits, with random access.

A token file is a Parquet table of blocks. Each block holds the ids of a run of
documents, packed at a fixed width of the fewest bits that the vocabulary
needs, so token ``i`` starts at bit ``i * bits`` and numpy unpacks any range at
once. Blocks and documents are in ascending order of document id.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelake.llm.frames import shuffle_partitions
from voyagelake.llm.word_tokens import WordTokens, load_tokenizer

BLOCK_TOKENS = 1 << 18
BLOCKS = (
    "part int, block int, before bigint, n_tokens bigint, bits int, "
    "doc_ids array<bigint>, lengths array<bigint>, packed binary"
)


def bits_for(vocabulary: int) -> int:
    """The bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each, highest first, filled up to whole bytes."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on; reads only the bytes that hold them."""
    first, skip = divmod(start * bits, 8)
    last = -(-(start + count) * bits // 8)
    stream = np.unpackbits(np.frombuffer(packed, np.uint8, last - first, first))[skip : skip + count * bits]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = stream.reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


@lru_cache(maxsize=1)
def packed_words(data: bytes) -> WordTokens:
    """The process's packed ids of words; tasks that run later in the same worker find them."""
    return WordTokens(load_tokenizer(data), lambda ids: array("I", ids).tobytes(), spaced=False)


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text, add ``end_id``, and write the ids to ``path``.

    A null text counts as empty, so it is the end id alone. Null document ids
    come first; rows that share an id are ordered by their text. An empty table
    gives a file without blocks, and other columns are ignored.
    """
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(data)
    bits = bits_for(max(load_tokenizer(data).get_vocab_size(with_added_tokens=True), end_id + 1))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = packed_words(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        part, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, lengths, held = [], [], []

        def finished() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = (part, block, before, len(ids), bits, doc_ids, lengths, pack(ids, bits))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"], words.of(batch["text"].fillna("")), strict=True):
                packed = b"".join([*found, end])
                doc_ids.append(None if doc_id is None else int(doc_id))
                lengths.append(len(packed) // 4)
                held.append(packed)
                size += lengths[-1]
                if size >= BLOCK_TOKENS:
                    yield finished()
                    block, before, size = block + 1, before + size, 0
                    doc_ids, lengths, held = [], [], []
        if doc_ids:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
    # Ids travel as text: pandas would round large ones beside a null.
    rows = ordered.sortWithinPartitions("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("string"))
    rows.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, each with ``first``, its place in the whole stream of ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per part: the few numbers that a single task can add up.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "part").withColumn("first", F.col("offset") + F.col("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids before it in the file, ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                lengths = np.asarray(b.lengths, np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(unpack(b.packed, b.bits, s, n).tobytes()) for s, n in zip(starts, lengths, strict=True)]
                doc_ids = pd.array([None if i is None else int(i) for i in b.doc_ids], "Int64")
                yield pd.DataFrame({"doc_id": doc_ids, "start": b.first + starts, "n_tokens": lengths, "ids_crc32": sums})

    columns = read_blocks(spark, path).select("first", "bits", F.col("doc_ids").cast("array<string>").alias("doc_ids"), "lengths", "packed")
    return columns.mapInPandas(unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

"""Exact duplicate documents by sorting the corpus on its content.

Spark samples splitters and range-partitions the normalised texts, an external
sort puts equal texts side by side, and each text is compared in full with its
neighbour. Texts that make up a large share of the corpus are dealt over
several ranges and joined up again afterwards from one small row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.llm.frames import shuffle_partitions, stored

# Every run of white space that is not already a single space.
UNTIDY_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Characters of a text that Spark's splitters hold; longer splitters would
# send whole texts to the driver. Comparisons use whole texts.
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNTIDY_BLANKS, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the
    smallest id stays; null ids sort last. When a row is repeated, id included,
    exactly one of the repeats has ``kept`` true. Null and empty texts are one
    group. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    rows = rows.withColumn("digest", F.xxhash64("body"))

    # Texts with more rows than a quarter of an even partition: at most 4 * parts of them.
    share = max(1, docs.count() // (4 * parts))
    hot = rows.groupBy("digest").agg((F.count("*") / share).cast("int").alias("ranges")).filter("ranges > 1")
    hot = stored(hot, "frequent-texts")

    dealt = (
        rows.join(F.broadcast(hot), "digest", "left")
        .withColumn("range", F.when(F.col("ranges").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "ranges")))
        .withColumn("head", F.substring("body", 1, SPLITTER_CHARS))
        .repartitionByRange(parts, "head", "digest", "range")
    )
    equal = Window.partitionBy("head", "digest", "range", "body")
    ordered = equal.orderBy(F.col("doc_id").asc_nulls_last())
    runs = dealt.select(
        "doc_id",
        F.sha2("body", 256).alias("text_sha256"),
        F.col("ranges").isNotNull().alias("hot"),
        F.row_number().over(ordered).alias("place"),
        F.first("doc_id").over(ordered).alias("first_id"),
        F.count("*").over(equal).alias("run_size"),
    )
    runs = stored(runs, "equal-text-runs")

    # A frequent text has one run per range; its first rows give the whole group.
    groups = (
        runs.filter("hot AND place = 1")
        .groupBy("text_sha256")
        .agg(F.min("first_id").alias("group_first"), F.sum("run_size").alias("group_total"))
    )
    joined = runs.join(F.broadcast(groups), "text_sha256", "left")
    keep_id = F.when(F.col("hot"), F.col("group_first")).otherwise(F.col("first_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_total", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("first_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )

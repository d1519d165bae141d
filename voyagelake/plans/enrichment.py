"""Silver notice enrichment and notice embeddings.

Both are row-wise projections over the Bronze notices - no shuffle - so they
can also run inside an append-mode stream on new notices only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelake.functions.embedding import EMBEDDING_DIM, embed
from voyagelake.functions.text import classify, extract_reason, summarize


def enrich_notices(notices: DataFrame) -> DataFrame:
    """Category, summary and extracted reason beside every notice.

    ``doc_id, port_code, issued_at, doc_text`` are kept unchanged; null text
    gives null in all three derived columns.
    """
    text = F.col("doc_text")
    return notices.select(
        "doc_id",
        "port_code",
        "issued_at",
        "doc_text",
        classify(text).alias("delay_category"),
        summarize(text).alias("notice_summary"),
        extract_reason(text).alias("extracted_delay_reason"),
    )


def embed_notices(notices: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One unit-length vector per notice, without the text.

    Columns ``doc_id, port_code, issued_at, embedding_vector``.
    """
    return embed(
        notices.select("doc_id", "port_code", "issued_at", "doc_text"),
        "doc_text",
        "embedding_vector",
        dim,
    ).drop("doc_text")


def check_vector_width(embeddings: DataFrame, column: str = "embedding_vector", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Fail the job when a non-null vector does not have ``dim`` values.

    Used as a write-time guard; the check is a column expression evaluated
    with the write, not a separate pass.
    """
    ok = F.col(column).isNull() | (F.size(column) == dim)
    return embeddings.withColumn(
        column,
        F.when(ok, F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"vector width differs from {dim} for doc "), F.coalesce(F.col("doc_id"), F.lit("null"))))
        ),
    )

"""Text embedding shared by notices and search queries.

Signed-free feature hashing (Weinberger et al., 2009) of lower-cased word
tokens into a fixed number of buckets, English stop words left out, followed
by L2 normalisation. Tokenising and stop-word removal are native array
expressions; the hashing is MLlib's ``HashingTF`` (Murmur3 in the JVM), so the
whole embedding (with MLlib's ``Normalizer``) runs on the executors without
Python workers and costs time linear in the text length.

The same text always gives the same vector, equal texts give equal vectors,
and texts sharing content words score higher in cosine than unrelated ones.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMBEDDING_DIM = 768

# Tokens are maximal runs of letters, combining marks and digits.
TOKEN_SPLIT_RE = r"[^\p{L}\p{M}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text``; empty for text without words."""
    return F.filter(F.split(F.lower(text), TOKEN_SPLIT_RE), lambda t: t != "")


def embed(df: DataFrame, text_col: str, out_col: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Add ``out_col``: an L2-normalised ``array<float>`` of length ``dim``.

    Null when the text is null, empty or holds no word.
    """
    tag = uuid.uuid4().hex[:8]
    tokens_col, kept_col, terms_col, tf_col, unit_col = (
        f"_{p}_{tag}" for p in ("tokens", "kept", "terms", "tf", "unit")
    )
    no_terms = F.array().cast("array<string>")
    with_tokens = df.withColumn(tokens_col, F.coalesce(tokens(F.col(text_col)), no_terms))
    # English stop words are dropped (a hash-set lookup in the JVM), unless
    # nothing else is left.
    kept = StopWordsRemover(inputCol=tokens_col, outputCol=kept_col).transform(with_tokens)
    with_terms = kept.withColumn(
        terms_col,
        F.when(F.size(kept_col) > 0, F.col(kept_col)).otherwise(F.col(tokens_col)),
    ).drop(tokens_col, kept_col)
    hashed = HashingTF(inputCol=terms_col, outputCol=tf_col, numFeatures=dim).transform(with_terms)
    unit = Normalizer(inputCol=tf_col, outputCol=unit_col, p=2.0).transform(hashed)
    has_words = F.col(text_col).isNotNull() & (F.size(F.col(terms_col)) > 0)
    return unit.withColumn(
        out_col, F.when(has_words, vector_to_array(F.col(unit_col), "float32"))
    ).drop(terms_col, tf_col, unit_col)

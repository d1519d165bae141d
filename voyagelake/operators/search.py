"""Cosine search over stored vectors, for one query or for many.

* :func:`top_k_similar` scores all vectors against one query and keeps the best
  ``k`` with ``orderBy().limit()``, a top-k per partition.
* :func:`search_many` answers many queries. Queries and vectors are packed into
  blocks, and each pair of blocks is one row: a task scores it with one matrix
  product and returns its local top ``k`` per query. Neither side passes through
  the driver, and no single query-vector pair ever becomes a row.
* :func:`search_many_indexed` gives the same answers with fewer comparisons.
  Each block also sorts its vectors into small groups of similar ones and keeps
  every component's range within a group. The range bounds the cosine that any
  vector of the group can reach, so groups that can't hold one of the best ``k``
  are skipped.

Ranking everywhere: similarity descending, null similarity (null, zero or
mismatched vectors) last, ties by id ascending, null ids first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelake.session import workspace

# Exact top 10 of the shared embeddings table against the vector of vec_id 0,
# as plain SQL over a view named ``embeddings`` (cosine in double precision;
# null for null, zero-length or mismatched vectors; nulls last, ties by id).
TOP_K_SIMILAR_SQL = """
WITH q AS (
    SELECT CAST(embedding AS DOUBLE[]) AS qv FROM embeddings WHERE vec_id = 0 LIMIT 1
),
scored AS (
    SELECT e.vec_id,
           CASE
               WHEN q.qv IS NULL OR e.embedding IS NULL OR len(e.embedding) <> len(q.qv) THEN NULL
               WHEN list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])) = 0
                 OR list_dot_product(q.qv, q.qv) = 0 THEN NULL
               ELSE list_dot_product(CAST(e.embedding AS DOUBLE[]), q.qv)
                    / (sqrt(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])))
                       * sqrt(list_dot_product(q.qv, q.qv)))
           END AS similarity
    FROM embeddings e LEFT JOIN q ON TRUE
)
SELECT vec_id, similarity FROM scored
ORDER BY similarity DESC NULLS LAST, vec_id ASC
LIMIT 10
"""

# Upper bound on query vectors broadcast to the executors at once
# (5,000 x 768 doubles is about 30 MB).


def _ranked(score: Column, id_col: str) -> list[Column]:
    return [score.desc_nulls_last(), F.col(id_col).asc()]


def top_k(df: DataFrame, score_col: str, id_col: str, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest ``score_col`` (nulls last, ties by ``id_col``)."""
    return df.orderBy(*_ranked(F.col(score_col), id_col)).limit(k)


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of length 1; those that are null, zero or not ``width`` long become NaN."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    usable = lengths == width
    rows = np.full((len(vectors), width), np.nan)
    rows[usable] = vectors.flatten().to_numpy(zero_copy_only=False)[usable.repeat(lengths)].reshape(-1, width)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, np.nan)[:, None]


def with_similarity(
    df: DataFrame,
    vector_col: str,
    query: list[float] | None,
    out: str = "similarity",
) -> DataFrame:
    """Add the cosine (double precision) between ``vector_col`` and one query vector.

    Each Arrow batch is scored as one matrix. The vector column is dropped from
    the result. Null when either vector is null, zero or their lengths differ.
    """
    keep = [f for f in df.schema.fields if f.name != vector_col]
    names = [f.name for f in keep]
    unit = unit_rows(pa.array([query or []], pa.list_(pa.float64())), len(query or []))[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row, so that equal vectors get equal sums.
            found = np.einsum("ij,j->i", unit_rows(batch.column(vector_col), len(unit)), unit) if len(unit) else np.full(batch.num_rows, np.nan)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, from_pandas=True)], [*names, out])

    return df.mapInArrow(score, T.StructType([*keep, T.StructField(out, T.DoubleType())]))


def vector_of(df: DataFrame, id_col: str, id_value, vector_col: str) -> list[float] | None:
    """The stored vector of one id (a bounded parameter, fetched once)."""
    row = df.where(F.col(id_col) == F.lit(id_value)).select(vector_col).limit(1).collect()
    if not row or row[0][0] is None:
        return None
    return [float(x) for x in row[0][0]]


def top_k_similar(
    vectors: DataFrame,
    query: list[float] | None,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id_col, similarity`` of the ``k`` stored vectors closest to ``query``."""
    scored = with_similarity(vectors.select(id_col, vector_col), vector_col, query)
    return top_k(scored.select(id_col, "similarity"), "similarity", id_col, k)


# ------------------------------------------------------------- many queries

BLOCK_ROWS = 4096
# Similar vectors that are kept or skipped together by the index.
GROUP_ROWS = 12
GROUPING_ROUNDS = 4
# Similarities are compared at this precision, beyond which equal vectors can differ by rounding.
DIGITS = 12


def groups_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which similar ones stand together, and where their groups begin.

    Rows join the nearest of evenly spread centres, which move to their rows' mean a few times.
    """
    centres = vectors[:: GROUP_ROWS]
    for _ in range(GROUPING_ROUNDS):
        nearest = (vectors @ centres.T).argmax(1)
        order = nearest.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        centres = np.add.reduceat(vectors[order], starts)
        centres /= np.maximum(np.sqrt((centres * centres).sum(1)), 1e-12)[:, None]
    return order, starts


def _packed(df: DataFrame, id_col: str, vector_col: str, width: int, grouped: bool) -> DataFrame:
    """Blocks of unit vectors with their ids; rows without a usable vector come last in their block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                rows = unit_rows(batch.column(1), width)
                usable = ~np.isnan(rows).any(axis=1)
                order, starts = np.flatnonzero(usable), np.zeros(min(usable.sum(), 1), np.int64)
                if grouped and len(order):
                    own, starts = groups_of(rows[order])
                    order = order[own]
                ids = batch.column(0).take(pa.array(np.concatenate([order, np.flatnonzero(~usable)])))
                binary = [pa.array([a.tobytes()], pa.binary()) for a in (rows[order], starts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *binary], ["ids", "rows", "starts"])

    ids = T.StructField("ids", T.ArrayType(df.schema[id_col].dataType))
    return df.select(id_col, vector_col).mapInArrow(pack, T.StructType([ids]).add("rows", "binary").add("starts", "binary"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage and read back, so that no pair of blocks computes it again."""
    path = workspace(df.sparkSession, f"search/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _best(ids: list, similarities: np.ndarray, k: int) -> list[tuple]:
    """``-similarity, id`` of the best ``k``; the ids align with the similarities."""
    if len(similarities) > k:
        bar = np.partition(similarities, len(similarities) - k)[len(similarities) - k]
        keep = np.flatnonzero(similarities >= bar)
    else:
        keep = np.arange(len(similarities))
    return sorted((-similarities[i], _id_key(ids[i])) for i in keep)[:k]


def _id_key(value) -> tuple:
    """Ascending id order with null ids first, as Spark sorts ascending."""
    return (value is not None, value if value is not None else 0)


def _in_reach(query: np.ndarray, bounds: np.ndarray, rows: np.ndarray, edges: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all groups that can hold one of the best ``k``, and their similarities."""
    sizes, order = np.diff(edges), (-bounds).argsort()
    first = np.searchsorted(sizes[order].cumsum(), k) + 1

    def scored(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.concatenate([np.arange(edges[g], edges[g + 1]) for g in groups]) if len(groups) else np.empty(0, np.int64)
        return own, np.round(np.einsum("ij,j->i", rows[own], query), DIGITS)

    found, similarities = scored(order[:first])
    if len(found) < k:
        return found, similarities
    bar = np.partition(similarities, len(found) - k)[len(found) - k]
    more, others = scored(order[first:][bounds[order[first:]] >= bar - 10.0**-DIGITS])
    return np.concatenate([found, more]), np.concatenate([similarities, others])


def _score(width: int, k: int, grouped: bool):
    """The best ``k`` of each pair of blocks for each of its queries."""

    def of_block(ids: list, rows: np.ndarray, edges: np.ndarray, queries: np.ndarray) -> Iterator[list[tuple]]:
        # Vectors without a similarity only fill up short results.
        rest = [(None, i) for i in sorted(map(_id_key, ids[len(rows) :]))[:k]]
        if grouped and len(rows):
            low, high = np.minimum.reduceat(rows, edges[:-1]), np.maximum.reduceat(rows, edges[:-1])
            bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        elif len(rows):
            similarities = np.round(queries @ rows.T, DIGITS)
        for n, query in enumerate(queries):
            if not len(rows):
                yield rest
            elif grouped:
                found, own = _in_reach(query, bounds[n], rows, edges, k)
                yield (_best([ids[i] for i in found], own, k) + rest)[:k]
            else:
                yield (_best(ids, similarities[n], k) + rest)[:k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                ids, asked = batch.column("ids")[i].as_py(), batch.column("query_ids")[i].as_py()
                rows, queries = (np.frombuffer(batch.column(c)[i].as_py()).reshape(-1, width) for c in ("rows", "queries"))
                edges = np.append(np.frombuffer(batch.column("starts")[i].as_py(), np.int64), len(rows))
                for query, best in zip(asked, of_block(ids, rows, edges, queries)):
                    out += [(query, i if known else None, None if s is None else -float(s)) for s, (known, i) in best]
                # Queries of length zero are similar to nothing.
                for query in asked[len(queries) :]:
                    out += [(query, i if known else None, None) for known, i in sorted(map(_id_key, ids))[:k]]
            columns = list(zip(*out)) or [[], [], []]
            kinds = (batch.schema.field("query_ids").type.value_type, batch.schema.field("ids").type.value_type, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["request_id", "doc_id", "similarity"])

    return run


def _search(queries: DataFrame, docs: DataFrame, k: int, query_vector_col: str, doc_vector_col: str, grouped: bool) -> DataFrame:
    live = queries.where(F.col(query_vector_col).isNotNull())
    width = (live.select(F.size(query_vector_col)).first() or [1])[0]
    asked = _stored(_packed(live, "request_id", query_vector_col, width, False)).select(
        F.col("ids").alias("query_ids"), F.col("rows").alias("queries")
    )
    blocks = _packed(docs, "doc_id", doc_vector_col, width, grouped)
    # Every query has to meet every vector; as blocks, these are few rows.
    pairs = (_stored(blocks) if grouped else blocks).crossJoin(asked)
    schema = T.StructType([T.StructField("request_id", queries.schema["request_id"].dataType), T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    partial = pairs.mapInArrow(_score(width, k, grouped), schema.add("similarity", "double"))
    order = Window.partitionBy("request_id").orderBy(*_ranked(F.col("similarity"), "doc_id"))
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "similarity")


def search_many(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    query_vector_col: str = "query_embedding",
    doc_vector_col: str = "embedding_vector",
) -> DataFrame:
    """The top ``k`` documents for every query with a non-null vector.

    ``queries`` has a unique ``request_id`` and a vector column, all vectors of
    one length; ``docs`` has ``doc_id`` and a vector column. Returns ``request_id,
    rank, doc_id, similarity``. Repeated document rows are separate candidates.
    """
    return _search(queries, docs, k, query_vector_col, doc_vector_col, grouped=False)


def search_many_indexed(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    query_vector_col: str = "query_embedding",
    doc_vector_col: str = "embedding_vector",
) -> DataFrame:
    """As :func:`search_many`, skipping groups of vectors that can't hold one of the top ``k``."""
    return _search(queries, docs, k, query_vector_col, doc_vector_col, grouped=True)

"""The best matching documents for many texts, by weighted shared terms.

Each document is read once and reduced to the query terms it holds. Documents
are then ranked block by block. Within a block every term has a list of its
documents, highest impact first, and the lists are only ever read from the top.
What has been read gives each document a lowest possible score; the impacts next
in the lists it has not turned up in give the highest. Reading goes on until the
best documents, their order and their exact scores are settled. What a task has
found for a query so far is the bar for its next blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.llm.frames import stored

TOP = 10
# Everything but ASCII digits, ASCII letters and characters beyond ASCII separates terms; only A-Z become small.
TERM_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
# Text of the queries that are answered in one pass over the documents; tasks hold their terms in memory.
QUERY_BYTES = 16 * 2**20
BLOCK_DOCUMENTS = 16_384
# Documents times terms that one query looks at together.
CELLS = 2**21
FIRST_READ = 512


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _matches(numbers: dict[bytes, int]):
    """Each document's length in terms, and how often it holds each of the numbered terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                hits = np.array([numbers[w] for w in words if w in numbers], np.int32)
                own, times = np.unique(hits, return_counts=True)
                lengths.append(len(words))
                found.append(own)
                counts.append(times)
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_terms", "terms", "counts"])

    return run


def settle(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the ``k`` best with ``bar`` or more, and their exact scores.

    ``lists`` holds each term's documents and impacts, highest impact first.
    Documents that tie with the ``k``-th best all stay.
    """
    score = np.zeros(documents, np.int64)
    unread = np.ones((documents, len(lists)))
    position, step = 0, FIRST_READ
    while True:
        coming = np.zeros(len(lists))
        for i, (found, impacts) in enumerate(lists):
            part = found[position : position + step]
            score[part] += impacts[position : position + step]
            unread[part, i] = 0
            if position + step < len(impacts):
                coming[i] = impacts[position + step]
        position, step = position + step, 4 * step
        # Whole numbers below 2**53, so these sums of doubles are exact.
        missing = unread @ coming
        if documents >= k:
            bar = max(bar, int(np.partition(score, documents - k)[documents - k]))
        possible = score + missing >= bar
        if not missing[possible].any():
            best = (possible & (score >= bar)).nonzero()[0]
            return best, score[best]


class Ranking:
    """The best documents of every query among those that one task has seen."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
        self.queries, self.weights, self.documents, self.length, self.k = queries, weights, documents, length, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def add(self, ids: list[int | None], lengths: np.ndarray, owners: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
        """Rank a block: ``owners``, ``found`` and ``counts`` say which document holds which term how often."""
        norms = 25 + 75 * lengths * self.documents // self.length
        impacts = self.weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[owners]))
        order = np.lexsort((-impacts, found))
        owners, impacts = owners[order], impacts[order]
        edges = np.searchsorted(found[order], np.arange(len(self.weights) + 1))
        for query, (own, repeats) in enumerate(self.queries):
            held = edges[own] < edges[own + 1]
            lists = [(owners[edges[t] : edges[t + 1]], impacts[edges[t] : edges[t + 1]] * r) for t, r in zip(own[held], repeats[held])]
            if not lists:
                continue
            size = max(CELLS // len(lists), 1)
            for start in range(0, len(ids), size):
                part = lists
                if size < len(ids):
                    inside = [(o >= start) & (o < start + size) for o, _ in lists]
                    part = [(o[i] - start, m[i]) for (o, m), i in zip(lists, inside)]
                self._settle(query, part, ids[start : start + size])

    def _settle(self, query: int, lists: list, ids: list[int | None]) -> None:
        best = self.best[query]
        bar = max(-best[-1][0], 1) if len(best) == self.k else 1
        found, scores = settle(lists, len(ids), self.k, bar)
        # Null ids come before all others, as Spark sorts them.
        new = [(-int(s), (ids[d] is not None, ids[d] or 0)) for d, s in zip(found, scores)]
        self.best[query] = sorted(best + new)[: self.k]


def _ranked(make_ranking):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = make_ranking()
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_DOCUMENTS):
                batch = whole.slice(start, BLOCK_DOCUMENTS)
                found, counts = batch.column("terms"), batch.column("counts")
                sizes = np.diff(found.offsets.to_numpy())
                owners = np.arange(batch.num_rows).repeat(sizes)
                ranking.add(
                    batch.column("doc_id").to_pylist(), batch.column("n_terms").to_numpy(), owners, found.flatten().to_numpy(), counts.flatten().to_numpy()
                )
        rows = [(q, i if known else None, -s) for q, best in enumerate(ranking.best) for s, (known, i) in best]
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])

    return run


def _answer(docs: DataFrame, queries: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    """The answers to queries whose terms fit into memory."""
    spark = docs.sparkSession
    worded = [np.unique(np.array(terms(text), object), return_counts=True) for _, text in queries]
    numbers = {word: n for n, word in enumerate(sorted({w for own, _ in worded for w in own}))}
    counted = [(np.array([numbers[w] for w in own], np.int64), times) for own, times in worded]
    shared = spark.sparkContext.broadcast(numbers)
    schema = "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"
    matches = docs.mapInArrow(lambda batches: _matches(shared.value)(batches), schema)
    matches = stored(matches.where("n_terms > 0"), "query-terms")

    documents, length = matches.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    facts = spark.sparkContext.broadcast((counted, weights, documents, length, k))
    best = matches.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _ranked(lambda: Ranking(*facts.value))(batches), "query int, doc_id bigint, score bigint"
    )
    items = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(queries)], "query int, item_id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(items, "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``queries``.

    ``docs`` needs ``doc_id, text`` and ``queries`` needs ``item_id, text``; other
    columns are ignored. Returns ``item_id, rank, doc_id, score``, with equal scores
    by ascending ``doc_id``, null first. Every row counts as a document or query of
    its own, also if it shares its id. Null texts and texts without terms match
    nothing. Queries are answered in groups of about ``QUERY_BYTES`` of text, each
    with one pass over all documents.
    """
    docs = docs.select("doc_id", "text")
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    answers = None
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        answer = _answer(docs, [tuple(q) for q in own.collect()], k)
        answers = answer if answers is None else answers.unionByName(answer)
    return answers

"""Vector search against a brute-force ranking."""

import math
import os
import random

import numpy as np
import pytest

from voyagelake import jobs
from voyagelake.operators import search


def _cos(a, b):
    if a is None or b is None or len(a) != len(b):
        return None
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def _brute(docs, q, k):
    scored = [(d, _cos(v, q)) for d, v in docs]
    scored.sort(key=lambda x: (x[1] is None, -(x[1] or 0.0), x[0]))
    return scored[:k]


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    docs = [(f"D{i:03d}", [rng.uniform(-1, 1) for _ in range(8)]) for i in range(60)]
    docs.append(("D900", [0.0] * 8))
    docs.append(("D901", None))
    docs.append(("D005", list(docs[5][1])))
    docs.append(("D004", list(docs[5][1])))
    return docs


def test_top_k_similar(spark, vectors):
    df = spark.createDataFrame([(i, v) for i, (_, v) in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    q = [float(x) for x in df.where("vec_id = 5").first().embedding]
    got = [(r.vec_id, r.similarity) for r in search.top_k_similar(df, q, 10).collect()]
    want = _brute([(i, v) for i, (_, v) in enumerate(vectors)], q, 10)
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, s), (_, t) in zip(got, want):
        assert s == pytest.approx(t, abs=1e-6)


@pytest.mark.parametrize("search_many", [search.search_many, search.search_many_indexed])
def test_search_many_matches_brute_force(spark, vectors, search_many, monkeypatch):
    monkeypatch.setattr(search, "GROUP_ROWS", 3)
    rng = random.Random(9)
    queries = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(5)]
    queries.append((99, None))
    queries.append((98, list(vectors[5][1])))
    qdf = spark.createDataFrame(queries, "request_id bigint, query_embedding array<double>")
    ddf = spark.createDataFrame(vectors, "doc_id string, embedding_vector array<double>").repartition(3)
    got = {}
    for r in search_many(qdf, ddf, k=10).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.doc_id, r.similarity))
    assert 99 not in got
    for rid, q in queries:
        if q is None:
            continue
        want = _brute(vectors, q, 10)
        rows = sorted(got[rid])
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[1] for r in rows] == [w[0] for w in want]
        for r, w in zip(rows, want):
            assert r[2] == pytest.approx(w[1], abs=1e-9)


@pytest.mark.parametrize("search_many", [search.search_many, search.search_many_indexed])
def test_search_few_docs_and_nulls_last(spark, search_many):
    docs = [("B", [1.0, 0.0]), ("A", None), ("C", [0.0, 0.0])]
    qdf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])], "request_id bigint, query_embedding array<double>")
    ddf = spark.createDataFrame(docs, "doc_id string, embedding_vector array<double>")
    rows = [(r.rank, r.doc_id, r.similarity) for r in search_many(qdf, ddf, k=10).orderBy("request_id", "rank").collect()]
    assert rows == [(1, "B", pytest.approx(1.0)), (2, "A", None), (3, "C", None), (1, "A", None), (2, "B", None), (3, "C", None)]
    assert search_many(qdf.limit(0), ddf).count() == 0 and search_many(qdf, ddf.limit(0)).count() == 0


def test_index_compares_few_notices_and_misses_none():
    # Made-up notices: few words each, as counts in 64 components, most from one of 40 topics.
    draw = np.random.default_rng(5)
    topics = draw.integers(0, 64, (40, 8))
    docs = np.zeros((2_000, 64))
    for row in docs:
        np.add.at(row, draw.choice(topics[draw.integers(40)], 12), 1)
        np.add.at(row, draw.integers(0, 64, 3), 1)
    docs /= np.linalg.norm(docs, axis=1)[:, None]
    order, starts = search.groups_of(docs)
    docs, edges = docs[order], np.append(starts, len(docs))
    compared = 0
    for words in draw.integers(0, 64, (50, 3)):
        query = np.bincount(words, minlength=64) / 3.0
        found, similarities = search._in_reach(query, np.maximum.reduceat(docs, starts) @ query, docs, edges, 10)
        assert np.allclose(np.sort(similarities)[-10:], np.sort(docs @ query)[-10:])
        compared += len(found)
    assert compared < 0.5 * 50 * len(docs)


def test_all_alike_notices_still_fill_the_result(spark):
    # One request for each of 40 vectors, 37 of which are alike.
    docs = [(f"D{i:02}", [1.0, 0.0, 0.0]) for i in range(37)] + [("X", [0.0, 1.0, 0.0]), ("Y", [0.0, 0.0, 1.0]), ("Z", [0.0, 1.0, 1.0])]
    queries = spark.createDataFrame([(i, v) for i, (_, v) in enumerate(docs)], "request_id bigint, query_embedding array<double>")
    found = search.search_many_indexed(queries, spark.createDataFrame(docs, "doc_id string, embedding_vector array<double>"))
    assert {r["count"] for r in found.groupBy("request_id").count().collect()} == {10}
    assert [r.doc_id for r in found.where("request_id = 5").orderBy("rank").collect()] == [f"D{i:02}" for i in range(10)]


def test_search_finds_the_notice_it_quotes(spark, test_data_dir):
    root = os.path.join(test_data_dir, "sf0.001")
    notice = jobs.notices_enriched(spark, root).where("delay_category is not null").orderBy("doc_id").first()
    found = jobs.semantic_search(spark, root, notice.doc_text).collect()
    assert len(found) == 10 and found[0].similarity == pytest.approx(1, abs=1e-6)
    assert notice.doc_id in {r.doc_id for r in found if r.similarity > 1 - 1e-6}
    assert [r.similarity for r in found] == sorted((r.similarity for r in found), reverse=True)

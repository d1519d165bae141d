"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from voyagelake.llm import lexical_search
from voyagelake.llm.lexical_search import best_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k=10):
    worded = [(i, Counter(_terms(t))) for i, t in docs]
    worded = [(i, c) for i, c in worded if c]
    n, length = len(worded), sum(c.total() for _, c in worded)
    holding = Counter(w for _, c in worded for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, own in worded:
            m = 25 + 75 * own.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w in _terms(text)
            )
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def _corpus(size):
    draw = random.Random(size)
    words = ["The", "the", "été", "Öl", "x1", "İ", "a_b", "漢字", *[f"w{n}" for n in range(60)]]
    text = lambda: " ".join(draw.choices(words, [60 / (n + 1) for n in range(len(words))], k=draw.randrange(1, 40)))
    docs = [(i, text()) for i in range(size)]
    docs += [(size + i, docs[0][1]) for i in range(30)]
    items = [(i, text()) for i in range(25)] + [(30, None), (31, "..."), (32, "unheard"), (33, "the " * 50)]
    return docs, items


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    docs, items = _corpus(900)
    want = _plain(docs, items)
    frames = [spark.createDataFrame(rows, f"{name} bigint, text string") for rows, name in ((docs + [(5000, None), (5001, "")], "doc_id"), (items, "item_id"))]
    assert sorted(map(tuple, best_documents(frames[0].repartition(3), frames[1]).collect())) == want
    # Small blocks, short reads and several groups of queries change nothing.
    for name, value in (("BLOCK_DOCUMENTS", 100), ("CELLS", 300), ("FIRST_READ", 2), ("QUERY_BYTES", 1500)):
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(map(tuple, best_documents(frames[0].repartition(3), frames[1]).collect())) == want


def test_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, "one LINE", "x"), (1, "word", "x"), (None, "id", "x")], "item_id bigint, text string, score string")
    docs = [(r.doc_id, r.text) for r in odd.collect()]
    # Null ids sort first, and each row is a document or query of its own.
    number = lambda i: -1 if i is None else i
    want = _plain([(number(i), t) for i, t in docs], [(number(r.item_id), r.text) for r in items.collect()])
    assert sorted((number(r.item_id), r.rank, number(r.doc_id), r.score) for r in best_documents(odd, items).collect()) == want
    assert best_documents(odd.limit(0), items).count() == 0
    assert best_documents(odd, items.limit(0)).count() == 0

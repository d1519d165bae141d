import random

from voyagelake.llm import near_dedup
from voyagelake.llm.graph import components
from voyagelake.llm.near_dedup import keep_one_of_each, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs, percent):
    sets, parent = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def passages(rng):
    """Made-up documents: one passage that all share, and groups of copies with up to 12 changed words."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    for _ in range(8):
        base = [word() for _ in range(rng.randint(3, 100))] + passage
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 12)):
                copy[rng.randrange(len(copy))] = word()
            yield " ".join(copy)


def test_lists_compared_in_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_PART", 3)
    docs = list(enumerate(passages(random.Random(4))))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(table, 80).collect()} == expected(docs, 80)


def test_equals_brute_force(spark):
    # Made-up documents: one passage that all share, and groups of copies with up to 12 changed words.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    docs = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 300))] + passage
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 12)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((len(docs), " ".join(copy)))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    for percent in (80, 85):
        assert {r.doc_id: r.component_id for r in near_duplicates(table, percent).collect()} == expected(docs, percent)


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(101, 100), (102, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_odd_rows(spark, odd):
    rows = near_duplicates(odd).collect()
    of = {r.doc_id: r for r in rows}
    assert len(rows) == odd.count()
    assert of[0].n_shingles == of[1].n_shingles == of[2].n_shingles == 0 and of[2].component_id == 2
    assert of[4].component_id == 3 and not of[4].kept and of[3].kept
    left = keep_one_of_each(odd)
    assert left.columns == odd.columns and left.count() == odd.count() - 1
    assert near_duplicates(odd.limit(0)).count() == 0


def test_large_ids_beside_a_null_one(spark):
    big = 2**60 + 1
    rows = [(None, "no id"), (big, "one two three"), (big + 2, "one two three"), (big + 4, "another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {None: None, big: big, big + 2: big, big + 4: big + 4}


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, "a b c d e f"), (5, "a b c d e f"), (5, "nothing like it"), (6, "also alone"), (7, "x y z"), (7, "only here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_of_each(docs).collect())) == sorted([r for r in rows if r != (5, "a b c d e f")])

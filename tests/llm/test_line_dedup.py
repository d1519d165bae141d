import random

from pyspark.sql import functions as F

from voyagelake.llm import frames, line_dedup
from voyagelake.llm.line_dedup import counts_apart, drop_repeated_lines, letter_counts, repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], [rng.choice("xyz")], [chars[at], "q"]])
    return "".join(chars)


def expected(docs, edits, least):
    earlier, drop = [], {}
    for doc_id, text in sorted(docs):
        for at, line in enumerate(text.split("\n")):
            if len(line.strip()) >= least:
                if any(abs(len(line) - len(e)) <= edits and distance(line, e) <= edits for e in earlier):
                    drop.setdefault(doc_id, set()).add(at)
                earlier.append(line)
    return drop


def test_equals_brute_force(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcde ", k=rng.randint(18, 40))) for _ in range(25)]
    docs = [(i, "\n".join(edited(rng, rng.choice(lines), rng.randint(0, 3)) for _ in range(4))) for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    for edits in (0, 1, 2, 3):
        found = {r.doc_id: set(r["drop"]) for r in repeated_lines(table, edits, 15).collect()}
        assert found == expected(docs, edits, 15)


def test_long_lines_may_differ_in_more_places(spark):
    rng = random.Random(6)
    lines = ["".join(rng.choices("abcde ", k=rng.choice([20, 39, 41, 79, 81, 83, 160, 170]))) for _ in range(20)]
    docs = [(i, "\n".join(edited(rng, rng.choice(lines), rng.randint(0, 5)) for _ in range(4))) for i in range(40)]
    earlier, drop = [], {}
    for doc_id, text in docs:
        for at, line in enumerate(text.split("\n")):
            if len(line.strip()) >= 20:
                allowed = lambda e: 1 + sum(min(len(line), len(e)) >= n for n in (40, 80, 160))
                if any(distance(line, e) <= allowed(e) for e in earlier if abs(len(line) - len(e)) <= 4):
                    drop.setdefault(doc_id, set()).add(at)
                earlier.append(line)
    found = {r.doc_id: set(r["drop"]) for r in repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert found == drop


def test_letter_counts(spark):
    table = spark.createDataFrame([("tear", "tar"), ("rate", "rbte"), ("nnn", "iii")], "x string, y string")
    apart = table.select(counts_apart(letter_counts(F.col("x")), letter_counts(F.col("y"))).alias("n"))
    assert [r.n for r in apart.collect()] == [1, 1, 6]


def test_lines_that_only_share_a_passage_are_not_paired(spark, monkeypatch):
    rng = random.Random(7)
    lines = ["the same beginning of a line " + "".join(rng.choices("abcdefghilmnorstu ", k=30)) for _ in range(60)]
    written, stored = {}, line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, name: written.setdefault(name, stored(df, name)))
    assert repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")).count() == 0
    assert written["line-candidates"].count() < 60  # of 1,770 pairs


def test_many_documents_that_lose_lines(spark, monkeypatch):
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghi ", k=40)) for _ in range(60)]
    docs = [(i, "\n".join(rng.sample(lines, 2)) if i % 2 else f"made up {rng.random()} and {rng.random()}") for i in range(60)] + [(None, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    few = drop_repeated_lines(table).collect()
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    many = drop_repeated_lines(table)
    key = lambda r: (r.doc_id or 0, r.text or "")
    assert sorted(many.collect(), key=key) == sorted(few, key=key)
    assert len(few) < len(docs)


def test_rows_are_found_by_name_without_a_shuffle(spark):
    table = spark.range(-50, 50).withColumn("name", F.xxhash64("id"))
    names = table.filter("id % 7 = 0").select("name")
    found, others = (frames.maybe_among(table, F.col("name"), names, found) for found in (True, False))
    assert {r.id for r in found.collect()} == {i for i in range(-50, 50) if i % 7 == 0}
    assert {r.id for r in others.collect()} == {i for i in range(-50, 50) if i % 7}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_odd_rows(spark, odd):
    left = drop_repeated_lines(odd, min_chars=5)
    assert left.columns == odd.columns
    texts = [(r.doc_id, r.text) for r in left.collect()]
    assert (4, "One line.") not in texts and texts.count((3, "One line.")) == 2  # equal rows are alike
    assert len(texts) == odd.count() - 1
    assert drop_repeated_lines(odd.limit(0)).count() == 0

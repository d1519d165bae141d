"""Notice enrichment and the text embedding."""

import math

import pytest
from pyspark.sql import functions as F

from voyagelake.functions.embedding import embed
from voyagelake.functions.text import classify, extract_reason, summarize


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t"))).first()[0]


@pytest.mark.parametrize(
    "text,label",
    [
        ("Arrivals are delayed due to berth congestion.", "congestion"),
        ("Cargo is held because of a customs hold.", "customs"),
        ("WEATHER warning: storm-force winds", "weather"),
        ("Strikes and inspections: one strike, one inspection.", "inspection"),
        ("strike strikes weather", "strike"),
        ("weather strike", "weather"),
        ("weatherproof decks; inspector on site", None),
        ("Operations are normal.", None),
        ("", None),
        (None, None),
    ],
)
def test_classify(spark, text, label):
    assert _one(spark, classify, text) == label


@pytest.mark.parametrize(
    "text,reason",
    [
        ("Arrivals are delayed due to berth congestion.", "berth congestion"),
        ("Cargo is held because of a customs hold.", "a customs hold"),
        ("The channel is closed due to severe weather.", "severe weather"),
        ("Berthing suspended CAUSED BY storm-force winds; tugs on standby", "storm-force winds"),
        ("Delays due to draught 11.5 m limits! More soon", "draught 11.5 m limits"),
        ("Closed due to fog\nReopening tomorrow", "fog"),
        ("Closed owing to fog", None),
        ("overdue to arrive", None),
        ("due to.", None),
        (None, None),
    ],
)
def test_extract_reason(spark, text, reason):
    assert _one(spark, extract_reason, text) == reason


def test_summary_rules(spark):
    long_text = " ".join(["Routine notice about quay operations and mooring lines."] * 20)
    long_text += " Berthing is suspended due to a crane breakdown."
    rows = spark.createDataFrame(
        [(long_text,), ("Short notice.",), ("   ",), (None,), (long_text,)], "t string"
    ).select("t", summarize(F.col("t")).alias("s")).collect()
    assert len(rows[0].s) < len(long_text) and "crane breakdown" in rows[0].s
    assert rows[1].s == "Short notice."
    assert rows[2].s is None and rows[3].s is None
    assert rows[0].s == rows[4].s


def test_embedding_properties(spark):
    texts = [
        ("a", "Berth congestion at the container terminal"),
        ("b", "berth   CONGESTION at the container terminal"),
        ("c", "Customs hold on reefer cargo"),
        ("d", "the of and"),
        ("e", ""),
        ("f", None),
        ("g", "Severe berth congestion expected at the terminal tonight"),
    ]
    df = embed(spark.createDataFrame(texts, "id string, t string"), "t", "v")
    vec = {r.id: r.v for r in df.collect()}
    assert vec["e"] is None and vec["f"] is None
    for key in "abcdg":
        assert len(vec[key]) == 768
        assert math.isclose(math.sqrt(sum(x * x for x in vec[key])), 1.0, abs_tol=1e-4)
    assert vec["a"] == vec["b"]

    def cos(x, y):
        return sum(p * q for p, q in zip(x, y))

    assert cos(vec["a"], vec["g"]) > cos(vec["a"], vec["c"])


def test_summary_keeps_whole_sentences_and_clauses(spark):
    # Made-up notices.
    plain = "The harbour office moved to the upper quay " + "and stays there " * 12 + "until May."
    closed = "The north berth is closed due to fog " + "and heavy swell " * 12 + "today."
    clauses = ", ".join(f"ships of line {i} wait in the roads" for i in range(30)) + ", because of a strike."
    texts = [f"{plain} {closed}", clauses, "词" * 600, f"{plain}\n{plain}\n{closed}\n{closed} Then the pilots left."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", summarize(F.col("t")).alias("s"))
    found = {r.i: r.s for r in rows.collect()}
    assert found[0] == closed
    assert found[1].endswith("because of a strike.") and all(c in clauses for c in found[1].split(", "))
    assert all(0 < len(found[i]) < len(t) for i, t in enumerate(texts))
    assert found[3] == f"{plain} {closed}"

"""The five corpus stages in a row, on documents made up for the test."""

import random

import corpus_pipeline
from voyagelake.llm.frames import documents


def test_stages_keep_clean_texts_once_and_encode_them(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(3, 9))) for _ in range(800)]
    sentence = lambda: " ".join(draw.choices(words, k=14)).capitalize() + "."
    text = lambda: "\n".join(sentence() for _ in range(12))
    texts = [text() for _ in range(60)]
    copies = [t.replace(t.split()[3], "changed", 1) for t in texts[:10]]
    junk = ["### $$$ " * 30, "short", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*texts, *copies, *junk])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = documents(spark, str(tmp_path))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-2]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["quality"] == set(range(70))
    # A copy that differs in one word loses its repeated lines or goes as a whole.
    assert kept["near duplicates"] >= set(range(60))

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and all(r.decodes and r.n_tokens * 4 == len(r.ids) for r in encoded)
    assert {r.doc_id for r in encoded} <= kept["near duplicates"]

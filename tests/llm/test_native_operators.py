import hashlib
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from voyagelake.llm.exact_dedup import exact_duplicates
from voyagelake.llm.mixing import mix_sources, repetition_rates
from voyagelake.llm.quality_rules import keep_good, quality_report
from voyagelake.llm.secrets import find_secrets
from voyagelake.llm.sharding import shard_documents

BLANKS = re.compile("[\x20\x09-\x0D]+")


def test_exact_duplicates_with_a_frequent_text(spark):
    texts = ["same  text" if i % 3 else f"text {i % 50}\n" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain = [BLANKS.sub(" ", t) for t in texts]
    first, size = {t: i for i, t in reversed(list(enumerate(plain)))}, Counter(plain)
    for r in exact_duplicates(docs).collect():
        text = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (first[text], size[text], first[text] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark, odd):
    n, labels = odd.count(), spark.createDataFrame([(1, 0), (3, 1), (None, 1), (4, None)], "doc_id bigint, quality int")
    found = exact_duplicates(odd)
    assert found.count() == n and found.filter("kept").count() == len({BLANKS.sub(" ", r.text or "") for r in odd.collect()})
    assert quality_report(odd, labels).count() == n and quality_report(odd, labels).filter("doc_id = 0").first().base_failed
    assert keep_good(odd, labels).columns == odd.columns
    assert find_secrets(odd).filter("spans != ''").count() == 0 and find_secrets(odd).count() == n
    shards = shard_documents(odd, shards=3).collect()
    assert len(shards) == n and {r.shard for r in shards} == {0, 1, 2}
    assert sorted(r.text_crc32 for r in shards) == sorted(zlib.crc32((r.text or "").encode()) for r in odd.collect())
    assert mix_sources(odd, repetition_rates(odd)).columns == odd.columns
    none = odd.limit(0)
    for empty in (exact_duplicates(none), quality_report(none, labels), find_secrets(none), shard_documents(none, 3), mix_sources(none, repetition_rates(none))):
        assert empty.count() == 0


def test_secrets_and_their_owners(spark):
    # Made-up credentials: one that only one source holds, and one that three sources copied.
    live, example = "AKIA" + "Q7" * 8, "AKIA" + "EXAMPLE" * 2
    texts = [(1, f"é {live} password = 'abcdefghijkl'", "a"), (2, example, "a"), (3, example, "b"), (4, example, "c"), (5, "token=short", "c")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert found[1].spans == "access:2:22,assign:23:47" and (found[1].n_live, found[1].n_examples) == (2, 0)
    assert all((found[i].n_live, found[i].n_examples, found[i].n_access) == (0, 1, 1) for i in (2, 3, 4))
    assert found[5].spans == ""


def test_secrets_are_judged_by_repositories_and_owners(spark):
    # Made-up credentials: one in a document and its mirror, and one copied all over a single source.
    mirrored, copied = "Zx9" * 9, "Qw3" * 9
    texts = [(1, mirrored, "a"), (2, mirrored, "b"), *((i, f"{copied} AKIA{'Z8' * 8}", "hot") for i in range(3, 43))]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(texts, "doc_id bigint, text string, source string")).collect()}
    assert all((found[i].spans, found[i].n_live, found[i].n_examples) == ("opaque:0:27", 1, 0) for i in (1, 2))
    assert all((found[i].spans, found[i].n_live, found[i].n_examples) == ("access:28:48", 0, 1) for i in range(3, 43))


def test_learned_rules_hold_on_unseen_documents(spark):
    # Made-up texts: every fourth one is full of symbols, which no fixed limit rejects.
    rng = random.Random(8)
    word = lambda bad: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + ("#" if bad and rng.random() < 0.5 else "")
    docs = [(i, " ".join(word(i % 4 == 0) for _ in range(70))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id bigint, quality int")
    report = quality_report(spark.createDataFrame(docs, "doc_id bigint, text string"), labels).filter("doc_id >= 400").collect()
    assert not any(r.base_failed for r in report) and any(r.rejected_by for r in report)
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in report) >= 0.95 * len(report)


def test_mix_reaches_target_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.expr("if(id % 10 = 0, 'small', 'large')").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, repetition_rates(docs, weights))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] / 15_000 - 1) < 0.05 and abs(counts["large"] / 5_000 - 1) < 0.05
    assert sorted(mixed.select("doc_id").collect()) == sorted(mix_sources(docs.repartition(7), repetition_rates(docs, weights)).select("doc_id").collect())


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('x', int(id % 97)) AS text", "'en' AS lang", "if(id % 3 = 0, 'hot', string(id % 40)) AS source")
    shards = {}
    for r in shard_documents(docs, shards=7).collect():
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(sizes) == 7 and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())

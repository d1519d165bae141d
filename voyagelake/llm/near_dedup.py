"""Near-duplicate documents by bottom-k sketches.

One hash function orders a document's word shingles; its sketch is the ``k``
smallest. Documents that share a retained value meet in that value's inverted
list, the sketch of their union estimates their similarity, and the full sets
decide. Identical sets count as one document throughout.

Two sketches of similar sets overlap in at least half of their values, so it is
enough to list each document under the rarer half and one more: a passage that
many documents share fills few of those lists. Within a list, documents are
first linked to one of its members; only documents that are then still
unconnected are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType
from xxhash import xxh3_64_intdigest

from voyagelake.llm.frames import broadcast_if_small, stored
from voyagelake.llm.graph import components

SHINGLE_WORDS = 5
SKETCH = 32
# For sets at least 80% alike, the chance that a sketch estimate falls below one half is under 1 in 10,000;
# at 85% it is under 1 in a million.
LEAST_ESTIMATE = 0.5
SIMILAR_PERCENT = 80
# Documents of one large group are told apart by a finer sketch; most hold the whole set.
FINE_SKETCH = 256
# Longer lists are compared in parts of about this many documents, each with the whole list, by as many tasks.
LIST_PART = 2_000


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted; a shorter text is one shingle, a blank one has none."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.int64)
    hashed = np.array(list(map(xxh3_64_intdigest, words)), np.uint64)
    size, mixed = min(size, len(words)), np.uint64(len(words) if len(words) < size else size)
    count = len(words) - size + 1
    mixed = np.full(count, mixed, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


# Ids travel as text: pandas would round large ones beside a null.
SKETCHES = "doc_id string, text_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>"


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"].fillna(""), strict=True):
            found = shingles(text)
            names = [np.int64(np.uint64(xxh3_64_intdigest(found.tobytes(), seed))) for seed in (0, 1)]
            rows.append((doc_id, text_id, len(found), *names, found[:SKETCH]))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SKETCHES.split(", ")])


@F.pandas_udf(BinaryType())
def shingle_set(texts: pd.Series) -> pd.Series:
    """A text's hashed shingles, sorted, as bytes."""
    return texts.map(lambda text: shingles(text or "").tobytes())


@F.pandas_udf(ArrayType(IntegerType()))
def fine_sketch(sets: pd.Series) -> pd.Series:
    """The smallest shingles of such a set, by their upper 32 bits."""
    return sets.map(lambda s: (np.frombuffer(s, np.int64)[:FINE_SKETCH] >> 32).astype(np.int32))


@F.pandas_udf(LongType())
def shared_shingles(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many shingles two such sets share."""

    def shared(a: bytes, b: bytes) -> int:
        return len(np.intersect1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), assume_unique=True))

    return pd.Series([shared(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")


def estimate(left: Column, right: Column) -> Column:
    """The similarity of two sets, from the smallest values of their union."""
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(union)


def may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two fine sketches leave room for sets that are ``percent`` alike.

    Sketches that hold both sets leave room for one clash of shortened hashes;
    others for five standard errors.
    """
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, FINE_SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect(left, right)))
    error = 5 * (percent * (100 - percent) / FINE_SKETCH) ** 0.5
    needed = F.when(F.size(union) < FINE_SKETCH, float(percent)).otherwise(percent - error)
    return 100 * (shared + 1) >= needed * F.size(union)


def inverted_lists(sets: DataFrame) -> DataFrame:
    """``value, id`` for the rarer half and one more of each sketch, without values that one document alone has."""
    single = sets.select("id", F.explode("sketch").alias("value"))
    common = single.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1")
    of_doc = single.join(common, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("common"))
    sized = sets.select("id", F.size("sketch").alias("size")).join(of_doc, "id")
    # Values that no other document has are the rarest and use up places first.
    places = F.floor(F.col("size") / 2) + 1 - (F.col("size") - F.size("common"))
    listed = sized.filter(places > 0).select("id", F.explode(F.slice("common", F.lit(1), places.cast("int"))).alias("c"))
    return listed.select("c.value", "id")


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, set`` for the given ids. Rows that repeat an id count once, with the text that sorts first."""
    wanted = stored(ids.distinct(), "candidate-documents")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id", "left_semi")
    return stored(texts.groupBy("doc_id").agg(F.min("text").alias("text")).select("doc_id", shingle_set("text").alias("set")), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose full sets are at least ``percent`` alike."""
    pairs = stored(pairs, "similar-candidates")
    sets = _sets_of(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")), docs)
    both = pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("set").alias("left")), "u")
    both = both.join(sets.select(F.col("doc_id").alias("v"), F.col("set").alias("right")), "v")
    total = F.expr("octet_length(left) div 8 + octet_length(right) div 8")
    shared = both.select("u", "v", total.alias("total"), shared_shingles("left", "right").alias("shared"))
    return stored(shared.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("u", "v"), "similar-pairs")


def similar_links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` that connect all documents of ``sets`` (``id, n, sketch``) that are ``percent`` alike."""
    lists = stored(inverted_lists(sets), "inverted-lists")
    close = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    sketch = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    alike = close(F.col("n_u"), F.col("n_v")) & (estimate(F.col("sketch_u"), F.col("sketch_v")) >= LEAST_ESTIMATE)

    # First each document with the smallest one of each of its lists: as many pairs as list entries at most.
    heads = lists.groupBy("value").agg(F.min("id").alias("v"))
    pairs = lists.withColumnRenamed("id", "u").join(heads, "value").filter("u != v").select("u", "v").distinct()
    likely = pairs.join(sketch("u"), "u").join(sketch("v"), "v").filter(alike)
    best = likely.groupBy("u").agg(F.max_by("v", F.struct(estimate(F.col("sketch_u"), F.col("sketch_v")), -F.col("v"))).alias("v"))
    links = _confirmed(best, docs, percent)
    known = stored(components(links), "first-components")

    # Then, list by list, the documents that are not connected yet.
    group = F.coalesce("component", "id")
    entries = lists.join(known.withColumnRenamed("node", "id"), "id", "left").select("value", "id", group.alias("group"))
    spread = entries.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high").select("value")
    entries = stored(entries.join(spread, "value"), "unconnected-entries")
    fine = _sets_of(entries.select(F.col("id").alias("doc_id")), docs).select(F.col("doc_id").alias("id"), fine_sketch("set").alias("fine"))
    listed = entries.groupBy("id").agg(F.sort_array(F.collect_list("value")).alias("listed"))
    known_of = stored(listed.join(fine, "id").join(sets.select("id", "n"), "id"), "unconnected-documents")
    parts = F.ceil(F.col("documents") / LIST_PART).cast("int")
    parts = stored(entries.groupBy("value").agg(F.count("*").alias("documents")).select("value", parts.alias("parts")), "list-parts")
    entries = entries.join(parts, "value").join(known_of, "id")
    in_part = {"u": F.pmod(F.xxhash64("id"), "parts").cast("int"), "v": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}
    side = lambda name: entries.select("value", in_part[name].alias("part"), F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("group", "n", "listed", "fine")))
    apart = (F.col("left.value") == F.col("right.value")) & (F.col("left.part") == F.col("right.part")) & (F.col("u") < F.col("v")) & (F.col("group_u") != F.col("group_v"))
    # Each pair is compared in the first list that both are in.
    here = F.get(F.array_intersect("listed_u", "listed_v"), F.lit(0)) == F.col("left.value")
    alike = close(F.col("n_u"), F.col("n_v")) & here & may_be_similar(F.col("fine_u"), F.col("fine_v"), percent)
    rest = side("u").alias("left").join(side("v").alias("right"), apart & alike).select("u", "v")
    return links.union(_confirmed(rest, docs, percent))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """:func:`near_duplicates` with ``text_id``, which tells texts that share an id apart."""
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    sketches = rows.mapInPandas(_sketched, SKETCHES)
    sketches = stored(sketches.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "sketches")
    named = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    one_set = F.struct("set_a", "set_b")
    shared = named.groupBy("doc_id").agg(F.min(one_set).alias("low"), F.max(one_set).alias("high")).filter("low != high").select("doc_id")
    named = named.join(broadcast_if_small(stored(shared, "shared-ids")), "doc_id", "left_anti")
    classes = named.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch"), F.count("*").alias("copies")
    )
    classes = stored(classes, "distinct-sets")
    grouped = components(similar_links(classes.select("id", "n", "sketch"), docs, percent))
    joined = classes.select("set_a", "set_b", "id", "copies").join(grouped.withColumnRenamed("node", "id"), "id", "left")
    # A document with an id of its own, without copies and links, is its own component. Its set may still be that of a shared id.
    repeated = sketches.join(broadcast_if_small(shared), "doc_id", "left_semi").select("set_a", "set_b").distinct()
    joined = joined.join(repeated.withColumn("again", F.lit(True)), ["set_a", "set_b"], "left")
    moved = joined.filter("copies > 1 OR component IS NOT NULL OR again").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    result = sketches.drop("sketch").join(broadcast_if_small(stored(moved, "set-components")), ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "text_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns ``doc_id, n_shingles, component_id, kept``. Two documents are linked if
    their distinct five-word shingles are at least ``percent`` alike; a component
    holds all that links reach and is named for its smallest id, which is kept.
    Null and blank texts have no shingles and are linked with nothing. Repeats of
    a row share its result; a null id never names a component. Where one id stands
    for different texts, each of them only joins a component that holds a copy of
    it. Other columns are ignored.
    """
    return _grouped(docs, percent).drop("text_id")


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id, columns unchanged."""
    gone = _grouped(docs, percent).filter("NOT kept").select(F.col("doc_id").alias("gone"), F.col("text_id").alias("gone_text"))
    gone = broadcast_if_small(stored(gone.distinct(), "near-duplicates"))
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")) & (F.xxhash64("text") == F.col("gone_text")), "left_anti")

"""Mix document sources to target weights by Poisson replication.

Each source gets the mean repetition rate that brings its bytes to its target
share. Each document is then repeated as often as a Poisson distribution with
that mean gives for the document's own hash, so every run and every retried
task repeats it equally often, and the copies are shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelake.llm.frames import bind, broadcast_if_small, shuffle_partitions, stored

# exp(-rate) must not vanish; higher rates are drawn as a sum of equal parts.
MAX_RATE = 500.0
# Share of a source: its bytes to this power, so small sources gain on large ones.
SMOOTHING = 0.7


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = SMOOTHING, size: float = 1.0) -> DataFrame:
    """``source, rate``: how often, on average, each source's documents are to appear.

    ``weights`` (``source, weight``) sets the target shares; without it they follow
    each source's bytes to the power ``smoothing``. Sources without a positive
    weight get rate 0. The mix has ``size`` times the bytes of ``docs``.
    """
    bytes_of = F.sum(F.octet_length("text").cast("double") + 1)
    sources = docs.groupBy("source").agg(bytes_of.alias("bytes"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("bytes", F.lit(smoothing)))
    else:
        target = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
        sources = sources.join(target, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        sources = sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"))
    sources = stored(sources, "source-sizes")
    all_ = sources.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    scale = size * (all_["bytes"] or 0.0) / (all_["weight"] or 1.0)
    return sources.select("source", (F.col("weight") * scale / F.col("bytes")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... up to where nothing is left above."""

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + p)).alias("steps"))

    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated by its source's rate, in random order.

    Columns stay as they are, and a null source is a source of its own. Null and
    empty texts are repeated like others. Rows that are equal in id and text are
    repeated equally often.
    """
    parts = F.greatest(F.ceil(F.col("rate") / MAX_RATE), F.lit(1)).cast("int")
    table = rates.select(F.col("source").alias("of"), F.col("rate"), parts.alias("parts"))
    table = stored(table.select("of", "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps")), "poisson-steps")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("source").alias("from"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
    )

    def drawn(part: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.col("draw"), part), F.lit(1 << 53)) / float(1 << 53)
        return bind(chance, lambda u: F.size(F.filter(F.col("steps"), lambda s: s <= u)))

    counts = F.transform(F.sequence(F.lit(1), F.col("parts")), drawn)
    times = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    joined = rows.join(broadcast_if_small(table), F.col("from").eqNullSafe(F.col("of")))
    copies = joined.select("row", "draw", F.posexplode(F.array_repeat(F.lit(1), times)).alias("copy", "one"))
    order = copies.select("row", F.xxhash64("draw", "copy", F.lit("order")).alias("order"))
    shuffled = order.repartition(shuffle_partitions(docs.sparkSession), "order").sortWithinPartitions("order")
    return shuffled.select("row.*")

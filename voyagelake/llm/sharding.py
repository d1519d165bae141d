"""Shards of near-equal bytes by a k-d tree over document metadata.

Each tree node is split along its widest metadata dimension at the weighted
median of its bytes, so documents of one language, source and length tend to
share a shard. Medians come from histograms that Spark counts for all nodes of
a tree level at once; the driver holds one line per node.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.llm.frames import stored

ROW_BYTES = 16  # what a row costs besides its text
BINS = 1 << 14
# A cut is exact enough when its bin holds one document, or less than this share of a shard.
TOLERANCE = 0.002
ROWS_PER_NUMBERED_GROUP = 100_000

# A coordinate fills the upper 31 bits of a key; the lower 31 break ties evenly.
HALF = 31


def _fraction(value: Column) -> Column:
    """A hash of ``value`` as an integer below 2**31."""
    return F.pmod(F.xxhash64(value), F.lit(1 << HALF))


def dimensions(language: Column, source: Column, size: Column, tie: Column) -> list[Column]:
    """One sortable 62-bit key per metadata dimension; null is a category of its own."""
    length = (F.log2(size) / 48 * (1 << HALF)).cast("bigint")
    spread = _fraction(tie)
    return [F.shiftleft(x, HALF) + spread for x in (length, _fraction(source), _fraction(language))]


@dataclass(frozen=True)
class Node:
    """A node that is still to be split: the key range [low, high) that holds the cut, and the bytes below it."""

    name: int
    first: int
    leaves: int
    dim: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    goal: int = 0

    @property
    def left(self) -> int:
        return self.leaves // 2


def _by_node(values: dict[int, int], nodes: int, kind: str = "bigint") -> Column:
    """The value of each row's node, from a list as long as the tree has nodes; null for the others."""
    listed = ", ".join(str(values.get(n, "null")) for n in range(nodes))
    return F.expr(f"get(cast(array({listed}) as array<{kind}>), node)")


def _key(dims: int, dim: Column) -> Column:
    return F.get(F.array(*(F.col(f"k{d}") for d in range(dims))), dim)


def _widest(rows: DataFrame, nodes: dict[int, Node], dims: int) -> list[Node]:
    """The nodes with their widest dimension, its key range and the bytes that go left."""
    ends = [f(f"k{d}").alias(f"{n}{d}") for d in range(dims) for n, f in (("min", F.min), ("max", F.max))]
    found = []
    for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect():
        if r["node"] in nodes:
            node = nodes[r["node"]]
            dim = max(range(dims), key=lambda d: (r[f"max{d}"] >> HALF) - (r[f"min{d}"] >> HALF))
            goal = r["bytes"] * node.left // node.leaves
            found.append(replace(node, dim=dim, low=r[f"min{dim}"], high=r[f"max{dim}"] + 1, goal=goal))
    return found


def _narrowed(rows: DataFrame, nodes: list[Node], dims: int, enough: float) -> list[tuple[Node, bool]]:
    """Each node with its cut's range narrowed to one bin, and whether that bin is small enough."""
    by_name = {n.name: n for n in nodes}
    of = lambda field: _by_node({n.name: getattr(n, field) for n in nodes}, max(by_name) + 1)
    width = {n.name: (n.high - n.low) // BINS + 1 for n in nodes}
    inside = (
        rows.select("node", "size", _key(dims, of("dim").cast("int")).alias("key"), of("low").alias("low"), of("high").alias("high"))
        .filter("key >= low AND key < high")
        .select("node", "size", (F.col("key") - F.col("low")).alias("above"), _by_node(width, max(by_name) + 1).alias("width"))
    )
    bins = inside.groupBy("node", F.expr("above div width").alias("bin")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) + of("below")
    reached = bins.withColumn("upto", upto).filter(F.col("upto") >= of("goal"))
    out = []
    for r in reached.groupBy("node").agg(F.min(F.struct("bin", "upto", "bytes", "n")).alias("at")).collect():
        node, (at, total, size, n) = by_name[r["node"]], r["at"]
        low = node.low + at * width[node.name]
        high, below = min(node.high, low + width[node.name]), total - size
        if 0 < below and node.goal - below < total - node.goal and (n == 1 or size <= enough):
            high = low  # the goal is nearer to the bin's lower end
        narrowed = replace(node, low=low, high=high, below=below)
        out.append((narrowed, n == 1 or size <= enough))
    return out


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (``size`` and keys ``k0, k1, ...``) with a ``shard`` from 0 to ``shards - 1``."""
    dims = sum(c.startswith("k") for c in rows.columns)
    rows = rows.withColumn("node", F.lit(0))
    leaves: dict[int, int] = {} if shards > 1 else {0: 0}  # node -> shard
    growing, names = {0: Node(0, 0, shards)} if shards > 1 else {}, 1
    enough = None
    while growing:
        active, cuts = _widest(rows, growing, dims), []
        if enough is None:
            enough = TOLERANCE * sum(n.goal * n.leaves / n.left for n in active) / shards
        while active:
            narrowed = _narrowed(rows, active, dims, enough)
            cuts += [node for node, fine in narrowed if fine]
            active = [node for node, fine in narrowed if not fine]
        growing, left, right = {}, {}, {}
        for n in cuts:
            for side, first, count in ((left, n.first, n.left), (right, n.first + n.left, n.leaves - n.left)):
                side[n.name] = names
                if count == 1:
                    leaves[names] = first
                else:
                    growing[names] = Node(names, first, count)
                names += 1
        if cuts:
            dim, cut = ({n.name: getattr(n, f) for n in cuts} for f in ("dim", "high"))
            goes_left = _key(dims, _by_node(dim, names, "int")) < _by_node(cut, names)
            side = F.when(goes_left, _by_node(left, names, "int")).otherwise(_by_node(right, names, "int"))
            rows = stored(rows.withColumn("node", F.coalesce(side, "node")), "tree-level")
    return rows.withColumn("shard", F.coalesce(_by_node(leaves, names, "int"), F.lit(0))).drop("node")


def numbered(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each shard, numbered in groups of bounded size."""
    groups = max(1, total // (shards * ROWS_PER_NUMBERED_GROUP) * 2)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = offsets.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id")) - 1
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("place"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards, or as many as ``target_bytes`` each asks for.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the UTF-8 bytes of the text plus 16; shards differ little in bytes. A null
    text has no bytes. Rows with null or repeated ids each get a place. The law
    is ``bytes``, which says nothing on growing, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "lang", "source",
    ).withColumn("row_id", F.monotonically_increasing_id())
    keys = dimensions(F.col("lang"), F.col("source"), F.col("size"), F.col("row_id"))
    rows = rows.select("row_id", "doc_id", "size", "text_crc32", *(k.alias(f"k{d}") for d, k in enumerate(keys)))
    rows = stored(rows, "document-metadata")
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).first()
    if shards is None:
        shards = max(1, -(-(total["bytes"] or 0) // target_bytes))
    placed = numbered(assign_shards(rows, shards), total["n"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

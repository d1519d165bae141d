"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into consecutive parts, and every part position has a codebook
of its own, fitted by Lloyd's rounds. Both the parts and the codebook entries
stand in k-d trees. Bounds on the distance between two tree nodes rule out most
combinations; a node of parts that is left with one entry is assigned whole, by
its cached sum, and only the parts of undecided leaves are compared one by one.

The trees over the parts are built once, per block of vectors, and stored. Each
round reads the blocks and returns one sum per entry and task.

Components are whole numbers, ``floor(scale * x)``, so results are exact and the
same however the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from voyagelake.llm.frames import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK_ROWS = 8192
LEAF_ROWS = 16
# Components beyond this are set to it, which keeps all sums of squares within 64 bits.
LARGEST = 2**25


class Codes(NamedTuple):
    """``vectors`` holds ``vec_id, label, code, error``; ``codebooks`` has shape parts, entries, width."""

    vectors: DataFrame
    codebooks: np.ndarray


def cuts(rows: int, depth: int) -> np.ndarray:
    """Where the ``2**depth`` tree nodes of one level begin and end in tree order."""
    return np.arange(2**depth + 1) * rows // 2**depth


def tree_depth(rows: int, leaf: int) -> int:
    """The depth at which the nodes of a balanced tree hold about ``leaf`` rows, one at least."""
    return max(rows // leaf, 1).bit_length() - 1


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the rows in which every node of a k-d tree is one run, split along its widest side."""
    order = np.arange(len(points), dtype=np.int32)
    for level in range(depth):
        halves = cuts(len(points), level + 1)
        for low, middle, high in zip(halves[:-2:2], halves[1:-1:2], halves[2::2]):
            run = order[low:high]
            own = points[run]
            order[low:high] = run[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], middle - low)]
    return order


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries, exact."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers up to 2**53, and their matrix product is much faster.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


def boxes(ordered: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest corner of each node of one tree level."""
    starts = cuts(len(ordered), depth)[:-1]
    return np.minimum.reduceat(ordered, starts).astype(float), np.maximum.reduceat(ordered, starts).astype(float)


def possible_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, int]:
    """Which entries may be the nearest one for some row of each node of parts.

    Both arguments are in tree order. Returns a table of nodes by entries and the
    depth of the nodes. Descends both trees together: an entry node whose nearest
    corner is farther than another one's farthest corner is out.
    """
    part_depth, entry_depth = tree_depth(len(parts), LEAF_ROWS), tree_depth(len(entries), 1)
    open_pairs = np.ones((1, 1), bool)
    for level in range(1, max(part_depth, entry_depth) + 1):
        own, other = min(level, part_depth), min(level, entry_depth)
        if level <= part_depth:
            open_pairs = open_pairs.repeat(2, axis=0)
        if level <= entry_depth:
            open_pairs = open_pairs.repeat(2, axis=1)
        low, high = boxes(parts, own)
        entry_low, entry_high = boxes(entries, other)
        node, entry = open_pairs.nonzero()
        nearest, farthest = np.zeros(len(node)), np.zeros(len(node))
        for side in range(parts.shape[1]):
            after = entry_low[entry, side] - high[node, side]
            before = low[node, side] - entry_high[entry, side]
            nearest += np.maximum(np.maximum(after, before), 0) ** 2
            farthest += np.maximum(entry_high[entry, side] - low[node, side], high[node, side] - entry_low[entry, side]) ** 2
        bound = np.minimum.reduceat(farthest, np.searchsorted(node, np.arange(len(open_pairs))))
        # The slack covers rounding of very large components.
        open_pairs[node, entry] = nearest <= bound[node] * (1 + 1e-9)
    return open_pairs.repeat(np.diff(cuts(len(entries), entry_depth)), axis=1), part_depth


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row, ties to the lower index, and the count and sum of each entry's rows.

    ``parts`` are in tree order.
    """
    order = tree_order(entries, tree_depth(len(entries), 1))
    in_tree, depth = possible_entries(parts, entries[order])
    possible = np.empty_like(in_tree)
    possible[:, order] = in_tree
    edges = cuts(len(parts), depth)
    sizes, whole = np.diff(edges), possible.sum(1) == 1
    nearest = possible.argmax(1)
    codes = nearest.repeat(sizes)

    counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries, dtype=np.int64)
    node_sums = np.add.reduceat(parts, edges[:-1], dtype=np.int64)
    np.add.at(counts, nearest[whole], sizes[whole])
    np.add.at(sums, nearest[whole], node_sums[whole])

    rows = (~whole).repeat(sizes).nonzero()[0]
    if len(rows):
        node = np.arange(len(sizes)).repeat(sizes)[rows]
        distances = np.where(possible[node], squared(parts[rows], entries), np.iinfo(np.int64).max)
        codes[rows] = distances.argmin(1)
        np.add.at(counts, codes[rows], 1)
        np.add.at(sums, codes[rows], parts[rows])
    return codes, counts, sums


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its ids and labels, its vectors, and the tree order of each part."""
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(start, BLOCK_ROWS)
            vectors = batch.column("parts").flatten().to_numpy().astype(np.int32).reshape(batch.num_rows, -1)
            depth = tree_depth(len(vectors), LEAF_ROWS)
            orders = [tree_order(part, depth) for part in np.split(vectors, PARTS, axis=1)]
            runs = pa.array([0, batch.num_rows], pa.int32())
            lists = [pa.ListArray.from_arrays(runs, batch.column(c)) for c in ("vec_id", "label")]
            binary = [pa.array([a.tobytes()], pa.binary()) for a in (vectors, np.array(orders, np.int32))]
            yield pa.RecordBatch.from_arrays([*lists, *binary], ["vec_id", "label", "vectors", "orders"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        orders = np.frombuffer(batch.column("orders")[i].as_py(), np.int32).reshape(PARTS, -1)
        yield i, np.frombuffer(batch.column("vectors")[i].as_py(), np.int32).reshape(orders.shape[1], -1), orders


def _sums(codebooks: np.ndarray):
    """A task's count and component sums for every entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            for _, vectors, orders in _unpacked(batch):
                for part, own in enumerate(np.split(vectors, PARTS, axis=1)):
                    _, count, total = assign(own[orders[part]], codebooks[part])
                    counts[part] += count
                    sums[part] += total
        part, entry = counts.nonzero()
        rows = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), rows], ["part", "entry", "rows", "sums"])

    return run


def _codes(codebooks: np.ndarray):
    """The code and the squared distance of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vectors, orders in _unpacked(batch):
                codes, errors = np.empty(orders.T.shape, np.uint8), np.zeros(len(vectors), np.int64)
                for part, own in enumerate(np.split(vectors, PARTS, axis=1)):
                    found, _, _ = assign(own[orders[part]], codebooks[part])
                    codes[orders[part], part] = found
                    errors += ((own - codebooks[part][codes[:, part]]) ** 2).sum(1)
                names = pa.array([row.tobytes().hex() for row in codes], pa.string())
                columns = [batch.column("vec_id")[i].values, batch.column("label")[i].values, names, pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return run


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> Codes:
    """Fit the codebooks on all vectors and encode them.

    Null vectors and those with null or non-finite components are left out. The
    first usable vector sets the width, rounded down to a multiple of the number
    of parts by ignoring the components beyond; vectors of another length are left
    out too. Codebooks start from the smallest ids; rows that share an id are
    ordered by their components, and null ids come last. With fewer rows than
    entries the codebooks are smaller. An empty table gives no rows and empty codebooks.
    """
    number = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE)))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.transform(vector_col, number).alias("parts"), F.col(vector_col).alias("given")
    ).where(F.col("given").isNotNull() & F.forall("given", finite) & (F.size("given") >= PARTS)).drop("given")
    smallest = [F.col("vec_id").asc_nulls_last(), "parts"]
    first = kept.orderBy(*smallest).first()
    if first is None:
        empty = kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return Codes(empty, np.zeros((PARTS, 0, 0), np.int64))
    length = len(first["parts"])
    width = length // PARTS
    kept = kept.where(F.size("parts") == length).withColumn("parts", F.slice("parts", 1, width * PARTS))
    start = np.array([r["parts"] for r in kept.orderBy(*smallest).limit(ENTRIES).collect()], np.int64)
    codebooks = np.array(np.split(start, PARTS, axis=1))

    fields = {f.name: f.dataType for f in kept.schema.fields}
    lists = [StructField(c, ArrayType(fields[c])) for c in ("vec_id", "label")]
    schema = StructType([*lists, StructField("vectors", BinaryType()), StructField("orders", BinaryType())])
    blocks = stored(kept.mapInArrow(_blocks, schema), "vector-blocks")
    for _ in range(ROUNDS):
        partial = blocks.mapInArrow(_sums(codebooks), "part bigint, entry bigint, rows bigint, sums array<bigint>")
        totals = partial.groupBy("part", "entry").agg(F.sum("rows"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
        codebooks = codebooks.copy()
        for part, entry, rows, *sums in totals.collect():
            codebooks[part, entry] = np.array(sums) // rows
    schema = StructType([StructField("vec_id", fields["vec_id"]), StructField("label", fields["label"])]).add("code", "string").add("error", LongType())
    return Codes(blocks.mapInArrow(_codes(codebooks), schema), codebooks)


def compression_report(vectors: DataFrame) -> DataFrame:
    """Code and error per vector, the error of its label, and a digest of the codebooks."""
    coded, codebooks = compress(vectors)
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

"""Remove lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Equal lines meet by their hash. How many edits still make a copy depends on the
length: one in the shortest lines, one more each time the length doubles. Near
lines are found by the pigeonhole rule: of ``edits + 1`` segments of a line, at
least one stays whole in any line that near, and the edits on either side of it
bound how far it moves. All lines of a length band are cut on the same grid, from
both ends, so a line looks up its own substrings near those places whatever the
other line's exact length.
Banded edit distance checks the pairs found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.llm.frames import BLANKS, bind, broadcast_if_small, is_small, maybe_among, shuffle_partitions, stored

# Shorter lines (brackets, headings, "Yes.") repeat without being copies.
MIN_CHARS = 20

# Lines that share a segment are told apart by how often they hold these characters. A count is
# kept modulo 8, as the code of four bits in which as many bits differ as the counts are steps apart.
COUNTED_LETTERS = ("etaoinsrhldu ", "cmwfgypvk.,")
COUNT_BITS = 4
COUNT_CODES = 0x8CEF7310

# Lines that make up more than this part of all lines are handled once, not at each place: at most so many.
FREQUENT_LINES = 10_000


def length_band(length: Column, min_chars: int) -> Column:
    """How often a length has doubled from ``min_chars``."""
    return F.length(F.bin(F.greatest(F.floor(length / max(min_chars, 1)), F.lit(1)))) - 1


def allowed_edits(band: Column, max_edits: int | None) -> Column:
    """The edits within which lines are copies if the shorter one is in ``band``."""
    return band + 1 if max_edits is None else F.lit(max_edits)


def segment_keys(lines: DataFrame, max_edits: int | None, min_chars: int) -> DataFrame:
    """The keys of the segments of each line: ``key, a, home``, with ``line`` and its name ``a`` given.

    A line of a band is indexed by ``edits + 1`` segments, the first half measured
    from its start and the rest from its end: the keys at ``home``. Some segment
    stays whole in any near line, with at most as many edits before it as there are
    segments before it, and likewise after it; this bounds how far it can have moved
    from either end. A line is read at all these places, for its own band and for
    that of slightly shorter lines.
    """
    length, band, i, shift = F.col("length"), F.col("band"), F.col("i"), F.col("shift")
    own = length_band(length, min_chars)
    shortest = length_band(length - allowed_edits(own, max_edits), min_chars)
    edits = allowed_edits(band, max_edits)
    moved = F.least(i, edits - i)
    size = F.floor(F.call_function("shiftleft", F.lit(max(min_chars, 1)), band) / (edits + 1)).cast("int")
    start = F.when(i <= edits - i, i * size).otherwise(length - (edits - i + 1) * size)
    # Rows instead of nested arrays: their expressions run as compiled code.
    rows = lines.select("a", "line", F.length("line").alias("length")).withColumn("own", own)
    rows = rows.select("*", F.explode(F.sequence(shortest, "own")).alias("band"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), edits)).alias("i"))
    rows = rows.select("*", F.explode(F.sequence(-moved, moved)).alias("shift"))
    key = F.xxhash64(band, i, F.substring("line", start + shift + 1, size))
    return rows.select(key.alias("key"), "a", ((band == F.col("own")) & (shift == 0)).alias("home"))


def letter_counts(line: Column) -> Column:
    """The codes of the counts of many letters, side by side in the integers of a struct."""

    def packed(letters: str) -> Column:
        counts = (F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in letters)
        codes = (F.call_function("shiftright", F.lit(COUNT_CODES).cast("bigint"), n % 8 * COUNT_BITS).bitwiseAND(15) for n in counts)
        return sum((F.shiftleft(code, i * COUNT_BITS) for i, code in enumerate(codes)), F.lit(0))

    return F.struct(*(packed(letters).alias(f"part{i}") for i, letters in enumerate(COUNTED_LETTERS)))


def counts_apart(left: Column, right: Column) -> Column:
    """How much two lines' letter counts differ in all, at least; each edit changes this by two at most."""
    parts = [f"part{i}" for i in range(len(COUNTED_LETTERS))]
    return sum((F.bit_count(left[part].bitwiseXOR(right[part])) for part in parts), F.lit(0))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The lines that can count as copies: ``doc_id, text_hash, at, line`` and a 128-bit name in ``a, b``."""
    # The hash of a text is taken before its lines are split, or it would be computed again for each line.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    long_enough = F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars
    return rows.filter(long_enough).withColumns({"a": F.xxhash64("line"), "b": F.xxhash64(F.lit("b"), "line")})


def _first_of_frequent(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``lines`` with only the first place of each line that makes up a large share of all."""
    least = (distinct.agg(F.sum("n")).first()[0] or 0) / FREQUENT_LINES
    frequent = distinct.filter(F.col("n") > least).select("a", "b", "first")
    joined = lines.join(F.broadcast(frequent), ["a", "b"], "left")
    return joined.filter(F.col("first").isNull() | (F.struct("doc_id", "text_hash", "at") == F.col("first"))).drop("first")


def shared_segments(lines: DataFrame, max_edits: int | None, min_chars: int) -> DataFrame:
    """The rows ``key, a, home`` of segments that different lines hold."""
    same_key = Window.partitionBy("key")
    keys = segment_keys(lines, max_edits, min_chars).withColumns({"low": F.min("a").over(same_key), "high": F.max("a").over(same_key)})
    return keys.filter("low != high").select("key", "a", "home").distinct()


def candidate_pairs(met: DataFrame, known: DataFrame, max_edits: int | None, min_chars: int) -> DataFrame:
    """Names ``x, y`` of lines that share a segment and differ little in length and letters; each pair once.

    ``known`` has ``a, size, letters`` of each line in ``met``. They are compared while
    lines meet: pairs that merely share a passage, whose number grows with the square
    of such a family, are never written.
    """
    met = met.join(known.withColumn("edits", allowed_edits(length_band(F.col("size"), min_chars), max_edits)), "a")
    x, y = met.filter("home").alias("x"), met.drop("home").distinct().alias("y")
    edits = F.least("x.edits", "y.edits")
    near = (F.abs(F.col("x.size") - F.col("y.size")) <= edits) & (counts_apart(F.col("x.letters"), F.col("y.letters")) <= 2 * edits)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.a") != F.col("y.a")) & near)
    return pairs.select(F.least("x.a", "y.a").alias("x"), F.greatest("x.a", "y.a").alias("y")).distinct()


def near_pairs(lines: DataFrame, distinct: DataFrame, max_edits: int | None, min_chars: int) -> DataFrame:
    """Pairs of different lines within the allowed edits: ``x`` and ``y`` with ``a, b, first``; each pair once.

    Only keys and short names are shuffled to find lines that share a segment. Texts
    are read, and letters counted, for these lines alone: most lines share none.
    """
    once = _first_of_frequent(lines, distinct)
    met = stored(shared_segments(once, max_edits, min_chars), "shared-segments")
    texts = maybe_among(once, F.col("a"), met.select("a")).groupBy("a", "b")
    texts = texts.agg(F.min("line").alias("line"), F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
    texts = texts.select("a", "line", F.struct("a", "b", "first").alias("name"), F.length("line").alias("size"), letter_counts(F.col("line")).alias("letters"))
    texts = stored(texts, "candidate-texts")
    pairs = stored(candidate_pairs(met, texts.select("a", "size", "letters"), max_edits, min_chars), "line-candidates")
    texts = texts.select("a", "line", "name")
    # Comparing is the work here: a few small files of pairs would leave it to as few tasks.
    both = pairs.repartition(shuffle_partitions(pairs.sparkSession), "x", "y").join(texts.toDF("x", "left", "name_x"), "x").join(texts.toDF("y", "right", "name_y"), "y")
    edits = allowed_edits(length_band(F.least(F.length("left"), F.length("right")), min_chars), max_edits)
    return both.filter(F.call_function("levenshtein", "left", "right", edits) >= 0).select(F.col("name_x").alias("x"), F.col("name_y").alias("y"))


def repeated_lines(docs: DataFrame, max_edits: int | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """The places of lines that repeat an earlier one: ``doc_id, text_hash, drop`` with line numbers from 0.

    Lines are ordered by document id, null first, then by place. A line goes if
    an earlier line equals it or is within ``max_edits`` edits of it; without
    ``max_edits``, the allowed edits grow with the length of the shorter line.
    """
    lines = _lines(docs, min_chars)
    place = F.struct("doc_id", "text_hash", "at")
    distinct = stored(lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct-lines")
    near = near_pairs(lines, distinct, max_edits, min_chars)
    later = near.select(F.when(F.col("x.first") < F.col("y.first"), F.col("y")).otherwise(F.col("x")).alias("name"))
    later = later.select("name.a", "name.b", F.lit(True).alias("near")).distinct()
    # Lines met more than once, or near an earlier one; all others stay without a look.
    suspects = distinct.select("a", "b", "first", "n").join(later, ["a", "b"], "left").filter("n > 1 OR near")
    suspects = stored(suspects, "repeated-lines")
    gone = lines.drop("line").join(broadcast_if_small(suspects), ["a", "b"]).filter(F.col("near").isNotNull() | (place != F.col("first")))
    return stored(gone.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("drop")), "dropped-lines")


def drop_repeated_lines(docs: DataFrame, max_edits: int | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    A document that loses all its words goes; null and blank texts stay as they
    are. Rows that are equal in id and text are treated alike, so repeats of the
    first row keep their lines. Columns other than ``text`` do not change.
    """
    drop = repeated_lines(docs, max_edits, min_chars).select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "drop"
    )
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("row_hash"))
    same = (F.col("row_hash") == F.col("of_hash")) & F.col("row.doc_id").eqNullSafe(F.col("of"))
    if is_small(drop):
        joined = packed.join(F.broadcast(drop), same, "left")
    else:
        # Only texts that lose lines are shuffled to meet their line numbers.
        touched = maybe_among(packed, F.col("row_hash"), drop.select("of_hash")).join(drop, same, "left")
        untouched = maybe_among(packed, F.col("row_hash"), drop.select("of_hash"), found=False)
        joined = touched.unionByName(untouched, allowMissingColumns=True)

    def remaining(lines: Column) -> Column:
        return F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("drop", i)), "\n")

    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(bind(F.split("row.text", "\n"), remaining))
    cut = joined.select("row", text.alias("left"), F.col("drop").isNotNull().alias("cut"))
    cut = cut.filter(~F.col("cut") | (F.btrim("left", F.lit(BLANKS)) != ""))
    return cut.select(*((F.col("left") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))

"""Credentials in documents, judged by how widely each value is owned.

Patterns find candidate credentials. Each value is then counted over the whole
corpus: by distinct repositories (documents) and distinct owners (sources). A
value that is widely spread, over several owners or over many repositories of
any owner, is a copied example; others look live, also where a document is
mirrored once. Random-looking strings without a telling name count as secrets
only on that evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelake.llm.frames import bind, stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs that are long enough; as the classes are greedy, shorter runs could not match in part.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
OPAQUE = r"[A-Za-z0-9_-]{24,}"
MIN_ASSIGNED_CHARS = 12
KINDS = ("assign", "access", "hex", "opaque")
BASE_KINDS = KINDS[:3]
# A value held by more owners than this, or in more repositories, is a copied example.
# Two owners can be a document and its mirror.
MAX_LIVE_OWNERS = 2
MAX_LIVE_REPOS = 20

SPAN = "struct<start:int,rank:int,end:int,value:bigint>"


def spans(text: Column, kind: str, pattern: str, group: int = 0, keep=lambda value: F.lit(True)) -> Column:
    """The matches of ``pattern`` as an array of ``start, rank, end, value``, leftmost and non-overlapping.

    Positions count code points from 0, the end exclusive. ``value`` is a 64-bit
    hash of the match's ``group``; matches whose group fails ``keep`` are left out.
    """
    rank = F.lit(KINDS.index(kind))

    def placed(hits: Column, gaps: Column, values: Column) -> Column:
        # gaps[i] is the text between match i - 1 and match i.
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(gaps, i))
            end = start + F.length(F.get(hits, i))
            one = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), F.xxhash64(F.get(values, i)).alias("value"))
            found = F.when(keep(F.get(values, i)), F.concat(acc["found"], F.array(one))).otherwise(acc["found"])
            return F.struct(end.alias("at"), found.cast(f"array<{SPAN}>").alias("found"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step, lambda acc: acc["found"])

    found = bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda hits: bind(
            F.split(text, pattern, -1),
            lambda gaps: bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda values: placed(hits, gaps, values)),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column) -> Column:
    """All candidate credentials of a text, ordered by start and kind."""
    mixed = lambda v: v.rlike("[a-z]") & v.rlike("[A-Z]") & v.rlike("[0-9]")
    known = F.concat(
        spans(text, "assign", ASSIGN, 2, lambda v: F.length(v) >= MIN_ASSIGNED_CHARS),
        spans(text, "access", ACCESS), spans(text, "hex", HEX),
    )

    def with_opaque(known: Column) -> Column:
        new = F.filter(
            spans(text, "opaque", OPAQUE, 0, mixed),
            lambda o: ~F.exists(known, lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])),
        )
        return F.sort_array(F.concat(known, new))

    return bind(known, with_opaque)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners per candidate value, from ``value, repo, owner`` rows.

    Each level of grouping is combined before its shuffle, so a value that a
    third of all documents hold arrives as few rows. A null owner counts as one owner.
    """
    by_repo = found.groupBy("value", "owner", "repo").agg(F.lit(1).alias("one"))
    by_owner = by_repo.groupBy("value", "owner").agg(F.count("*").alias("repos"))
    return by_owner.groupBy("value").agg(F.sum("repos").alias("repos"), F.count("*").alias("owners"))


def written(found: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Credentials per document, with how many of them look live.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_examples``. ``spans`` lists every secret as ``kind:start:end``;
    ``base_sha256`` is the digest of that list without the opaque ones. Null and
    empty texts have none. Every row gets a result, rows with null or repeated
    ids included; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"),
        candidates(F.coalesce(F.col(text_col), F.lit(""))).alias("found"),
    )
    # Row numbers hold still once they are stored.
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "credential-candidates")
    single = rows.select("row_id", F.col("doc_id").alias("repo"), "owner", F.explode("found").alias("span"))
    owners = ownership(single.select("span.value", "repo", "owner"))
    live = (F.col("owners") <= MAX_LIVE_OWNERS) & (F.col("repos") <= MAX_LIVE_REPOS)
    opaque = F.col("span.rank") == KINDS.index("opaque")
    judged = (
        single.withColumn("value", F.col("span.value")).join(owners, "value")
        .filter(~opaque | live)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("span")).alias("secrets"), F.count_if(live).alias("live"), F.count_if(~live).alias("examples"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    result = rows.select("row_id", "doc_id").join(judged, "row_id", "left").withColumn("secrets", F.coalesce("secrets", none))
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(k))).cast("bigint").alias(f"n_{k}")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return result.select(
        "doc_id", *map(of_kind, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("n_live"), F.coalesce("examples", F.lit(0)).alias("n_examples"),
    )

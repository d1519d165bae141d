"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.session import workspace

# The ASCII white space that separates words: space, tab, line feed, vertical
# tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside higher-order functions Spark evaluates a plain column expression
    again for every element; a lambda variable holds the finished value.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for a blank or null text."""
    return bind(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, BLANK_RUN)),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only the tasks it was running.
    """
    path = f"{workspace(df.sparkSession, 'corpus')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that fit every executor's memory as a broadcast table of a few numbers each.
BROADCAST_ROWS = 500_000


def is_small(df: DataFrame) -> bool:
    """Whether a stored table has few enough rows to be broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has few rows; give it a stored table, as this counts it.

    A larger table is joined by shuffling both sides.
    """
    return F.broadcast(df) if is_small(df) else df


def maybe_among(df: DataFrame, name: Column, names: DataFrame, found: bool = True) -> DataFrame:
    """The rows of ``df`` whose 64-bit hash ``name`` is in the one column of ``names``, without a shuffle of ``df``.

    Names are broadcast as lists of 32 bits each, chosen by 16 others. So a row can
    be taken for found that is not, with a chance of one in billions; never the
    other way round. With ``found=False``, the rows that are left.
    """

    def place(of: Column) -> Column:
        return F.shiftrightunsigned(of, 48).cast("int")

    def short(of: Column) -> Column:
        return (of.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")

    of = F.col(names.columns[0])
    lists = names.groupBy(place(of).alias("_place")).agg(F.collect_set(short(of)).alias("_names"))
    marked = df.withColumns({"_at": place(name), "_short": short(name)}).join(F.broadcast(lists), F.col("_at") == F.col("_place"), "left")
    here = F.coalesce(F.expr("array_contains(_names, _short)"), F.lit(False))
    return marked.filter(here if found else ~here).select(*(F.col(f"`{c}`") for c in df.columns))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")

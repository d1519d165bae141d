"""Joining each row with the nearest row in time of the same key.

A plain join would pair a row with every earlier row of its key, and a window
over the key would put a busy key into one task. Here each key is cut into
calendar days. A small table carries the best match of the days before into
every day that needs it, and the days are then worked on independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    ties: list[str],
    columns: list[str],
    following: bool = False,
) -> DataFrame:
    """Every ``left`` row with ``columns`` of one ``right`` row of equal ``key``.

    That row is the last one at or before ``left_time``, ties going to the
    greatest ``ties`` (null lowest); with ``following``, the first one at or after
    it, ties going to the smallest. Rows without a match, also those with a null
    key or time, get nulls. ``columns`` must not be named like columns of ``left``.
    """
    best = F.min if following else F.max
    by_time = (lambda c: F.col(c).desc_nulls_first()) if following else (lambda c: F.col(c).asc_nulls_first())
    found = F.struct(F.col(right_time).alias("_time"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], *columns)
    matches = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, F.col(right_time).alias("_at"), F.to_date(right_time).alias("_day"), found.alias("_found")
    )
    rows = left.withColumn("_at", F.col(left_time)).withColumn("_day", F.to_date(left_time)).withColumn("_wanted", F.lit(True))

    days = (
        matches.drop("_at")
        .unionByName(rows.select(key, "_day", "_wanted").distinct(), allowMissingColumns=True)
        .where(F.col(key).isNotNull() & F.col("_day").isNotNull())
        .groupBy(key, "_day")
        .agg(best("_found").alias("_found"), F.max("_wanted").alias("_needed"))
    )
    before = Window.partitionBy(key).orderBy(by_time("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_found", best("_found").over(before)).where("_needed and _found is not null").drop("_needed")

    # Carried matches have no time of their own and so come first in their day.
    events = rows.unionByName(matches, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy(by_time("_at"))
    joined = events.withColumn("_found", best("_found").over(so_far)).where("_wanted")
    usable = F.col(key).isNotNull() & F.col("_at").isNotNull()
    return joined.select(*left.columns, *[F.when(usable, F.col("_found")[c]).alias(c) for c in columns])

"""Disruptions of a port: delay notices of one cause close together in time, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A notice this long after the one before still belongs to the same disruption.
QUIET = "interval 168 hours"


def disruptions(notices: DataFrame) -> DataFrame:
    """Runs of notices with one ``port_code`` and ``delay_category``, at most 168 hours apart.

    Returns ``port_code, delay_category, started_at, last_notice_at, notices``.
    Notices of one day always belong together, so each day becomes one row first,
    and a busy port costs no more than its days.
    """
    days = (
        notices.dropna(subset=["port_code", "issued_at", "delay_category"])
        .groupBy("port_code", "delay_category", F.to_date("issued_at").alias("day"))
        .agg(F.min("issued_at").alias("first"), F.max("issued_at").alias("last"), F.count("*").alias("notices"))
    )
    in_order = Window.partitionBy("port_code", "delay_category").orderBy("day")
    apart = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(QUIET), F.lit(True))
    return (
        days.withColumn("apart", apart)
        .withColumn("run", F.count_if("apart").over(in_order))
        .groupBy("port_code", "delay_category", "run")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("last_notice_at"), F.sum("notices").alias("notices"))
        .drop("run")
    )


def port_disruptions(notices: DataFrame, voyages: DataFrame) -> DataFrame:
    """Each disruption with the voyages that arrived from its start to 168 hours after its last notice.

    ``notices`` and ``voyages`` hold one row per notice and voyage. Disruptions are
    matched with arrivals day by day; no two of one port and cause share an arrival.
    """
    found = disruptions(notices).withColumn("ended_at", F.col("last_notice_at") + F.expr(QUIET))
    days = found.select(
        "port_code", "delay_category", "started_at", "ended_at",
        F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("day"),
    )
    late = F.when(F.col("delay_hours") > 0, F.col("delay_hours")).otherwise(F.lit(0))
    arrivals = (
        voyages.dropna(subset=["voyage_id", "destination_port", "actual_arrival"])
        .groupBy(F.col("destination_port").alias("port_code"), F.to_date("actual_arrival").alias("day"), "actual_arrival")
        .agg(F.count("*").alias("arrivals"), F.count_if(F.col("delay_hours") > 0).alias("late_arrivals"), F.sum(late).alias("late_hours"))
    )
    key = ["port_code", "delay_category", "started_at"]
    cost = (
        days.join(arrivals, ["port_code", "day"])
        .where(F.col("actual_arrival").between(F.col("started_at"), F.col("ended_at")))
        .groupBy(*key)
        .agg(*[F.sum(c).alias(c) for c in ("arrivals", "late_arrivals", "late_hours")])
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("arrivals", "late_arrivals", "late_hours")]
    return found.join(cost, key, "left").select(*key, "last_notice_at", "notices", *counts)

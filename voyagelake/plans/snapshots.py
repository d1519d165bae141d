"""Training data for the delay model as it was known at past times.

The features of :func:`voyagelake.plans.gold.delay_features` average over all
that ever landed, the voyage's own delay included. Here each feature of a
snapshot comes only from what had happened before it, and the labels come from
the arrivals that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.functions.scores import days_until, is_delayed, weather_risk


def weekly(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight every seven days from ``first`` to ``last``."""
    weeks = (last - first).days // 7
    return [dt.datetime.combine(first + dt.timedelta(weeks=w), dt.time()) for w in range(weeks + 1)]


def running_totals(rows: DataFrame, keys: list[str], at: str, snapshots: Column, **measures: Column) -> DataFrame:
    """``measures`` per key over the rows dated before each snapshot: one row per key and ``snapshot_at``.

    ``measures`` are sums or maxima. Rows are first combined between two
    snapshots, then added up over them. Null keys and times are left out.
    """
    filled = rows.dropna(subset=[*keys, at]).withColumn("since", F.get(F.filter(snapshots, lambda s: s > F.col(at)), F.lit(0)))
    steps = filled.where(F.col("since").isNotNull()).groupBy(*keys, "since").agg(*[m.alias(n) for n, m in measures.items()])
    in_order = Window.partitionBy(*keys).orderBy("since")
    combine = {n: F.max if n.startswith("max_") else F.sum for n in measures}
    until = F.lead("since").over(in_order)
    totals = steps.select(*keys, "since", until.alias("until"), *[combine[n](n).over(in_order).alias(n) for n in measures])
    holds = F.filter(snapshots, lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    return totals.withColumn("snapshot_at", F.explode(holds)).drop("since", "until")


def training_snapshots(voyages: DataFrame, weather: DataFrame, notices: DataFrame, snapshots: list[dt.datetime]) -> DataFrame:
    """Features and label of every voyage that was still to arrive at each snapshot.

    ``voyages`` holds one row per voyage. A voyage counts at a snapshot if its
    estimated and its actual arrival both lie at or after it. Missing measures
    count as 0.
    """
    times = F.array(*[F.lit(str(s)).cast("timestamp_ntz") for s in sorted(snapshots)])
    voyages = voyages.where(F.col("voyage_id").isNotNull())
    ahead = F.filter(times, lambda s: (s <= F.col("estimated_arrival")) & (s <= F.col("actual_arrival")))
    open_voyages = voyages.dropna(subset=["estimated_arrival", "actual_arrival"]).withColumn("snapshot_at", F.explode(ahead))

    routes = running_totals(
        voyages, ["origin_port", "destination_port"], "actual_arrival", times,
        delays=F.sum("delay_hours"), delayed=F.count("delay_hours"),
    )
    conditions = running_totals(
        weather, ["voyage_id"], "observed_at", times,
        winds=F.sum("wind_speed_knots"), readings=F.count("wind_speed_knots"), max_wave=F.max("wave_height_m"),
    )
    ports = running_totals(
        notices.withColumnRenamed("port_code", "destination_port"), ["destination_port"], "issued_at", times, issued=F.count("*")
    )
    joined = (
        open_voyages.join(routes, ["snapshot_at", "origin_port", "destination_port"], "left")
        .join(conditions, ["snapshot_at", "voyage_id"], "left")
        .join(ports, ["snapshot_at", "destination_port"], "left")
    )
    return joined.select(
        "snapshot_at",
        "voyage_id",
        days_until(F.col("estimated_arrival"), F.col("snapshot_at")).alias("days_to_arrival"),
        F.coalesce(F.try_divide("delays", "delayed"), F.lit(0.0)).alias("route_historical_delay_avg"),
        weather_risk(F.try_divide("winds", "readings"), F.col("max_wave")).alias("weather_risk_score"),
        F.coalesce("issued", F.lit(0)).cast("long").alias("port_congestion_index"),
        is_delayed(F.col("delay_hours")).alias("is_delayed"),
    )

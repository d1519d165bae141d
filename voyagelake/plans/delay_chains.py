"""Runs of late voyages of one vessel, and the delay that each may have passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delay_chains(voyages: DataFrame) -> DataFrame:
    """Each late voyage with its place in its vessel's run of late voyages.

    ``voyages`` holds one row per voyage. A vessel's voyages are ordered by
    arrival, then id. ``inherited_hours`` is the smaller of a voyage's delay and
    that of the late voyage just before it, 0 for the first of a run.

    Voyages are numbered day by day, and the days are then put in line, so that a
    vessel with very many voyages is spread over many tasks.
    """
    known = voyages.dropna(subset=["voyage_id", "vessel_mmsi", "delay_hours"]).select(
        "voyage_id", "vessel_mmsi", "delay_hours", "actual_arrival", F.to_date("actual_arrival").alias("day")
    )
    in_day = Window.partitionBy("vessel_mmsi", "day").orderBy("actual_arrival", "voyage_id")
    on_time = F.when(F.col("delay_hours") <= 0, F.col("place"))
    placed = (
        known.withColumn("place", F.row_number().over(in_day))
        .withColumn("before", F.lag("delay_hours").over(in_day))
        .withColumn("stop", F.max(on_time).over(in_day))
    )
    days = placed.groupBy("vessel_mmsi", "day").agg(
        F.count("*").alias("rows"), F.max("stop").alias("day_stop"), F.max_by("delay_hours", "place").alias("last_delay")
    )
    earlier = Window.partitionBy("vessel_mmsi").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    days = days.withColumn("offset", offset)
    carried = days.select(
        "vessel_mmsi", "day", "offset",
        F.coalesce(F.max(F.col("offset") + F.col("day_stop")).over(earlier), F.lit(0)).alias("last_stop"),
        F.last("last_delay").over(earlier).alias("day_before"),
    )
    # A run is named for the place of the last voyage on time before it.
    late = (
        placed.where("delay_hours > 0")
        .join(carried, ["vessel_mmsi", "day"])
        .withColumn("run", F.coalesce(F.col("offset") + F.col("stop"), F.col("last_stop")))
        .withColumn("chain_position", (F.col("offset") + F.col("place") - F.col("run")).cast("long"))
        .withColumn("before", F.coalesce("before", "day_before"))
    )
    firsts = late.where("chain_position = 1").select("vessel_mmsi", "run", F.col("voyage_id").alias("first_voyage_id"))
    inherited = F.when(F.col("chain_position") > 1, F.least("delay_hours", "before")).otherwise(F.lit(0))
    return late.join(firsts, ["vessel_mmsi", "run"]).select(
        "voyage_id", "vessel_mmsi", "delay_hours", "first_voyage_id", "chain_position", inherited.cast("long").alias("inherited_hours")
    )

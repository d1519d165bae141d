"""What happened on each voyage: why it was late, and how it was sailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.operators.as_of import join_as_of

UNKNOWN_SPEED = 102.3
ARC_MINUTES = 60


def delay_causes(voyages: DataFrame, notices: DataFrame) -> DataFrame:
    """Each late voyage with the last delay notice issued at its destination before it arrived.

    ``voyages`` and ``notices`` hold one row per voyage and notice. ``notices``
    also needs ``landed``, a value that orders notices by landing: of notices
    issued at one time, the greatest ``doc_id`` counts, then the last landed. A
    voyage without such a notice has nulls.
    """
    late = voyages.where("voyage_id is not null and delay_hours > 0").select(
        "voyage_id", "vessel_mmsi", "destination_port", "delay_hours", "actual_arrival"
    )
    causes = notices.where(F.col("delay_category").isNotNull()).withColumnRenamed("port_code", "destination_port")
    found = ["doc_id", "issued_at", "delay_category", "extracted_delay_reason"]
    return join_as_of(
        late, causes, "destination_port", "actual_arrival", "issued_at", ["doc_id", "landed"], found
    ).drop("actual_arrival")


def distance_nm(from_point: Column, to_point: Column) -> Column:
    """Great-circle distance between two ``latitude, longitude`` structs in nautical miles, one per arc minute."""
    lat1, lat2 = F.radians(from_point["latitude"]), F.radians(to_point["latitude"])
    half = lambda field: F.sin(F.radians(to_point[field] - from_point[field]) / 2)
    chord = half("latitude") * half("latitude") + F.cos(lat1) * F.cos(lat2) * half("longitude") * half("longitude")
    # Rounding can take the chord of opposite points just past 1.
    return F.degrees(2 * F.asin(F.when(chord > 1, 1.0).otherwise(F.sqrt(chord)))) * ARC_MINUTES


def known_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are present and on the globe; 91 and 181 stand for unknown ones."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def voyage_tracks(positions: DataFrame, voyages: DataFrame) -> DataFrame:
    """Position reports, reports at anchor, mean speed and distance sailed of every voyage that arrived.

    A report belongs to the next arrival of its vessel; equal reports count once.
    Each voyage is measured day by day and the days are then put together, so
    that a voyage with very many reports is spread over many tasks.
    """
    arrived = voyages.where("voyage_id is not null and actual_arrival is not null").select("voyage_id", "vessel_mmsi", "actual_arrival")
    reports = join_as_of(
        positions.where("vessel_mmsi is not null and position_ts is not null"),
        arrived, "vessel_mmsi", "position_ts", "actual_arrival", ["voyage_id"], ["voyage_id"], following=True,
    ).where("voyage_id is not null")

    # One shuffle serves the removal of equal reports, the order within a day and the day's sums.
    daily = (
        reports.withColumn("day", F.to_date("position_ts"))
        .withColumn("known", known_position())
        .repartition("voyage_id", "day")
        .distinct()
    )
    point = F.struct("position_ts", "latitude", "longitude")
    in_order = Window.partitionBy("voyage_id", "day", "known").orderBy("position_ts", "latitude", "longitude")
    speed = F.when(F.col("speed_knots") != UNKNOWN_SPEED, F.col("speed_knots"))
    days = (
        daily.withColumn("step", F.when(F.col("known"), distance_nm(F.lag(point).over(in_order), point)))
        .groupBy("voyage_id", "day")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.lower(F.trim("nav_status")) == "at anchor").alias("anchored"),
            F.sum(speed).alias("speeds"),
            F.count(speed).alias("speed_reports"),
            F.sum("step").alias("sailed"),
            F.min(F.when(F.col("known"), point)).alias("first"),
            F.max(F.when(F.col("known"), point)).alias("last"),
        )
    )
    earlier = Window.partitionBy("voyage_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    tracks = (
        days.withColumn("overnight", distance_nm(F.last("last", ignorenulls=True).over(earlier), F.col("first")))
        .groupBy("voyage_id")
        .agg(
            F.sum("reports").alias("position_reports"),
            F.sum("anchored").alias("anchored_reports"),
            F.try_divide(F.sum("speeds"), F.sum("speed_reports")).alias("avg_speed_knots"),
            F.sum(F.coalesce("sailed", F.lit(0.0)) + F.coalesce("overnight", F.lit(0.0))).alias("distance_nm"),
        )
    )
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return arrived.join(tracks, "voyage_id", "left").select(
        "voyage_id", "vessel_mmsi", none("position_reports"), none("anchored_reports"), "avg_speed_knots",
        F.coalesce("distance_nm", F.lit(0.0)).alias("distance_nm"),
    )

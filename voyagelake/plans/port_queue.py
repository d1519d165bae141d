"""Port congestion from the vessels that were due but had not arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.functions.scores import MICROS_PER_DAY, MICROS_PER_HOUR, micros_of_day


def queue_history(voyages: DataFrame) -> DataFrame:
    """Waiting voyages, longest queue and hours waited per port and day.

    ``voyages`` holds one row per voyage. A voyage waits from its estimated
    arrival, included, to its actual one, excluded; on time or early, it doesn't
    wait. Each wait is cut at midnight. The longest queue is the greatest running
    sum of starts less ends, so no two waits are ever compared.
    """
    waits = voyages.where(
        "voyage_id is not null and destination_port is not null and actual_arrival > estimated_arrival"
    )
    last_day = F.to_date(F.expr("actual_arrival - interval 1 microsecond"))
    first_day = F.to_date("estimated_arrival")
    days = waits.select(
        "destination_port", "estimated_arrival", "actual_arrival", F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    start = F.when(F.to_date("estimated_arrival") == F.col("day"), micros_of_day(F.col("estimated_arrival"))).otherwise(F.lit(0))
    end = F.when(F.to_date("actual_arrival") == F.col("day"), micros_of_day(F.col("actual_arrival"))).otherwise(F.lit(MICROS_PER_DAY))
    pieces = days.select("destination_port", "day", start.cast("long").alias("start"), end.cast("long").alias("end"))

    # At one moment, a vessel that arrives and one that becomes due cancel out.
    change = lambda at, by, waiting: F.struct(
        F.col(at).alias("at"), F.lit(by).alias("change"), F.lit(waiting).alias("waiting"),
        (F.col("end") - F.col("start") if waiting else F.lit(0)).cast("long").alias("micros"),
    )
    moments = (
        pieces.select("destination_port", "day", F.inline(F.array(change("start", 1, 1), change("end", -1, 0))))
        .groupBy("destination_port", "day", "at")
        .agg(F.sum("change").alias("change"), F.sum("waiting").alias("waiting"), F.sum("micros").alias("micros"))
    )
    so_far = Window.partitionBy("destination_port", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn("queue", F.sum("change").over(so_far))
        .groupBy("destination_port", "day")
        .agg(
            F.sum("waiting").alias("waiting_voyages"),
            F.max("queue").alias("peak_queue"),
            (F.sum("micros") / MICROS_PER_HOUR).alias("waiting_hours"),
        )
    )

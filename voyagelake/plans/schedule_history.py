"""Every version of each voyage's schedule, with the time during which it was the latest known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagelake.schemas import SCHEDULE_COLUMNS


def schedule_history(landed: DataFrame) -> DataFrame:
    """Versions of each voyage, from schedule rows with ``source_file, line_no, landed_at``.

    Of a voyage's rows that landed together only the last counts. A row starts a
    version if it differs from the one before it; a return to earlier values is a
    new version. Rows without a voyage id are left out.
    """
    values = [c for c in SCHEDULE_COLUMNS if c != "voyage_id"]
    landings = (
        landed.where(F.col("voyage_id").isNotNull())
        .groupBy("voyage_id", F.col("landed_at").cast("timestamp_ntz").alias("valid_from"))
        .agg(F.max_by(F.struct(*values), F.struct("source_file", "line_no")).alias("known"))
    )
    in_order = Window.partitionBy("voyage_id").orderBy("valid_from")
    changed = ~F.col("known").eqNullSafe(F.lag("known").over(in_order))
    versions = landings.withColumn("changed", changed).where("changed")
    return versions.select(
        "voyage_id",
        F.row_number().over(in_order).cast("long").alias("version"),
        "known.*",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )

"""Each vessel's latest known position, kept current from the stream of reports.

Every micro-batch is reduced to one report per vessel and merged with the stored
table. The rule that picks a vessel's report doesn't depend on the order in
which reports come, so late, repeated and replayed reports all lead to the same
table. The table grows with the number of vessels, not of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyagelake.plans.voyages import known_position
from voyagelake.schemas import SILVER_AIS
from voyagelake.sources import loads
from voyagelake.sources.lake import Lake
from voyagelake.sources.records import typed_json_columns
from voyagelake.streaming.pipeline import DRAIN, KEPT_VERSIONS, landing_stream

LATEST_POSITIONS = "silver.latest_positions"
LANDING_ORDER = loads.landing_order("ais")


def latest_reports(reports: DataFrame) -> DataFrame:
    """The report of each vessel with the greatest time; of several, the last landed."""
    latest = F.max_by(F.struct(*reports.columns), F.struct("position_ts", *LANDING_ORDER))
    return reports.groupBy(F.col("vessel_mmsi").alias("vessel")).agg(latest.alias("latest")).select("latest.*")


def usable_reports(lines: DataFrame) -> DataFrame:
    """Typed reports of landed lines that name a vessel, a time and a place on the globe."""
    typed = loads.landed(lines, "ais").select(*typed_json_columns(F.col("raw_payload"), loads.AIS_FIELDS), *LANDING_ORDER)
    return typed.where(F.col("vessel_mmsi").isNotNull() & F.col("position_ts").isNotNull() & known_position())


def merge_positions(lake: Lake, lines: DataFrame) -> None:
    """Bring the stored table up to date with landed lines; repeating this changes nothing."""
    reports = latest_reports(usable_reports(lines)).persist()
    try:
        if reports.isEmpty():
            return
        if lake.exists(LATEST_POSITIONS):
            reports = latest_reports(reports.unionByName(lake.spark.read.parquet(lake.current_path(LATEST_POSITIONS))))
        lake.overwrite(reports, LATEST_POSITIONS, keep=KEPT_VERSIONS)
    finally:
        reports.unpersist()


def start_latest_positions(lake: Lake, landing_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of latest positions current from a landing folder of position files."""
    return (
        landing_stream(lake.spark, landing_path)
        .writeStream.foreachBatch(lambda batch, _: merge_positions(lake, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def latest_positions(lake: Lake) -> DataFrame:
    """The stored table, one row per vessel; without rows before the first report."""
    if not lake.exists(LATEST_POSITIONS):
        return lake.spark.createDataFrame([], SILVER_AIS)
    return lake.table(LATEST_POSITIONS).select(*SILVER_AIS.fieldNames())

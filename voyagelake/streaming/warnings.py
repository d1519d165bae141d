"""Voyages under way whose destination issued a delay notice in the week before they are due.

One stream reads schedules and notices together. Each micro-batch is merged into
a table of the last landed version of every voyage and of every notice, and the
warnings are then written anew from these two. None of the three tables depends
on the order in which rows come, so late and repeated batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyagelake.functions.text import classify, extract_reason
from voyagelake.schemas import DELAY_WARNINGS
from voyagelake.sources import loads
from voyagelake.sources.lake import Lake
from voyagelake.streaming.pipeline import DRAIN, KEPT_VERSIONS, landing_stream

WARNINGS = "gold.delay_warnings"
# Source -> the key of its records and the table of their last landed versions.
LATEST = {"schedules": ("voyage_id", "silver.latest_schedules"), "port_notices": ("doc_id", "silver.latest_notices")}
NOTICE_HOURS = 168


def last_landed(rows: DataFrame, source: str) -> DataFrame:
    """The last landed version of each record of ``source``; null ids are left out."""
    key, _ = LATEST[source]
    latest = F.max_by(F.struct(*rows.columns), F.struct(*loads.landing_order(source)))
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(latest.alias("latest")).select("latest.*")


def typed_rows(lines: DataFrame, source: str) -> DataFrame:
    """Accepted records of landed lines; notices with their category and reason instead of their text."""
    rows = loads.landed(lines, source)
    if source == "port_notices":
        text = F.col("doc_text")
        rows = rows.withColumns({"delay_category": classify(text), "extracted_delay_reason": extract_reason(text)}).drop("doc_text")
    return rows


def matching_warnings(voyages: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per voyage under way and delay notice of its destination issued at most a week before it is due.

    Each notice meets the voyages of its port that are due on one of the days it warns for.
    """
    due = F.col("estimated_arrival")
    under_way = voyages.where(F.col("actual_arrival").isNull() & due.isNotNull()).withColumn("day", F.to_date(due))
    until = F.col("issued_at") + F.expr(f"interval {NOTICE_HOURS} hours")
    warned = (
        notices.where(F.col("delay_category").isNotNull() & F.col("issued_at").isNotNull())
        .withColumn("until", until)
        .select(
            "doc_id", F.col("port_code").alias("destination_port"), "issued_at", "until", "delay_category", "extracted_delay_reason",
            F.explode(F.sequence(F.to_date("issued_at"), F.to_date("until"))).alias("day"),
        )
    )
    pairs = under_way.join(warned, ["destination_port", "day"]).where(due.between(F.col("issued_at"), F.col("until")))
    return pairs.select(*DELAY_WARNINGS.fieldNames())


def merge_lines(lake: Lake, lines: DataFrame) -> None:
    """Bring the tables up to date with landed lines, whose ``source`` column names their source."""
    changed = False
    for source, (_, table) in LATEST.items():
        rows = last_landed(typed_rows(lines.where(F.col("source") == source), source), source).persist()
        try:
            if lake.exists(table):
                rows_now = last_landed(rows.unionByName(lake.table(table)), source)
            else:
                rows_now = rows
            if not lake.exists(table) or not rows.isEmpty():
                lake.overwrite(rows_now, table, keep=KEPT_VERSIONS)
                changed = True
        finally:
            rows.unpersist()
    if changed:
        found = matching_warnings(*(lake.table(table) for _, table in LATEST.values()))
        lake.overwrite(found, WARNINGS, keep=KEPT_VERSIONS)


def start_delay_warnings(
    lake: Lake, schedules_path: str, notices_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table of warnings current from the landing folders of schedules and notices."""
    feeds = [
        landing_stream(lake.spark, path).withColumn("source", F.lit(source))
        for path, source in ((schedules_path, "schedules"), (notices_path, "port_notices"))
    ]
    return (
        feeds[0].unionByName(feeds[1])
        .writeStream.foreachBatch(lambda batch, _: merge_lines(lake, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def delay_warnings(lake: Lake) -> DataFrame:
    """The stored warnings; without rows before the first batch."""
    return lake.table(WARNINGS) if lake.exists(WARNINGS) else lake.spark.createDataFrame([], DELAY_WARNINGS)

"""Whole-lake batch runs: Bronze loads, the Silver builds with their row audit, and Gold.

Loads are incremental: a ledger of claimed data files per source (shared with
the streaming load) leaves out files already loaded, so a re-run over the same
landing area loads nothing twice, and a run after a crash first finishes the
load that was cut off. One loader at a time may work on a source. Silver and
Gold are replaced whole. A failing step raises, which stops the later steps;
earlier writes stay in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelake.operators import silver
from voyagelake.plans import enrichment, gold
from voyagelake.sources.lake import Lake
from voyagelake.sources.landing import LandingArea
from voyagelake.streaming import pipeline

SOURCES = ["ais", "weather", "schedules", "port_notices", "media"]

SILVER_AIS = pipeline.SILVER_TABLES["ais"]
SILVER_SCHEDULES = pipeline.SILVER_TABLES["schedules"]
SILVER_NOTICES = pipeline.SILVER_TABLES["port_notices"]
SILVER_WEATHER = "silver.weather"
SILVER_EMBEDDINGS = "silver.doc_embeddings"
GOLD_FEATURES = "gold.delay_features"
TRAINING_VIEW = "gold.delay_training"

# Silver table -> (source, how its rows are made from the source's Bronze rows).
SILVER_BUILDS = {
    SILVER_AIS: ("ais", silver.flatten_ais),
    SILVER_SCHEDULES: ("schedules", silver.with_delay_hours),
    SILVER_WEATHER: ("weather", silver.flatten_weather),
    SILVER_NOTICES: ("port_notices", enrichment.enrich_notices),
    SILVER_EMBEDDINGS: ("port_notices", lambda notices: enrichment.check_vector_width(enrichment.embed_notices(notices))),
}
# The audited steps, in build order.
AUDITED = {"AIS flatten": SILVER_AIS, "Schedules": SILVER_SCHEDULES, "Weather flatten": SILVER_WEATHER}
BATCH_LOAD = "run-"


def load_new_files(lake: Lake, landing: LandingArea, sources: list[str] = SOURCES) -> None:
    """Load landed files that no earlier load has claimed into Bronze."""
    for source in sources:
        lines = landing.lines(source)
        bronze = pipeline.BRONZE_TABLES[source]
        cut_off = lake.batches(pipeline.files_table(source)) - lake.batches(bronze)
        for batch_id in sorted(b for b in cut_off if b.startswith(BATCH_LOAD)):
            pipeline.load_lines(lake, lines, source, batch_id)
        # The first load also writes a table without rows.
        if not lake.exists(bronze) or not pipeline.new_files(lake, lines, source).isEmpty():
            pipeline.load_lines(lake, lines, source, BATCH_LOAD + uuid.uuid4().hex)
        lake.publish(bronze)


def replace(lake: Lake, df: DataFrame, table: str, built_from: str = "") -> int:
    """Replace a table whole and publish it; the number of rows written."""
    rows = lake.overwrite(df, table, built_from)
    lake.publish(table)
    return rows


def build(lake: Lake, table: str) -> int:
    """Replace one Silver table with the typed rows of its Bronze table; the number of rows written."""
    source, typed = SILVER_BUILDS[table]
    bronze = pipeline.BRONZE_TABLES[source]
    # Taken before the rows are read, so that a load appearing meanwhile leads to another build.
    loads = lake.loads_digest(bronze)
    return replace(lake, typed(lake.table(bronze)), table, loads)


def current(lake: Lake, landing: LandingArea, *tables: str) -> list[DataFrame]:
    """Silver tables with all that has landed; only those that miss a load are built again."""
    load_new_files(lake, landing, sorted({SILVER_BUILDS[t][0] for t in tables}))
    for table in tables:
        if lake.built_from(table) != lake.loads_digest(pipeline.BRONZE_TABLES[SILVER_BUILDS[table][0]]):
            build(lake, table)
    return [lake.table(t) for t in tables]


def build_silver(lake: Lake) -> DataFrame:
    """Positions, schedules, then weather: count each source, replace its target, count it.

    Returns ``step, source_rows, target_rows`` in step order.
    """
    rows = []
    for step, target in AUDITED.items():
        source_rows = lake.count(pipeline.BRONZE_TABLES[SILVER_BUILDS[target][0]])
        build(lake, target)
        rows.append((step, source_rows, lake.count(target)))
    return lake.spark.createDataFrame(rows, "step string, source_rows bigint, target_rows bigint")


def build_analysis(lake: Lake, landing: LandingArea) -> DataFrame:
    """Replace the Gold delay analysis from current Silver tables; its stored rows."""
    schedules, ais, weather, notices = current(lake, landing, SILVER_SCHEDULES, SILVER_AIS, SILVER_WEATHER, SILVER_NOTICES)
    replace(lake, gold.delay_analysis(schedules, ais, weather, notices), pipeline.GOLD_ANALYSIS)
    return lake.table(pipeline.GOLD_ANALYSIS)


def build_features(lake: Lake, landing: LandingArea, as_of: dt.datetime | str | None) -> DataFrame:
    """Replace the Gold feature table and its training view; the stored features."""
    schedules, weather, notices = current(lake, landing, SILVER_SCHEDULES, SILVER_WEATHER, SILVER_NOTICES)
    replace(lake, gold.delay_features(schedules, weather, notices, as_of), GOLD_FEATURES)
    columns = ", ".join(gold.training_data(lake.table(GOLD_FEATURES)).columns)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.published(TRAINING_VIEW)} AS SELECT {columns} FROM {lake.published(GOLD_FEATURES)}"
    )
    return lake.table(GOLD_FEATURES)


def refresh(lake: Lake, landing: LandingArea, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Run the lake from landed files to Gold; return each written table's row count."""
    load_new_files(lake, landing)
    for table in SILVER_BUILDS:
        build(lake, table)
    build_analysis(lake, landing)
    build_features(lake, landing, as_of)
    tables = [*[pipeline.BRONZE_TABLES[s] for s in SOURCES], *SILVER_BUILDS, pipeline.GOLD_ANALYSIS, GOLD_FEATURES]
    counts = [(t, lake.count(t)) for t in tables]
    return lake.spark.createDataFrame(counts, "table_name string, row_count bigint").withColumn(
        "row_count", F.col("row_count").cast("long")
    )

"""Incremental lake refresh with Structured Streaming.

Flow, each step its own streaming query with its own checkpoint:

1. **Landing -> Bronze** (:func:`start_landing_load`): a file stream over a
   landing folder of line files. Each micro-batch first claims its new
   data-file paths in a ledger, then parses their lines once into the source's
   quarantine and Bronze table. Each write is one named load that happens
   once, so a micro-batch that is repeated after a crash finishes what is
   missing. A path that lands again is not loaded again. The lines of one file
   must therefore become visible together.
2. **Change feeds** (:func:`change_feed`): a file stream over an append-only
   Bronze table delivers each appended row once.
3. **Silver streams** (:func:`start_silver_stream`): a change feed typed with
   the batch operator and appended by the exactly-once Parquet file sink.
   Positions, schedules and enriched notices run independently.
4. **Gold refresh** (:func:`start_gold_refresh`): the Silver change feeds (and
   new Bronze weather) are unioned; any micro-batch with new rows recomputes
   the delay analysis from all Silver rows and replaces the Gold table, which
   is idempotent under replay. A trigger without new rows runs nothing.

Triggers are ``{"availableNow": True}`` (drain and stop) or
``{"processingTime": "5 minutes"}`` (keep running; idle ticks do no work).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyagelake.operators import silver
from voyagelake.plans import enrichment, gold
from voyagelake.schemas import LINE_SCHEMA
from voyagelake.sources import loads
from voyagelake.sources.lake import Lake
from voyagelake.sources.landing import NO_AGE_LIMIT, data_files_only

BRONZE_TABLES = {
    "ais": "bronze.ais_positions",
    "weather": "bronze.weather",
    "schedules": "bronze.vessel_schedules",
    "port_notices": "bronze.port_notices",
    "media": "bronze.media_files",
}

SILVER_TABLES = {
    "ais": "silver.ais_positions",
    "schedules": "silver.vessel_schedules",
    "port_notices": "silver.port_notices_enriched",
}
# The streams keep tables of their own: a batch build replaces its tables
# whole, which would break the log of a stream that appends to them.
STREAMED_TABLES = {source: f"{table}_streamed" for source, table in SILVER_TABLES.items()}

GOLD_ANALYSIS = "gold.voyage_delay_analysis"
# Versions that a stream leaves of a table it replaces, for readers that still use one.
KEPT_VERSIONS = 3
EVERY_FIVE_MINUTES = {"processingTime": "5 minutes"}
DRAIN = {"availableNow": True}


def rejects_table(source: str) -> str:
    return f"bronze.rejects_{source}"


def files_table(source: str) -> str:
    return f"bronze.loaded_files_{source}"


def load_lines(lake: Lake, lines: DataFrame, source: str, batch_id: str) -> None:
    """Load the new files among landed lines of ``source`` into Bronze and quarantine, once per ``batch_id``.

    The candidates are parsed once and kept for both writes.
    """
    ledger = files_table(source)
    lake.append_batch(new_files(lake, lines, source), ledger, batch_id)
    claimed = lake.spark.read.parquet(lake.batch_path(ledger, batch_id))
    candidates = loads.candidates(lines.join(claimed, "source_file", "left_semi"), source).persist()
    try:
        lake.append_batch(loads.rejected(candidates, source), rejects_table(source), batch_id)
        lake.append_batch(loads.accepted(candidates, source), BRONZE_TABLES[source], batch_id)
    finally:
        candidates.unpersist()


def new_files(lake: Lake, lines: DataFrame, source: str) -> DataFrame:
    """The data files among landed lines that no load has claimed yet."""
    files = data_files_only(lines, source).select("source_file").distinct()
    ledger = files_table(source)
    return files.join(lake.table(ledger), "source_file", "left_anti") if lake.exists(ledger) else files


def landing_stream(spark: SparkSession, path: str) -> DataFrame:
    """A streaming line table over a landing folder of line files (Parquet)."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", NO_AGE_LIMIT).parquet(path)


def start_landing_load(
    spark: SparkSession,
    landing_path: str,
    source: str,
    lake: Lake,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream newly landed files of ``source`` into Bronze (see module docs)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id keeps its batches apart from those of other loads into the same lake.
        stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        load_lines(lake, batch, source, f"{stream}-{batch_id}")

    return (
        landing_stream(spark, landing_path)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def change_feed(lake: Lake, table: str) -> DataFrame:
    """Newly appended rows of a Bronze or Silver table, each delivered once."""
    spark = lake.spark
    schema = spark.read.parquet(lake.path(table)).schema
    feed = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT).parquet(lake.path(table))
    return feed.drop("load_batch") if "load_batch" in schema.fieldNames() else feed


# Silver typing of each change feed, the same operators as the batch build.
SILVER_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "ais": silver.flatten_ais,
    "schedules": silver.with_delay_hours,
    "port_notices": enrichment.enrich_notices,
}


def start_silver_stream(
    lake: Lake,
    source: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the typed form of new Bronze rows of ``source`` to its streamed Silver table."""
    typed = SILVER_STEPS[source](change_feed(lake, BRONZE_TABLES[source]))
    return (
        typed.writeStream.format("parquet")
        .option("path", lake.path(STREAMED_TABLES[source]))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def start_feed_copy(lake: Lake, table: str, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver a table's change feed to a Parquet folder (exactly-once file sink)."""
    return (
        change_feed(lake, table).writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def rebuild_gold(lake: Lake) -> int:
    """Recompute the delay analysis from all Silver rows and replace the Gold table."""
    weather = silver.flatten_weather(lake.table(BRONZE_TABLES["weather"]))
    analysis = gold.delay_analysis(
        lake.table(STREAMED_TABLES["schedules"]),
        lake.table(STREAMED_TABLES["ais"]),
        weather,
        lake.table(STREAMED_TABLES["port_notices"]),
    )
    return lake.overwrite(analysis, GOLD_ANALYSIS, keep=KEPT_VERSIONS)


def start_gold_refresh(lake: Lake, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Recompute Gold whenever positions, schedules, notices or weather gained rows.

    Use ``{"processingTime": "15 minutes"}`` or shorter to stay within the
    15-minute freshness target.
    """
    feeds = [change_feed(lake, t).select(F.lit(1).alias("changed")) for t in STREAMED_TABLES.values()]
    feeds.append(change_feed(lake, BRONZE_TABLES["weather"]).select(F.lit(1).alias("changed")))
    changes = feeds[0]
    for f in feeds[1:]:
        changes = changes.unionByName(f)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            rebuild_gold(lake)

    return (
        changes.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for drain-and-stop queries to finish; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def refresh_once(
    spark: SparkSession,
    landing_paths: dict[str, str],
    lake: Lake,
    checkpoints: str,
) -> None:
    """Drain every stream once, in dependency order: loads, Silver, then Gold."""
    lake.create_layers()
    drain([
        start_landing_load(spark, path, source, lake, f"{checkpoints}/load_{source}", DRAIN)
        for source, path in landing_paths.items()
    ])
    present = [s for s in SILVER_STEPS if lake.exists(BRONZE_TABLES[s])]
    drain([start_silver_stream(lake, s, f"{checkpoints}/silver_{s}", DRAIN) for s in present])
    if all(lake.exists(STREAMED_TABLES[s]) for s in SILVER_STEPS) and lake.exists(BRONZE_TABLES["weather"]):
        drain([start_gold_refresh(lake, f"{checkpoints}/gold", DRAIN)])


def load_counts(lake: Lake, sources: list[str]) -> DataFrame:
    """Per source: data files loaded, records loaded and records refused."""
    spark = lake.spark
    rows = []
    for s in sources:
        files = lake.table(files_table(s)).select("source_file").distinct().count() if lake.exists(files_table(s)) else 0
        rows.append((s, files, lake.count(BRONZE_TABLES[s]), lake.count(rejects_table(s))))
    return spark.createDataFrame(
        rows, "source string, files_loaded bigint, records_loaded bigint, records_rejected bigint"
    )

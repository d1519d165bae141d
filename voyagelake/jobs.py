"""Named batch jobs over a landing area.

Every job takes a ``SparkSession`` and the landing area's root path (the
folder holding the ``*_lines.parquet`` tables) and returns a DataFrame. The
loads, the Silver jobs, the delay analysis and the features write their table
in the landing area's lake and return its stored rows, which stay readable when
the table is written again. Lakes and models are kept under the session's
checkpoint folder (see :mod:`voyagelake.session`).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.functions.text import classify, extract_reason, summarize
from voyagelake.functions.embedding import embed
from voyagelake.operators import joins, rollups, search, silver
from voyagelake.functions.vectors import probability_of
from voyagelake.plans import delay_chains as chains
from voyagelake.plans import disruptions, enrichment, gold, medallion, model, port_queue, snapshots, voyages
from voyagelake.plans import schedule_history as history
from voyagelake.schemas import SCHEDULE_COLUMNS
from voyagelake.session import folder_exists, tune, workspace
from voyagelake.sources import loads
from voyagelake.sources.lake import Lake
from voyagelake.sources.landing import LandingArea
from voyagelake.streaming import pipeline

ALL_SOURCES = ["ais", "weather", "schedules", "port_notices", "media"]


def _landing(spark: SparkSession, root: str) -> LandingArea:
    tune(spark)
    return LandingArea(spark, root)


def lake_for(spark: SparkSession, root: str) -> Lake:
    """The lake built from one landing area, kept under the checkpoint folder."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return Lake(spark, workspace(spark, f"lakes/{digest}"), digest)


def _loaded(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Load new files of one source into its Bronze table and quarantine; all rows of the table."""
    lake = lake_for(spark, root)
    medallion.load_new_files(lake, _landing(spark, root), [source])
    return lake.table(pipeline.BRONZE_TABLES[source])


def _rebuilt(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Replace one Silver table from all that has landed; its stored rows."""
    lake = lake_for(spark, root)
    medallion.load_new_files(lake, _landing(spark, root), [medallion.SILVER_BUILDS[table][0]])
    medallion.build(lake, table)
    return lake.table(table)


# ---------------------------------------------------------------- Bronze loads

def load_ais_json(spark: SparkSession, root: str) -> DataFrame:
    """Accepted AIS records: ``source_file, line_no, element_no, raw_payload``."""
    return _loaded(spark, root, "ais")


def load_weather_json(spark: SparkSession, root: str) -> DataFrame:
    """Accepted weather records: ``source_file, line_no, element_no, raw_payload``."""
    return _loaded(spark, root, "weather")


def load_schedules_csv(spark: SparkSession, root: str) -> DataFrame:
    """Accepted schedule lines with six typed columns."""
    return _loaded(spark, root, "schedules")


def load_port_notices(spark: SparkSession, root: str) -> DataFrame:
    """Accepted notice records with four typed fields."""
    return _loaded(spark, root, "port_notices")


def load_media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Accepted media catalog records with four typed fields."""
    return _loaded(spark, root, "media")


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every line or array element the five loads refuse, with the reason."""
    landing = _landing(spark, root)
    return loads.rejects({s: landing.lines(s) for s in ALL_SOURCES})


# ---------------------------------------------------------------- Silver

def silver_ais(landing: LandingArea) -> DataFrame:
    return silver.flatten_ais(loads.load_ais(landing.lines("ais")))


def silver_weather(landing: LandingArea) -> DataFrame:
    return silver.flatten_weather(loads.load_weather(landing.lines("weather")))


def silver_schedules(landing: LandingArea) -> DataFrame:
    return silver.with_delay_hours(loads.load_schedules(landing.lines("schedules")))


def bronze_notices(landing: LandingArea) -> DataFrame:
    return loads.load_notices(landing.lines("port_notices"))


def silver_notices_enriched(landing: LandingArea) -> DataFrame:
    return enrichment.enrich_notices(bronze_notices(landing))


def flatten_ais(spark: SparkSession, root: str) -> DataFrame:
    """Typed positions: seven columns, every accepted record."""
    return _rebuilt(spark, root, medallion.SILVER_AIS)


def flatten_weather(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather observations: five columns, every accepted record."""
    return _rebuilt(spark, root, medallion.SILVER_WEATHER)


def schedule_delay_hours(spark: SparkSession, root: str) -> DataFrame:
    """Schedules with the signed delay in whole hours."""
    return _rebuilt(spark, root, medallion.SILVER_SCHEDULES)


def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null identifying keys per Silver table."""
    landing = _landing(spark, root)
    parts = [
        silver.null_counts(silver_ais(landing), "ais_positions", ["vessel_mmsi"]),
        silver.null_counts(silver_schedules(landing), "vessel_schedules", ["voyage_id"]),
        silver.null_counts(silver_weather(landing), "weather", ["voyage_id"]),
        silver.null_counts(bronze_notices(landing), "port_notices", ["doc_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def voyage_lookup(spark: SparkSession, root: str, voyage_id: str) -> DataFrame:
    """Every typed weather observation of one voyage."""
    return silver.for_voyage(silver_weather(_landing(spark, root)), voyage_id)


def filter_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Schedules that arrived late (positive delay)."""
    return gold.delayed(silver_schedules(_landing(spark, root)))


# ---------------------------------------------------------------- rollups and joins

def ais_by_vessel(spark: SparkSession, root: str) -> DataFrame:
    return rollups.ais_by_vessel(silver_ais(_landing(spark, root)))


def vessel_position_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each vessel's longest silence between position reports."""
    return rollups.position_gaps(silver_ais(_landing(spark, root)))


def weather_by_voyage(spark: SparkSession, root: str) -> DataFrame:
    return rollups.weather_by_voyage(silver_weather(_landing(spark, root)))


def notices_by_port(spark: SparkSession, root: str) -> DataFrame:
    return rollups.notices_by_port(bronze_notices(_landing(spark, root)).select("port_code"))


def delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    return rollups.delay_by_route(silver_schedules(_landing(spark, root)))


def join_vessel(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    schedules = silver_schedules(landing).select("voyage_id", "vessel_mmsi")
    return joins.join_vessel(schedules, rollups.ais_by_vessel(silver_ais(landing))).select(
        "voyage_id", "vessel_mmsi", "vessel_name", "position_reports", "avg_speed_knots"
    )


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    schedules = silver_schedules(landing).select("voyage_id")
    return joins.join_weather(schedules, rollups.weather_by_voyage(silver_weather(landing)))


def join_port_queue(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    schedules = silver_schedules(landing).select("voyage_id", "destination_port")
    ports = rollups.notices_by_port(bronze_notices(landing).select("port_code"))
    return joins.join_port_queue(schedules, ports)


def join_route_history(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    schedules = silver_schedules(landing)
    routes = rollups.delay_by_route(schedules)
    return joins.join_route_history(
        schedules.select("voyage_id", "origin_port", "destination_port"), routes
    ).select("voyage_id", "origin_port", "destination_port", "route_historical_delay_avg")


def join_notices(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    schedules = silver_schedules(landing).select("voyage_id", "destination_port")
    notices = silver_notices_enriched(landing).select(
        "port_code", "doc_id", "delay_category", "extracted_delay_reason"
    )
    return joins.join_notices(
        schedules, notices, ["doc_id", "delay_category", "extracted_delay_reason"]
    ).select("voyage_id", "destination_port", "doc_id", "delay_category", "extracted_delay_reason")


# ---------------------------------------------------------------- enrichment

def classify_notices(spark: SparkSession, root: str) -> DataFrame:
    n = bronze_notices(_landing(spark, root))
    return n.select("source_file", "line_no", "element_no", "doc_id", classify(F.col("doc_text")).alias("delay_category"))


def summarize_notices(spark: SparkSession, root: str) -> DataFrame:
    n = bronze_notices(_landing(spark, root))
    return n.select("source_file", "line_no", "element_no", "doc_id", summarize(F.col("doc_text")).alias("notice_summary"))


def extract_delay_reason(spark: SparkSession, root: str) -> DataFrame:
    n = bronze_notices(_landing(spark, root))
    return n.select(
        "source_file", "line_no", "element_no", "doc_id",
        extract_reason(F.col("doc_text")).alias("extracted_delay_reason"),
    )


def notices_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, medallion.SILVER_NOTICES)


def doc_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, medallion.SILVER_EMBEDDINGS)


def join_embeddings_notices(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    vectors = enrichment.embed_notices(bronze_notices(landing)).drop("embedding_vector")
    enriched = silver_notices_enriched(landing)
    return joins.join_embeddings_notices(vectors, enriched)


# ---------------------------------------------------------------- Gold

def voyage_delay_analysis(spark: SparkSession, root: str) -> DataFrame:
    return medallion.build_analysis(lake_for(spark, root), _landing(spark, root))


def delayed_voyages_by_risk(spark: SparkSession, root: str) -> DataFrame:
    return gold.delayed_by_risk(voyage_delay_analysis(spark, root))


def delay_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return gold.category_breakdown(
        *medallion.current(
            lake_for(spark, root), _landing(spark, root),
            medallion.SILVER_SCHEDULES, medallion.SILVER_WEATHER, medallion.SILVER_NOTICES,
        )
    )


def delay_risk_score(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    return gold.risk_scores(
        silver_schedules(landing), silver_weather(landing), bronze_notices(landing)
    )


def weather_risk_score(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    return gold.weather_risk_scores(silver_schedules(landing), silver_weather(landing))


def delay_features(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return medallion.build_features(lake_for(spark, root), _landing(spark, root), as_of)


def filter_upcoming(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return gold.upcoming(delay_features(spark, root, as_of))


def training_view(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return gold.training_data(delay_features(spark, root, as_of))


# ---------------------------------------------------------------- voyages and ports over time

def latest_schedules(landing: LandingArea) -> DataFrame:
    """The last landed row of every voyage, with its delay."""
    landed = loads.landed(landing.lines("schedules"), "schedules")
    latest = rollups.latest_by_key(landed, "voyage_id", loads.landing_order("schedules"), SCHEDULE_COLUMNS)
    return silver.with_delay_hours(latest)


def latest_notices(landing: LandingArea) -> DataFrame:
    """The last landed version of every notice, classified; ``landed`` orders them by landing.

    Notices without an id can't be told apart as versions and all stay.
    """
    order = loads.landing_order("port_notices")
    columns = ["doc_id", "port_code", "issued_at", "doc_text", "landed"]
    landed = loads.landed(landing.lines("port_notices"), "port_notices").withColumn("landed", F.struct(*order))
    latest = rollups.latest_by_key(landed, "doc_id", order, columns).select(columns)
    latest = latest.unionByName(landed.where(F.col("doc_id").isNull()).select(columns))
    return latest.select(
        "doc_id", "port_code", "issued_at", "landed",
        classify(F.col("doc_text")).alias("delay_category"),
        extract_reason(F.col("doc_text")).alias("extracted_delay_reason"),
    )


def voyage_delay_cause(spark: SparkSession, root: str) -> DataFrame:
    """Why each late voyage was late: the last delay notice at its destination before it arrived."""
    landing = _landing(spark, root)
    return voyages.delay_causes(latest_schedules(landing), latest_notices(landing))


def voyage_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Reports, reports at anchor, mean speed and distance sailed of every voyage that arrived."""
    landing = _landing(spark, root)
    positions, = medallion.current(lake_for(spark, root), landing, medallion.SILVER_AIS)
    return voyages.voyage_tracks(positions, latest_schedules(landing))


def port_queue_history(spark: SparkSession, root: str) -> DataFrame:
    """Port congestion per port and day, from the vessels that were due but had not arrived."""
    return port_queue.queue_history(latest_schedules(_landing(spark, root)))


def delay_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each late voyage's place in its vessel's run of late voyages, and the delay it may have inherited."""
    return chains.delay_chains(latest_schedules(_landing(spark, root)))


def port_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """The disruptions of each port by cause, with the voyages that arrived meanwhile."""
    landing = _landing(spark, root)
    return disruptions.port_disruptions(latest_notices(landing).where(F.col("doc_id").isNotNull()), latest_schedules(landing))


SCHEDULE_HISTORY = "silver.schedule_history"


def schedule_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each voyage's schedule, stored with the time during which it was the latest known."""
    lake = lake_for(spark, root)
    landed = loads.landed(_landing(spark, root).lines("schedules"), "schedules")
    medallion.replace(lake, history.schedule_history(landed), SCHEDULE_HISTORY)
    return lake.table(SCHEDULE_HISTORY)


SNAPSHOT_WEEKS = (dt.date(2026, 2, 2), dt.date(2026, 5, 25))


def delay_training_snapshots(
    spark: SparkSession, root: str, first: dt.date = SNAPSHOT_WEEKS[0], last: dt.date = SNAPSHOT_WEEKS[1]
) -> DataFrame:
    """Delay features as known each week from ``first`` to ``last``, with the label that followed."""
    landing = _landing(spark, root)
    weeks = snapshots.weekly(first, last)
    return snapshots.training_snapshots(latest_schedules(landing), silver_weather(landing), bronze_notices(landing), weeks)


# ---------------------------------------------------------------- search

SEARCH_K = 10


def top_k_similar(spark: SparkSession, root: str, vec_id: int = 0, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` stored vectors of the shared embeddings table closest to one of them."""
    vectors = _landing(spark, root).table("embeddings").select("vec_id", "embedding")
    query = search.vector_of(vectors, "vec_id", vec_id, "embedding")
    return search.top_k_similar(vectors, query, k)


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Each search request's text embedded like the notices."""
    requests = _landing(spark, root).search_requests().select("request_id", "query_text")
    return embed(requests, "query_text", "query_embedding").select("request_id", "query_embedding")


def query_vector(spark: SparkSession, text: str | None) -> list[float] | None:
    """The embedding of one bound query string (a one-row job)."""
    one = spark.createDataFrame([(text,)], "query_text string")
    row = embed(one, "query_text", "v").select("v").collect()[0][0]
    return None if row is None else [float(x) for x in row]


def semantic_search(spark: SparkSession, root: str, query_text: str, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` enriched notices most similar to ``query_text``."""
    vectors, enriched = medallion.current(
        lake_for(spark, root), _landing(spark, root), medallion.SILVER_EMBEDDINGS, medallion.SILVER_NOTICES
    )
    # Scored before the join, so that no vector travels to its notice.
    scored = search.with_similarity(vectors, "embedding_vector", query_vector(spark, query_text))
    return search.top_k(joins.join_embeddings_notices(scored, enriched), "similarity", "doc_id", k).select(
        "doc_id", "port_code", "issued_at", "notice_summary", "delay_category", "similarity"
    )


def search_requests_batch(spark: SparkSession, root: str, k: int = SEARCH_K) -> DataFrame:
    """The top ``k`` notices for every stored search request."""
    docs, = medallion.current(lake_for(spark, root), _landing(spark, root), medallion.SILVER_EMBEDDINGS)
    return search.search_many(embed_text(spark, root), docs, k)


def semantic_search_approx(spark: SparkSession, root: str, k: int = SEARCH_K) -> DataFrame:
    """The top ``k`` notices for every stored search request, comparing only groups of notices that can hold one."""
    docs, = medallion.current(lake_for(spark, root), _landing(spark, root), medallion.SILVER_EMBEDDINGS)
    return search.search_many_indexed(embed_text(spark, root), docs, k)


# ---------------------------------------------------------------- delay model

MODEL_NAME = "delay_model"


def model_path(spark: SparkSession, root: str, as_of: dt.datetime | str | None) -> str:
    """Where the model of one landing area and date is kept."""
    name = hashlib.sha256(f"{root.rstrip('/')}|{as_of}".encode()).hexdigest()[:16]
    return workspace(spark, f"models/{MODEL_NAME}-{name}")


def train_delay_model(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Fit the delay classifier, store it under its name and report the rows used."""
    result = model.train(training_view(spark, root, as_of))
    model.save(result.model, model_path(spark, root, as_of))
    return spark.createDataFrame(
        [(result.training_rows, result.delayed_rows)], "training_rows bigint, delayed_rows bigint"
    )


def stored_model(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None):
    """The stored delay model, trained first when none is stored yet."""
    path = model_path(spark, root, as_of)
    if not folder_exists(spark, path):
        train_delay_model(spark, root, as_of)
    return model.load(path)


def predict_delay(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Predicted class and class probabilities for every voyage's features."""
    scored = model.predict(stored_model(spark, root, as_of), delay_features(spark, root, as_of))
    return scored.select("voyage_id", "predicted_is_delayed", "probability")


def upcoming_by_probability(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Voyages still to arrive, most likely delay first."""
    scored = model.predict(stored_model(spark, root, as_of), filter_upcoming(spark, root, as_of))
    return scored.select(
        "voyage_id",
        "predicted_is_delayed",
        probability_of(F.col("probability"), "1").alias("delay_probability"),
    ).orderBy(F.col("delay_probability").desc_nulls_last())


def evaluate_delay_model(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Held-out AUC of the classifier, with route averages from training voyages only."""
    landing = _landing(spark, root)
    schedules = silver_schedules(landing).withColumn("_held_out", model.holdout_flag())
    train_routes = rollups.delay_by_route(schedules.where(~F.col("_held_out")))
    features = gold.delay_features(
        schedules, silver_weather(landing), bronze_notices(landing), as_of, routes=train_routes
    ).withColumn("_held_out", model.holdout_flag())
    features = features.persist()
    try:
        fitted = model.train(features.where(~F.col("_held_out"))).model
        test = features.where(F.col("_held_out"))
        test_rows = test.count()
        value = model.auc(model.predict(fitted, test))
    finally:
        features.unpersist()
    return spark.createDataFrame([(test_rows, value)], "test_rows bigint, auc double")


# ---------------------------------------------------------------- whole-lake runs

def silver_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load new landed files, rebuild Silver in order and report row counts per step."""
    landing, lake = _landing(spark, root), lake_for(spark, root)
    medallion.load_new_files(lake, landing, ["ais", "schedules", "weather"])
    return medallion.build_silver(lake)


def medallion_refresh(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Run the whole lake from landed files to Gold; row count of every written table."""
    return medallion.refresh(lake_for(spark, root), _landing(spark, root), as_of)


# ---------------------------------------------------------------- catalog reports

def media_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes of inspection media per file type."""
    return rollups.media_by_type(loads.load_media(_landing(spark, root).lines("media")))


def latest_notice_revision(spark: SparkSession, root: str) -> DataFrame:
    """The last landed version of every notice id, with how many versions landed."""
    lines = _landing(spark, root).lines("port_notices")
    cands = loads.candidates(lines, "port_notices").where(F.col("reason").isNull())
    return rollups.latest_by_key(
        cands,
        "doc_id",
        ["landed_at", "source_file", "line_no", "element_no"],
        ["doc_id", "port_code", "issued_at", "doc_text", "landed_at"],
    )

"""The delay analysis, its reports and the features on a small worked case."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voyagelake.operators.joins import join_notices
from voyagelake.plans import enrichment, gold

TS = dt.datetime


@pytest.fixture(scope="module")
def silver_tables(spark):
    schedules = spark.createDataFrame(
        [
            ("K10", "700000021", "QZLAR", "QZTIM", TS(2026, 3, 3, 20), TS(2026, 3, 4, 4), 8),
            ("K11", "700000022", "QZBEC", "QZDUN", TS(2026, 3, 5, 5), TS(2026, 3, 5, 5), 0),
            ("K12", "700000023", "QZLAR", "QZFOR", TS(2026, 3, 9, 10), TS(2026, 3, 10, 10), 24),
        ],
        "voyage_id string, vessel_mmsi string, origin_port string, destination_port string, "
        "estimated_arrival timestamp_ntz, actual_arrival timestamp_ntz, delay_hours bigint",
    )
    ais = spark.createDataFrame(
        [
            ("700000021", "GREY HERON", 9.5),
            ("700000021", "grey heron", 7.5),
            ("700000022", "TIN WHISTLE", 3.0),
            ("700000023", "LOW TIDE", 11.0),
        ],
        "vessel_mmsi string, vessel_name string, speed_knots double",
    )
    weather = spark.createDataFrame(
        [("K10", 20.0, 3.0), ("K11", 10.0, 1.0), ("K12", 30.0, 4.0), ("K99", 2.0, 8.0)],
        "voyage_id string, wind_speed_knots double, wave_height_m double",
    )
    notices = spark.createDataFrame(
        [
            ("N1", "QZTIM", TS(2026, 1, 1), "Arrivals are delayed due to berth congestion."),
            ("N2", "QZTIM", TS(2026, 1, 2), "Cargo is held because of a customs hold."),
            ("N3", "QZFOR", TS(2026, 1, 3), "The channel is closed due to severe weather."),
        ],
        "doc_id string, port_code string, issued_at timestamp_ntz, doc_text string",
    )
    return schedules, ais, weather, enrichment.enrich_notices(notices)


def test_delay_analysis(spark, silver_tables):
    schedules, ais, weather, enriched = silver_tables
    rows = gold.delay_analysis(schedules, ais, weather, enriched).collect()
    by_voyage = {}
    for r in rows:
        by_voyage.setdefault(r.voyage_id, []).append(r)
    assert {k: len(v) for k, v in by_voyage.items()} == {"K10": 2, "K11": 1, "K12": 1}
    v1 = by_voyage["K10"]
    assert {r.delay_category for r in v1} == {"congestion", "customs"}
    assert {r.extracted_delay_reason for r in v1} == {"berth congestion", "a customs hold"}
    assert all(r.vessel_name == "grey heron" for r in v1)
    assert v1[0].port_queue_depth == 2 and v1[0].predicted_risk_score == pytest.approx(8 / 96 + 0.09 + 0.02)
    v2 = by_voyage["K11"][0]
    assert v2.port_queue_depth is None and v2.delay_category is None
    assert v2.predicted_risk_score == pytest.approx(0.03)
    v3 = by_voyage["K12"][0]
    assert v3.port_queue_depth == 1 and v3.predicted_risk_score == pytest.approx(0.38)
    assert v3.delay_category == "weather" and v3.extracted_delay_reason == "severe weather"


def test_flagship_order(spark, silver_tables):
    analysis = gold.delay_analysis(*silver_tables)
    got = [r.voyage_id for r in gold.delayed_by_risk(analysis).collect()]
    assert got == ["K12", "K10", "K10"]


def test_breakdown_equals_grouped_analysis(spark, silver_tables):
    schedules, ais, weather, enriched = silver_tables
    # Odd rows: repeated voyages and notices, late voyages without a port or to a port without notices.
    odd = schedules.where("voyage_id = 'K12'")
    schedules = schedules.union(schedules).union(odd.withColumn("destination_port", F.lit(None).cast("string")))
    schedules = schedules.union(odd.withColumn("destination_port", F.lit("QZNIL")).withColumn("voyage_id", F.lit(None).cast("string")))
    enriched = enriched.union(enriched.limit(2))
    late = gold.delayed(gold.delay_analysis(schedules, ais, weather, enriched))
    expected = late.groupBy("delay_category").agg(F.count("*"), F.countDistinct("voyage_id"), F.avg("predicted_risk_score"))
    got = {r[0]: tuple(r[1:]) for r in gold.category_breakdown(schedules, weather, enriched).collect()}
    assert got == {r[0]: (r[1], r[2], pytest.approx(r[3])) for r in expected.collect()}


@pytest.mark.parametrize("voyages_to_hub, notices_at_hub", [(50, 390), (2_000, 15)])
def test_pairs_of_a_busy_port_spread_over_tasks(spark, voyages_to_hub, notices_at_hub):
    voyages = spark.range(voyages_to_hub + 10).select(
        F.col("id").alias("voyage_id"),
        F.expr(f"CASE WHEN id < {voyages_to_hub} THEN 'QZHUB' WHEN id < {voyages_to_hub} + 8 THEN 'QZ' || (id - {voyages_to_hub}) END").alias("destination_port"),
    )
    notices = spark.range(notices_at_hub + 10).select(
        F.expr(f"CASE WHEN id < {notices_at_hub} THEN 'QZHUB' WHEN id < {notices_at_hub} + 5 THEN 'QZ1' WHEN id < {notices_at_hub} + 8 THEN 'QZ77' END").alias("port_code"),
        F.when(F.col("id") < notices_at_hub / 2, F.col("id")).alias("doc_id"),  # the others repeat one row
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = join_notices(voyages, notices, ["doc_id"], per_key=20).select("voyage_id", "destination_port", "doc_id", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plain = voyages.join(notices, voyages.destination_port == notices.port_code, "left").select("voyage_id", "destination_port", "doc_id")
    assert Counter(tuple(r[:3]) for r in rows) == Counter(map(tuple, plain.collect()))
    tasks = Counter(r[3] for r in rows if r.destination_port == "QZHUB")
    assert len(tasks) >= 5 and max(tasks.values()) < sum(tasks.values()) / 2


def test_features(spark, silver_tables):
    schedules, _, weather, enriched = silver_tables
    feats = {
        r.voyage_id: r
        for r in gold.delay_features(schedules, weather, enriched, "2026-03-05 12:00:00").collect()
    }
    assert feats["K10"].days_to_arrival == -2 and feats["K11"].days_to_arrival == 0
    assert feats["K12"].days_to_arrival == 4
    assert feats["K10"].weather_risk_score == pytest.approx(0.35)
    assert feats["K11"].weather_risk_score == pytest.approx(0.15)
    assert feats["K12"].weather_risk_score == pytest.approx(0.5)
    assert [feats[v].port_congestion_index for v in ("K10", "K11", "K12")] == [2, 0, 1]
    assert [feats[v].is_delayed for v in ("K10", "K11", "K12")] == [1, 0, 1]
    assert feats["K10"].route_historical_delay_avg == pytest.approx(8.0)
    upcoming = {r.voyage_id for r in gold.upcoming(gold.delay_features(schedules, weather, enriched, "2026-03-05 12:00:00")).collect()}
    assert upcoming == {"K11", "K12"}


def test_risk_bounds(spark):
    from voyagelake.functions.scores import delay_risk, weather_risk

    df = spark.createDataFrame(
        [(200, None, None, None), (-200, None, None, None), (None, None, None, None), (0, 10.0, None, 100.0)],
        "d bigint, wave double, depth bigint, wind double",
    )
    got = df.select(
        delay_risk(F.col("d"), F.col("wave"), F.col("depth")).alias("r"),
        weather_risk(F.col("wind"), F.col("wave")).alias("w"),
    ).collect()
    assert [r.r for r in got] == [1.0, 0.0, 0.0, pytest.approx(0.3)]
    assert got[3].w == 1.0 and got[2].w == 0.0

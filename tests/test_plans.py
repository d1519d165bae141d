"""Plan shapes: native expressions, no Cartesian products, per-partition top-k."""

import datetime as dt

from voyagelake.operators import search
from voyagelake.plans import enrichment, gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delay_analysis_stays_in_the_jvm(spark):
    schedules = spark.createDataFrame(
        [("V1", "1", "A", "P", dt.datetime(2026, 1, 1), None, None)],
        "voyage_id string, vessel_mmsi string, origin_port string, destination_port string, "
        "estimated_arrival timestamp_ntz, actual_arrival timestamp_ntz, delay_hours bigint",
    )
    ais = spark.createDataFrame([("1", "X", 1.0)], "vessel_mmsi string, vessel_name string, speed_knots double")
    weather = spark.createDataFrame([("V1", 1.0, 1.0)], "voyage_id string, wind_speed_knots double, wave_height_m double")
    notices = spark.createDataFrame(
        [("N1", "P", dt.datetime(2026, 1, 1), "Delayed due to fog.")],
        "doc_id string, port_code string, issued_at timestamp_ntz, doc_text string",
    )
    plan = _plan(gold.delay_analysis(schedules, ais, weather, enrichment.enrich_notices(notices)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_top_k_is_take_ordered(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0])], "vec_id bigint, embedding array<double>")
    plan = _plan(search.top_k(df.withColumnRenamed("embedding", "similarity").selectExpr("vec_id", "1.0 as similarity"), "similarity", "vec_id", 10))
    assert "TakeOrderedAndProject" in plan

"""Column expressions that users can apply to tables of their own."""

import pytest
from pyspark.sql import functions as F

from voyagelake.functions.scores import feature_record
from voyagelake.functions.vectors import cosine


def test_cosine(spark):
    rows = [([3.0, 4.0], [4.0, 3.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0], [1.0, 1.0]), (None, [1.0]), ([None, 1.0], [1.0, 1.0])]
    found = spark.createDataFrame(rows, "a array<double>, b array<double>").select(cosine(F.col("a"), F.col("b")).alias("c")).collect()
    assert [r.c for r in found] == [pytest.approx(0.96), 0.0, None, None, None, None]


def test_feature_record(spark):
    record = spark.range(1).select(feature_record(F.lit(3), F.lit(1.5), F.lit(0.25), F.lit(7)).alias("r")).first().r
    assert record.asDict() == {"days_to_arrival": 3, "route_historical_delay_avg": 1.5, "weather_risk_score": 0.25, "port_congestion_index": 7}

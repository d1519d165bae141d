"""Table schemas of the lake, layer by layer.

Every column is nullable. Timestamps are wall-clock time without a zone
(``timestamp_ntz``); floating-point measures are doubles.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()

# One row per line of one landed file.
LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("raw_line", T.StringType()),
])

SCHEDULE_COLUMNS = [
    "voyage_id", "vessel_mmsi", "origin_port", "destination_port",
    "estimated_arrival", "actual_arrival",
]

BRONZE_SCHEDULES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("voyage_id", T.StringType()),
    T.StructField("vessel_mmsi", T.StringType()),
    T.StructField("origin_port", T.StringType()),
    T.StructField("destination_port", T.StringType()),
    T.StructField("estimated_arrival", TS),
    T.StructField("actual_arrival", TS),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("element_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

SILVER_AIS = T.StructType([
    T.StructField("vessel_mmsi", T.StringType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("position_ts", TS),
    T.StructField("speed_knots", T.DoubleType()),
    T.StructField("nav_status", T.StringType()),
])

SILVER_SCHEDULES = T.StructType(
    [f for f in BRONZE_SCHEDULES.fields if f.name not in ("source_file", "line_no")]
    + [T.StructField("delay_hours", T.LongType())]
)

SILVER_WEATHER = T.StructType([
    T.StructField("voyage_id", T.StringType()),
    T.StructField("observed_at", TS),
    T.StructField("wind_speed_knots", T.DoubleType()),
    T.StructField("wave_height_m", T.DoubleType()),
    T.StructField("condition", T.StringType()),
])

SILVER_NOTICES_ENRICHED = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("port_code", T.StringType()),
    T.StructField("issued_at", TS),
    T.StructField("doc_text", T.StringType()),
    T.StructField("delay_category", T.StringType()),
    T.StructField("notice_summary", T.StringType()),
    T.StructField("extracted_delay_reason", T.StringType()),
])

GOLD_DELAY_ANALYSIS = T.StructType([
    T.StructField("voyage_id", T.StringType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("delay_hours", T.LongType()),
    T.StructField("avg_wind_speed", T.DoubleType()),
    T.StructField("max_wave_height", T.DoubleType()),
    T.StructField("port_queue_depth", T.LongType()),
    T.StructField("delay_category", T.StringType()),
    T.StructField("extracted_delay_reason", T.StringType()),
    T.StructField("predicted_risk_score", T.DoubleType()),
])

DELAY_WARNINGS = T.StructType([
    T.StructField("voyage_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("vessel_mmsi", T.StringType()),
    T.StructField("destination_port", T.StringType()),
    T.StructField("estimated_arrival", TS),
    T.StructField("issued_at", TS),
    T.StructField("delay_category", T.StringType()),
    T.StructField("extracted_delay_reason", T.StringType()),
])

FEATURE_COLUMNS = [
    "days_to_arrival", "route_historical_delay_avg",
    "weather_risk_score", "port_congestion_index",
]

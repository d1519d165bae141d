"""Gold: the voyage delay analysis, its reports and the model features.

Plan shape (per output): rollups are aggregated first (map-side partial
aggregation), joined to the voyages by left joins, and the only expanding
join - every notice at the destination port - runs last on a pruned notice
side of three columns, after the risk score is computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelake.functions.scores import (
    days_until,
    delay_risk,
    is_delayed,
    weather_risk,
)
from voyagelake.operators.joins import (
    join_notices,
    join_port_queue,
    join_route_history,
    join_vessel,
    join_weather,
)
from voyagelake.operators.rollups import (
    ais_by_vessel,
    delay_by_route,
    notices_by_port,
    weather_by_voyage,
)

NOTICE_COLUMNS = ["delay_category", "extracted_delay_reason"]


def delay_analysis(
    schedules: DataFrame,
    ais: DataFrame,
    weather: DataFrame,
    enriched: DataFrame,
) -> DataFrame:
    """The main Gold table: one row per (voyage, notice at its destination).

    Inputs are the Silver tables: schedules with ``delay_hours``, typed
    positions, typed weather and enriched notices. A voyage whose port has no
    notice gives one row with null category and reason. Repeated schedule
    rows and notices multiply rows; nothing is de-duplicated.
    """
    vessels = ais_by_vessel(ais.select("vessel_mmsi", "vessel_name", "speed_knots")).select(
        "vessel_mmsi", "vessel_name"
    )
    voyages = schedules.select("voyage_id", "vessel_mmsi", "destination_port", "delay_hours")
    scored = with_risk(join_vessel(voyages, vessels), weather, enriched)
    fanned = join_notices(
        scored,
        enriched.select("port_code", *NOTICE_COLUMNS),
        NOTICE_COLUMNS,
        arrivals=schedules.select("destination_port"),
    )
    return fanned.select(
        "voyage_id",
        "vessel_name",
        "delay_hours",
        "avg_wind_speed",
        "max_wave_height",
        "port_queue_depth",
        "delay_category",
        "extracted_delay_reason",
        "predicted_risk_score",
    )


# Late schedules (positive delay) in plain SQL over ``schedule_lines``.
FILTER_DELAYED_SQL = r"""WITH schedule_fields AS (
    SELECT list_transform(regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_matches(x, '^"(?s:.*)"$') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f
    FROM schedule_lines
    WHERE suffix(source_file, '.csv') AND line_no <> 1 AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
schedule_text AS (
    SELECT nullif(nullif(f[1], ''), 'NULL') AS voyage_id, nullif(nullif(f[2], ''), 'NULL') AS vessel_mmsi,
           nullif(nullif(f[3], ''), 'NULL') AS origin_port, nullif(nullif(f[4], ''), 'NULL') AS destination_port,
           nullif(nullif(f[5], ''), 'NULL') AS est, nullif(nullif(f[6], ''), 'NULL') AS act
    FROM schedule_fields WHERE len(f) = 6
),
schedule_times AS (
    SELECT *,
           (try_strptime(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS est_ts,
           (try_strptime(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS act_ts
    FROM schedule_text
),
schedules AS (
    SELECT voyage_id, vessel_mmsi, origin_port, destination_port,
           est_ts AS estimated_arrival,
           act_ts AS actual_arrival,
           date_diff('hour', est_ts, act_ts) AS delay_hours
    FROM schedule_times
    WHERE (est IS NULL OR (regexp_matches(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND est_ts IS NOT NULL))
      AND (act IS NULL OR (regexp_matches(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND act_ts IS NOT NULL))
)
SELECT voyage_id, vessel_mmsi, origin_port, destination_port, estimated_arrival, actual_arrival, delay_hours FROM schedules WHERE delay_hours > 0
"""


def delayed(df: DataFrame) -> DataFrame:
    """Rows with a positive ``delay_hours``; null delays drop out."""
    return df.where(F.col("delay_hours") > 0)


def delayed_by_risk(analysis: DataFrame) -> DataFrame:
    """Late rows of the analysis with category and reason, highest risk first."""
    return delayed(analysis).select(
        "voyage_id",
        "vessel_name",
        "delay_hours",
        "delay_category",
        "extracted_delay_reason",
        "predicted_risk_score",
    ).orderBy(F.col("predicted_risk_score").desc())


def category_breakdown(schedules: DataFrame, weather: DataFrame, enriched: DataFrame) -> DataFrame:
    """Late rows of the delay analysis per delay category (null its own group): rows, distinct voyages, mean risk.

    Notices are counted per port and category first, so a late voyage meets
    a few counts instead of every notice of its port.
    """
    notices = (
        enriched.where(F.col("port_code").isNotNull())
        .groupBy(F.col("port_code").alias("destination_port"), "delay_category")
        .agg(F.count(F.lit(1)).alias("notices"))
    )
    late = with_risk(delayed(schedules.select("voyage_id", "destination_port", "delay_hours")), weather, enriched)
    rows = F.coalesce(F.col("notices"), F.lit(1))
    return late.join(notices, "destination_port", "left").groupBy("delay_category").agg(
        F.sum(rows).alias("analysis_rows"),
        F.countDistinct("voyage_id").alias("voyages"),
        (F.sum(rows * F.col("predicted_risk_score")) / F.sum(rows)).alias("avg_risk_score"),
    )


# Per-schedule delay risk in plain SQL over ``schedule_lines``, ``weather_lines``
# and ``notice_lines``: the three loads, the weather and port rollups, the score.
DELAY_RISK_SCORE_SQL = r"""WITH schedule_fields AS (
    SELECT list_transform(regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_matches(x, '^"(?s:.*)"$') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f
    FROM schedule_lines
    WHERE suffix(source_file, '.csv') AND line_no <> 1 AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
schedule_text AS (
    SELECT nullif(nullif(f[1], ''), 'NULL') AS voyage_id, nullif(nullif(f[2], ''), 'NULL') AS vessel_mmsi,
           nullif(nullif(f[3], ''), 'NULL') AS origin_port, nullif(nullif(f[4], ''), 'NULL') AS destination_port,
           nullif(nullif(f[5], ''), 'NULL') AS est, nullif(nullif(f[6], ''), 'NULL') AS act
    FROM schedule_fields WHERE len(f) = 6
),
schedule_times AS (
    SELECT *,
           (try_strptime(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS est_ts,
           (try_strptime(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS act_ts
    FROM schedule_text
),
schedules AS (
    SELECT voyage_id, vessel_mmsi, origin_port, destination_port,
           est_ts AS estimated_arrival,
           act_ts AS actual_arrival,
           date_diff('hour', est_ts, act_ts) AS delay_hours
    FROM schedule_times
    WHERE (est IS NULL OR (regexp_matches(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND est_ts IS NOT NULL))
      AND (act IS NULL OR (regexp_matches(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND act_ts IS NOT NULL))
),
weather_parsed AS (
    SELECT raw_line::JSON AS j FROM weather_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$') AND json_valid(raw_line)
),
weather_elements AS (
    SELECT j AS e FROM weather_parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM weather_parsed WHERE json_type(j) = 'ARRAY'
),
weather_text AS (
    SELECT json_extract_string(e, '$.voyage_id') AS voyage_id,
           json_extract_string(e, '$.observed_at') AS observed_at,
           json_extract_string(e, '$.wind_speed_knots') AS wind,
           json_extract_string(e, '$.wave_height_m') AS wave
    FROM weather_elements WHERE json_type(e) = 'OBJECT'
),
weather_by_voyage AS (
    SELECT voyage_id, avg(TRY_CAST(wind AS DOUBLE)) AS avg_wind_speed, max(TRY_CAST(wave AS DOUBLE)) AS max_wave_height
    FROM weather_text
    WHERE (observed_at IS NULL OR (regexp_matches(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND (try_strptime(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) IS NOT NULL)) AND (wind IS NULL OR regexp_matches(wind, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) AND (wave IS NULL OR regexp_matches(wave, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    GROUP BY voyage_id
),
notice_parsed AS (
    SELECT raw_line::JSON AS j FROM notice_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$') AND json_valid(raw_line)
),
notice_elements AS (
    SELECT j AS e FROM notice_parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM notice_parsed WHERE json_type(j) = 'ARRAY'
),
notices_by_port AS (
    SELECT json_extract_string(e, '$.port_code') AS port_code, count(*) AS port_queue_depth
    FROM notice_elements
    WHERE json_type(e) = 'OBJECT' AND (json_extract_string(e, '$.issued_at') IS NULL OR (regexp_matches(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND (try_strptime(regexp_extract(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) IS NOT NULL))
    GROUP BY 1
)
SELECT s.voyage_id, s.delay_hours, w.max_wave_height, q.port_queue_depth,
       least(1.0, greatest(0.0, coalesce(s.delay_hours, 0) / 48.0 * 0.5
                              + coalesce(w.max_wave_height, 0) / 10.0 * 0.3
                              + coalesce(q.port_queue_depth, 0) / 20.0 * 0.2)) AS predicted_risk_score
FROM schedules s
LEFT JOIN weather_by_voyage w ON s.voyage_id = w.voyage_id
LEFT JOIN notices_by_port q ON s.destination_port = q.port_code
"""


def with_risk(voyages: DataFrame, weather: DataFrame, notices: DataFrame) -> DataFrame:
    """Voyages with their weather, their port's queue and the delay risk that follows."""
    wx = weather_by_voyage(weather.select("voyage_id", "wind_speed_knots", "wave_height_m"))
    ports = notices_by_port(notices.select("port_code"))
    return join_port_queue(join_weather(voyages, wx), ports).withColumn(
        "predicted_risk_score",
        delay_risk(F.col("delay_hours"), F.col("max_wave_height"), F.col("port_queue_depth")),
    )


def risk_scores(schedules: DataFrame, weather: DataFrame, notices: DataFrame) -> DataFrame:
    """Per schedule row, without the notice fan-out: delay, worst wave, port depth and risk."""
    scored = with_risk(schedules.select("voyage_id", "destination_port", "delay_hours"), weather, notices)
    return scored.select("voyage_id", "delay_hours", "max_wave_height", "port_queue_depth", "predicted_risk_score")


# Per-schedule weather risk in plain SQL over ``schedule_lines`` and
# ``weather_lines``: the two loads, the weather rollup, the capped score.
WEATHER_RISK_SCORE_SQL = r"""WITH schedule_fields AS (
    SELECT list_transform(regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_matches(x, '^"(?s:.*)"$') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f
    FROM schedule_lines
    WHERE suffix(source_file, '.csv') AND line_no <> 1 AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
schedule_text AS (
    SELECT nullif(nullif(f[1], ''), 'NULL') AS voyage_id, nullif(nullif(f[2], ''), 'NULL') AS vessel_mmsi,
           nullif(nullif(f[3], ''), 'NULL') AS origin_port, nullif(nullif(f[4], ''), 'NULL') AS destination_port,
           nullif(nullif(f[5], ''), 'NULL') AS est, nullif(nullif(f[6], ''), 'NULL') AS act
    FROM schedule_fields WHERE len(f) = 6
),
schedule_times AS (
    SELECT *,
           (try_strptime(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS est_ts,
           (try_strptime(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS act_ts
    FROM schedule_text
),
schedules AS (
    SELECT voyage_id, vessel_mmsi, origin_port, destination_port,
           est_ts AS estimated_arrival,
           act_ts AS actual_arrival,
           date_diff('hour', est_ts, act_ts) AS delay_hours
    FROM schedule_times
    WHERE (est IS NULL OR (regexp_matches(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND est_ts IS NOT NULL))
      AND (act IS NULL OR (regexp_matches(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND act_ts IS NOT NULL))
),
weather_parsed AS (
    SELECT raw_line::JSON AS j FROM weather_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$') AND json_valid(raw_line)
),
weather_elements AS (
    SELECT j AS e FROM weather_parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM weather_parsed WHERE json_type(j) = 'ARRAY'
),
weather_text AS (
    SELECT json_extract_string(e, '$.voyage_id') AS voyage_id,
           json_extract_string(e, '$.observed_at') AS observed_at,
           json_extract_string(e, '$.wind_speed_knots') AS wind,
           json_extract_string(e, '$.wave_height_m') AS wave
    FROM weather_elements WHERE json_type(e) = 'OBJECT'
),
weather_by_voyage AS (
    SELECT voyage_id, avg(TRY_CAST(wind AS DOUBLE)) AS avg_wind_speed, max(TRY_CAST(wave AS DOUBLE)) AS max_wave_height
    FROM weather_text
    WHERE (observed_at IS NULL OR (regexp_matches(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND (try_strptime(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) IS NOT NULL)) AND (wind IS NULL OR regexp_matches(wind, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) AND (wave IS NULL OR regexp_matches(wave, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    GROUP BY voyage_id
)
SELECT s.voyage_id, w.avg_wind_speed, w.max_wave_height,
       least(1.0, coalesce(w.avg_wind_speed, 0) / 50.0 * 0.5 + coalesce(w.max_wave_height, 0) / 10.0 * 0.5) AS weather_risk_score
FROM schedules s LEFT JOIN weather_by_voyage w ON s.voyage_id = w.voyage_id
"""


def weather_risk_scores(schedules: DataFrame, weather: DataFrame) -> DataFrame:
    """Per schedule row: the voyage's weather rollup and its capped weather risk."""
    wx = weather_by_voyage(weather.select("voyage_id", "wind_speed_knots", "wave_height_m"))
    joined = join_weather(schedules.select("voyage_id"), wx)
    return joined.select(
        "voyage_id",
        "avg_wind_speed",
        "max_wave_height",
        weather_risk(F.col("avg_wind_speed"), F.col("max_wave_height")).alias("weather_risk_score"),
    )


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a timestamp column; the session's local time when None."""
    if as_of is None:
        return F.localtimestamp()
    # As text, so that no session or system time zone shifts it.
    return F.lit(str(as_of)).cast("timestamp_ntz")


def delay_features(
    schedules: DataFrame,
    weather: DataFrame,
    notices: DataFrame,
    as_of: dt.datetime | str | None = None,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Four features and the label per schedule row.

    ``route_historical_delay_avg`` is the route mean of all rows (it includes
    the row's own delay) unless ``routes`` supplies another rollup, for example
    one computed from training rows only. Missing measures count as 0.
    """
    wx = weather_by_voyage(weather.select("voyage_id", "wind_speed_knots", "wave_height_m"))
    ports = notices_by_port(notices.select("port_code"))
    base = schedules.select(
        "voyage_id", "origin_port", "destination_port", "estimated_arrival", "delay_hours"
    )
    if routes is None:
        routes = delay_by_route(base)
    joined = join_port_queue(join_weather(join_route_history(base, routes), wx), ports)
    return joined.select(
        "voyage_id",
        days_until(F.col("estimated_arrival"), as_of_column(as_of)).alias("days_to_arrival"),
        F.coalesce(F.col("route_historical_delay_avg"), F.lit(0.0)).alias("route_historical_delay_avg"),
        weather_risk(F.col("avg_wind_speed"), F.col("max_wave_height")).alias("weather_risk_score"),
        F.coalesce(F.col("port_queue_depth"), F.lit(0).cast("long")).alias("port_congestion_index"),
        is_delayed(F.col("delay_hours")).alias("is_delayed"),
    )


def upcoming(features: DataFrame) -> DataFrame:
    """Voyages still to arrive, today included; a null day count drops out."""
    return features.where(F.col("days_to_arrival") >= 0)


def training_data(features: DataFrame) -> DataFrame:
    """The four features and the label, without the voyage id; no row removed."""
    return features.select(
        "days_to_arrival",
        "route_historical_delay_avg",
        "weather_risk_score",
        "port_congestion_index",
        "is_delayed",
    )

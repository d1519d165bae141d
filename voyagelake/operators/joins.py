"""Left joins of voyages to their rollups, and the voyage-to-notice fan-out.

Rollup sides hold one row per key. Spark's adaptive execution measures them
after their aggregation stage and broadcasts them only when they are below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above it the join stays a
shuffle join, so nothing of unproven size is broadcast.

Keys compare as exact strings and null keys never match (plain equality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_vessel(schedules: DataFrame, vessels: DataFrame) -> DataFrame:
    """Each schedule row with its vessel rollup by ``vessel_mmsi``; unmatched rows keep nulls."""
    return schedules.join(vessels, "vessel_mmsi", "left")


# Each schedule row with its weather rollup, in plain SQL over
# ``schedule_lines`` and ``weather_lines``.
JOIN_WEATHER_SQL = r"""WITH schedule_fields AS (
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
SELECT s.voyage_id, w.avg_wind_speed, w.max_wave_height
FROM schedules s LEFT JOIN weather_by_voyage w ON s.voyage_id = w.voyage_id
"""


def join_weather(schedules: DataFrame, weather: DataFrame) -> DataFrame:
    """Each schedule row with its weather rollup by ``voyage_id``."""
    return schedules.join(weather, "voyage_id", "left")


# Each schedule row with its destination's notice count, in plain SQL over
# ``schedule_lines`` and ``notice_lines``.
JOIN_PORT_QUEUE_SQL = r"""WITH schedule_fields AS (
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
SELECT s.voyage_id, s.destination_port, q.port_queue_depth
FROM schedules s LEFT JOIN notices_by_port q ON s.destination_port = q.port_code
"""


def join_port_queue(schedules: DataFrame, ports: DataFrame) -> DataFrame:
    """Each schedule row with the notice count of its destination port."""
    p = ports.select(F.col("port_code").alias("_port_code"), "port_queue_depth")
    return schedules.join(p, F.col("destination_port") == F.col("_port_code"), "left").drop("_port_code")


# Each schedule row with its route's mean delay, in plain SQL over
# ``schedule_lines``.
JOIN_ROUTE_HISTORY_SQL = r"""WITH schedule_fields AS (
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
routes AS (
    SELECT origin_port, destination_port, avg(delay_hours) AS route_historical_delay_avg
    FROM schedules GROUP BY origin_port, destination_port
)
SELECT s.voyage_id, s.origin_port, s.destination_port, r.route_historical_delay_avg
FROM schedules s
LEFT JOIN routes r ON s.origin_port = r.origin_port AND s.destination_port = r.destination_port
"""


def join_route_history(schedules: DataFrame, routes: DataFrame) -> DataFrame:
    """Each schedule row with the mean delay of its (origin, destination) route."""
    return schedules.join(routes, ["origin_port", "destination_port"], "left")


# The most notices, and about the most voyages, that meet under one join key.
ROWS_PER_KEY = 1_000


def join_notices(
    voyages: DataFrame,
    notices: DataFrame,
    notice_columns: list[str],
    per_key: int = ROWS_PER_KEY,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Every voyage with every notice of its destination port, as a left join.

    A voyage whose port has no notice, or whose port is null, gets one row
    with null notice columns. Equal notices travel as one row with a count.
    The notices of a busy port are split into pieces of about ``per_key`` and its
    voyages likewise; each piece of one side meets each piece of the other under
    a key of its own. So no task has to make more than about ``per_key`` squared
    pairs of a port, whichever side is the busy one.

    ``arrivals`` may give the ``destination_port`` of each voyage from a source
    that is cheaper to read than ``voyages``; it is only counted.
    """
    port = F.col("port_code").alias("destination_port")
    counted = (
        notices.where(F.col("port_code").isNotNull())
        .select(port, *notice_columns)
        .groupBy("destination_port", *notice_columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    sizes = counted.groupBy("destination_port").agg(F.ceil(F.sum("_copies") / per_key).alias("_pieces")).join(
        (voyages if arrivals is None else arrivals)
        .groupBy("destination_port")
        .agg(F.ceil(F.count(F.lit(1)) / per_key).alias("_slices")),
        "destination_port",
    )
    split = (
        counted.withColumn("_part", F.explode(F.expr(f"sequence(0, (_copies - 1) div {per_key})")))
        .withColumn("_copies", F.least(F.lit(per_key), F.col("_copies") - F.col("_part") * per_key))
        .join(sizes, "destination_port")
        .withColumn("_piece", F.pmod(F.xxhash64(*notice_columns, "_part"), F.col("_pieces")))
        .drop("_part", "_pieces")
    )
    filled = split.select("destination_port", "_piece", "_slices").distinct()
    # Computed measures can differ in their last bit when a lost task runs again, so they don't decide the slice.
    steady = [c for c, kind in voyages.dtypes if kind not in ("double", "float")]
    return (
        voyages.join(filled, "destination_port", "left")
        .withColumn("_slice", F.pmod(F.xxhash64(*steady), F.col("_slices")))
        .drop("_slices")
        .join(
            split.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))).drop("_slices"),
            ["destination_port", "_piece", "_slice"],
            "left",
        )
        .withColumn("_copy", F.explode(F.expr("sequence(1, coalesce(_copies, 1))")))
        .drop("_piece", "_slice", "_copies", "_copy")
    )


def join_embeddings_notices(embeddings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Inner join of stored vectors and enriched notices on ``doc_id``.

    ``doc_id, port_code, issued_at`` come from the vector side; summary and
    category from the enriched side. A doc id present m and n times gives
    m * n rows.
    """
    e = enriched.select(
        F.col("doc_id").alias("_doc_id"), "notice_summary", "delay_category"
    )
    return embeddings.join(e, F.col("doc_id") == F.col("_doc_id"), "inner").select(
        "doc_id", "port_code", "issued_at", "notice_summary", "delay_category",
        *[c for c in embeddings.columns if c not in ("doc_id", "port_code", "issued_at")],
    )

"""Silver typing: one projection per table, no filter and no de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelake.functions.scores import hours_between
from voyagelake.schemas import SCHEDULE_COLUMNS
from voyagelake.sources.loads import AIS_FIELDS, WEATHER_FIELDS
from voyagelake.sources.records import typed_json_columns


def flatten_ais(bronze_ais: DataFrame) -> DataFrame:
    """Raw position payloads -> seven typed columns, one row per record.

    Sentinel values (latitude 91, longitude 181, speed 102.3) pass through.
    """
    return bronze_ais.select(*typed_json_columns(F.col("raw_payload"), AIS_FIELDS))


# Typed weather observations in plain SQL over a view named ``weather_lines``.
FLATTEN_WEATHER_SQL = r"""WITH lines AS (
    SELECT source_file, line_no, raw_line FROM weather_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$') AND json_valid(raw_line)
),
elements AS (
    SELECT source_file, line_no, 0 AS element_no, raw_line::JSON AS e
    FROM lines WHERE json_type(raw_line::JSON) = 'OBJECT'
    UNION ALL
    SELECT source_file, line_no, CAST(u.i - 1 AS INTEGER) AS element_no, u.e
    FROM lines,
         LATERAL (SELECT unnest(json_extract(raw_line::JSON, '$[*]')) AS e,
                         generate_subscripts(json_extract(raw_line::JSON, '$[*]'), 1) AS i) u
    WHERE json_type(raw_line::JSON) = 'ARRAY'
),
objects AS (SELECT * FROM elements WHERE json_type(e) = 'OBJECT'),
texts AS (
    SELECT json_extract_string(e, '$.voyage_id') AS voyage_id,
           json_extract_string(e, '$.observed_at') AS observed_text,
           json_extract_string(e, '$.wind_speed_knots') AS wind,
           json_extract_string(e, '$.wave_height_m') AS wave,
           json_extract_string(e, '$.condition') AS condition
    FROM objects
),
typed AS (SELECT *, (try_strptime(regexp_extract(observed_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(observed_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(observed_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS observed_at FROM texts)
SELECT voyage_id, observed_at, TRY_CAST(wind AS DOUBLE) AS wind_speed_knots, TRY_CAST(wave AS DOUBLE) AS wave_height_m, condition
FROM typed
WHERE (observed_text IS NULL OR (regexp_matches(observed_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND observed_at IS NOT NULL))
  AND (wind IS NULL OR regexp_matches(wind, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
  AND (wave IS NULL OR regexp_matches(wave, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
"""


def flatten_weather(bronze_weather: DataFrame) -> DataFrame:
    """Raw weather payloads -> five typed columns, one row per record."""
    return bronze_weather.select(*typed_json_columns(F.col("raw_payload"), WEATHER_FIELDS))


# Schedules with their delay in hours, restated in plain SQL over a view named
# ``schedule_lines``: the CSV load rules, then hour boundaries crossed.
SCHEDULE_DELAY_HOURS_SQL = r"""WITH schedule_fields AS (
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
SELECT voyage_id, vessel_mmsi, origin_port, destination_port, estimated_arrival, actual_arrival, delay_hours FROM schedules
"""


def with_delay_hours(bronze_schedules: DataFrame) -> DataFrame:
    """The six schedule columns plus ``delay_hours`` (hour boundaries crossed, signed)."""
    return bronze_schedules.select(
        *SCHEDULE_COLUMNS,
        hours_between(F.col("estimated_arrival"), F.col("actual_arrival")).alias("delay_hours"),
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Row count and null count of each listed column, in one pass over ``df``.

    Returns ``table_name, column_name, total_rows, null_rows``; an empty
    string is not null.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_total").alias("total_rows"),
            F.col(f"_null_{i}").alias("null_rows"),
        )
        for i, c in enumerate(columns)
    ])
    return counted.select(F.inline(rows))


def for_voyage(df: DataFrame, voyage_id: str) -> DataFrame:
    """Rows whose ``voyage_id`` equals the given id exactly; pushed down to the scan."""
    return df.where(F.col("voyage_id") == F.lit(voyage_id))

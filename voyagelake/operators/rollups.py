"""Per-key rollups that feed the delay analysis and the features.

Each is a single ``groupBy`` whose aggregates are algebraic (count, sum, max),
so Spark combines map-side before the shuffle: a vessel that sends a third of
all reports costs one partial row per input partition, not a hot task.
Null keys form one group, as SQL ``GROUP BY`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Mean wind and highest wave per voyage, restated in plain SQL over a view
# named ``weather_lines``: the JSON line, array and cast rules of the weather
# load (a record with a present value that fails its type is left out), then
# the rollup.
WEATHER_BY_VOYAGE_SQL = r"""
WITH lines AS (
    SELECT raw_line FROM weather_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
parsed AS (SELECT raw_line::JSON AS j FROM lines WHERE json_valid(raw_line)),
elements AS (
    SELECT j AS e FROM parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM parsed WHERE json_type(j) = 'ARRAY'
),
records AS (
    SELECT json_extract_string(e, '$.voyage_id') AS voyage_id,
           json_extract_string(e, '$.observed_at') AS observed_at,
           json_extract_string(e, '$.wind_speed_knots') AS wind,
           json_extract_string(e, '$.wave_height_m') AS wave
    FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT voyage_id,
       avg(TRY_CAST(wind AS DOUBLE)) AS avg_wind_speed,
       max(TRY_CAST(wave AS DOUBLE)) AS max_wave_height
FROM records
WHERE (observed_at IS NULL OR (regexp_matches(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || substr(regexp_extract(observed_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 2), 1, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AND (wind IS NULL OR (regexp_matches(wind, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') AND TRY_CAST(wind AS DOUBLE) IS NOT NULL)) AND (wave IS NULL OR (regexp_matches(wave, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') AND TRY_CAST(wave AS DOUBLE) IS NOT NULL))
GROUP BY voyage_id
"""


def weather_by_voyage(weather: DataFrame) -> DataFrame:
    """``voyage_id, avg_wind_speed, max_wave_height`` over non-null readings."""
    return weather.groupBy("voyage_id").agg(
        F.avg("wind_speed_knots").alias("avg_wind_speed"),
        F.max("wave_height_m").alias("max_wave_height"),
    )


# Vessel rollup restated in plain SQL over a view named ``ais_lines``: the
# JSON line, array and cast rules of the position load, then the greatest
# name, report count and mean speed per exact MMSI.
AIS_BY_VESSEL_SQL = r"""WITH lines AS (
    SELECT raw_line FROM ais_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
parsed AS (SELECT raw_line::JSON AS j FROM lines WHERE json_valid(raw_line)),
elements AS (
    SELECT j AS e FROM parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM parsed WHERE json_type(j) = 'ARRAY'
),
records AS (
    SELECT json_extract_string(e, '$.vessel_mmsi') AS vessel_mmsi,
           json_extract_string(e, '$.vessel_name') AS vessel_name,
           json_extract_string(e, '$.latitude') AS latitude,
           json_extract_string(e, '$.longitude') AS longitude,
           json_extract_string(e, '$.position_ts') AS position_ts,
           json_extract_string(e, '$.speed_knots') AS speed_knots
    FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT vessel_mmsi,
       max(vessel_name) AS vessel_name,
       count(*) AS position_reports,
       avg(TRY_CAST(speed_knots AS DOUBLE)) AS avg_speed_knots
FROM records
WHERE (latitude IS NULL OR regexp_matches(latitude, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) AND (longitude IS NULL OR regexp_matches(longitude, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) AND (position_ts IS NULL OR (regexp_matches(position_ts, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(regexp_extract(position_ts, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(position_ts, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AND (speed_knots IS NULL OR regexp_matches(speed_knots, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
GROUP BY vessel_mmsi
"""


def ais_by_vessel(ais: DataFrame) -> DataFrame:
    """``vessel_mmsi, vessel_name, position_reports, avg_speed_knots``.

    ``vessel_name`` is the greatest non-null name in code-point order, not
    the latest one; every report counts, repeats included.

    Two steps keep the position table on hash aggregation: first per
    (vessel, name) - counts and speed sums, combined map-side - then per
    vessel over that small result, where the string ``max`` is cheap.
    """
    per_name = ais.groupBy("vessel_mmsi", "vessel_name").agg(
        F.count(F.lit(1)).alias("_reports"),
        F.sum("speed_knots").alias("_speed_sum"),
        F.count("speed_knots").alias("_speed_n"),
    )
    return per_name.groupBy("vessel_mmsi").agg(
        F.max("vessel_name").alias("vessel_name"),
        F.sum("_reports").cast("long").alias("position_reports"),
        F.try_divide(F.sum("_speed_sum"), F.sum("_speed_n")).alias("avg_speed_knots"),
    )


# Notice count per exact port code, restated in plain SQL over a view named
# ``notice_lines``: the load's file, line, array and issued_at rules, then the
# count. Used to check the Spark load and rollup with an independent engine.
NOTICES_BY_PORT_SQL = r"""
WITH lines AS (
    SELECT source_file, line_no, raw_line
    FROM notice_lines
    WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
parsed AS (
    SELECT source_file, line_no, raw_line::JSON AS j
    FROM lines WHERE json_valid(raw_line)
),
elements AS (
    SELECT j AS e FROM parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT unnest(json_extract(j, '$[*]')) AS e FROM parsed WHERE json_type(j) = 'ARRAY'
),
records AS (
    SELECT json_extract_string(e, '$.port_code') AS port_code,
           json_extract_string(e, '$.issued_at') AS issued_at
    FROM elements WHERE json_type(e) = 'OBJECT'
),
accepted AS (
    SELECT port_code FROM records
    WHERE issued_at IS NULL
       OR (regexp_matches(issued_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$')
           AND try_strptime(regexp_extract(issued_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})', 1) || ' ' ||
                            regexp_extract(issued_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})', 2),
                            '%Y-%m-%d %H:%M:%S') IS NOT NULL)
)
SELECT port_code, count(*) AS port_queue_depth FROM accepted GROUP BY port_code
"""


def notices_by_port(notices: DataFrame) -> DataFrame:
    """``port_code, port_queue_depth``: all notices ever issued per exact port code."""
    return notices.groupBy("port_code").agg(F.count(F.lit(1)).alias("port_queue_depth"))


# Mean delay per directed route, restated in plain SQL over a view named
# ``schedule_lines``: the CSV field, null and timestamp rules of the schedule
# load, hour boundaries crossed as the delay, then the route mean.
DELAY_BY_ROUTE_SQL = r"""
WITH lines AS (
    SELECT raw_line
    FROM schedule_lines
    WHERE suffix(source_file, '.csv') AND line_no <> 1 AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
),
tokens AS (
    SELECT regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS t FROM lines
),
fields AS (
    SELECT list_transform(t, lambda x: CASE
               WHEN regexp_matches(x, '^"(?s:.*)"$') THEN replace(x[2:len(x) - 1], '""', '"')
               ELSE x END) AS f
    FROM tokens WHERE len(t) = 6
),
typed AS (
    SELECT nullif(nullif(f[3], ''), 'NULL') AS origin_port,
           nullif(nullif(f[4], ''), 'NULL') AS destination_port,
           nullif(nullif(f[5], ''), 'NULL') AS est,
           nullif(nullif(f[6], ''), 'NULL') AS act
    FROM fields
),
valid AS (
    SELECT origin_port, destination_port,
           CASE WHEN est IS NULL THEN NULL
                WHEN regexp_matches(est, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_strptime(replace(substr(est, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS est_ts,
           CASE WHEN act IS NULL THEN NULL
                WHEN regexp_matches(act, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_strptime(replace(substr(act, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS act_ts,
           est, act
    FROM typed
)
SELECT origin_port, destination_port,
       avg(date_diff('hour', date_trunc('hour', est_ts), date_trunc('hour', act_ts))) AS route_historical_delay_avg
FROM valid
WHERE (est IS NULL OR est_ts IS NOT NULL) AND (act IS NULL OR act_ts IS NOT NULL)
GROUP BY origin_port, destination_port
"""


def delay_by_route(schedules: DataFrame) -> DataFrame:
    """``origin_port, destination_port, route_historical_delay_avg`` over known delays."""
    return schedules.groupBy("origin_port", "destination_port").agg(
        F.avg("delay_hours").alias("route_historical_delay_avg")
    )


def media_by_type(media: DataFrame) -> DataFrame:
    """Per exact file type: files, files of known size, total and largest known size.

    Negative sizes mean "unknown" and are left out of the byte totals.
    """
    known = F.col("size_bytes") >= 0
    return media.groupBy("file_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(known).alias("known_size_files"),
        F.sum(F.when(known, F.col("size_bytes"))).alias("total_bytes"),
        F.max(F.when(known, F.col("size_bytes"))).alias("max_bytes"),
    )


def latest_by_key(records: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the record that is greatest in ``order``.

    A ``max_by`` aggregate, combined map-side, so a key re-sent many times
    never gathers all its versions in one task.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order))
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), latest.alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns if c != key], "versions")
    )


def position_gaps(positions: DataFrame) -> DataFrame:
    """Each vessel's longest time between two successive reports: ``gap_start, gap_end, gap_hours``.

    Reports without a vessel or a time do not count, and reports at one time
    count once. The earliest gap wins a tie; a vessel with fewer than two
    distinct times has nulls. Gaps are found day by day and then between days,
    so a vessel that sends a third of all reports is spread over many tasks.
    """
    named = positions.where(F.col("vessel_mmsi").isNotNull())
    times = named.select("vessel_mmsi", F.col("position_ts").alias("at"), F.to_date("position_ts").alias("day")).distinct()

    def gap(start, end):
        micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
        # The largest of these structs is the longest gap, then the earliest.
        return F.when(
            start.isNotNull() & end.isNotNull(),
            F.struct(micros.alias("micros"), (-F.unix_micros(start.cast("timestamp"))).alias("early"), start.alias("start"), end.alias("end")),
        )

    within = Window.partitionBy("vessel_mmsi", "day").orderBy("at")
    days = times.withColumn("gap", gap(F.lag("at").over(within), F.col("at"))).groupBy("vessel_mmsi", "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")
    )
    between = Window.partitionBy("vessel_mmsi").orderBy("day")
    longest = days.withColumn("before", gap(F.lag("last").over(between), F.col("first"))).groupBy("vessel_mmsi").agg(
        F.max(F.greatest("gap", "before")).alias("gap")
    )
    return longest.select(
        "vessel_mmsi",
        F.col("gap.start").alias("gap_start"),
        F.col("gap.end").alias("gap_end"),
        (F.col("gap.micros") / 3_600_000_000).alias("gap_hours"),
    )

"""The five Bronze loads and their quarantine.

Each load takes a line table (see :mod:`voyagelake.sources.landing`), skips
stray files by name, parses every line once and returns accepted records in
the Bronze shape. :func:`candidates` returns accepted records and refused
units together so a writer can split them without parsing twice.

The loads are narrow transformations: no shuffle, one pass over the lines,
and they scale with the number of input files and partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelake.functions.parsing import DOUBLE, LONG, STRING, TIMESTAMP
from voyagelake.schemas import SCHEDULE_COLUMNS
from voyagelake.sources.landing import SOURCES, data_files_only
from voyagelake.sources.records import csv_records, json_records, typed_from_texts

# Keys of each JSON source and the type every present value must cast to.
AIS_FIELDS = [
    ("vessel_mmsi", STRING),
    ("vessel_name", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("position_ts", TIMESTAMP),
    ("speed_knots", DOUBLE),
    ("nav_status", STRING),
]
WEATHER_FIELDS = [
    ("voyage_id", STRING),
    ("observed_at", TIMESTAMP),
    ("wind_speed_knots", DOUBLE),
    ("wave_height_m", DOUBLE),
    ("condition", STRING),
]
NOTICE_FIELDS = [
    ("doc_id", STRING),
    ("port_code", STRING),
    ("doc_text", STRING),
    ("issued_at", TIMESTAMP),
]
MEDIA_FIELDS = [
    ("file_name", STRING),
    ("file_url", STRING),
    ("file_type", STRING),
    ("size_bytes", LONG),
]
SCHEDULE_TIMESTAMPS = ["estimated_arrival", "actual_arrival"]

# JSON sources kept untyped in Bronze (a variant payload) versus typed on load.
RAW_PAYLOAD_SOURCES = {"ais": AIS_FIELDS, "weather": WEATHER_FIELDS}
TYPED_JSON_SOURCES = {"port_notices": NOTICE_FIELDS, "media": MEDIA_FIELDS}

KEY_COLUMNS = ["source_file", "line_no", "element_no"]


def candidates(lines: DataFrame, source: str) -> DataFrame:
    """Every candidate record of ``source`` with its Bronze columns and ``reason``.

    Accepted records have a null ``reason``. Columns depend on the source:
    ``raw_payload`` for positions and weather, typed fields otherwise.
    """
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}")
    data = data_files_only(lines, source)
    if source == "schedules":
        return csv_records(data, SCHEDULE_COLUMNS, SCHEDULE_TIMESTAMPS)
    fields = RAW_PAYLOAD_SOURCES.get(source) or TYPED_JSON_SOURCES[source]
    records = json_records(data, fields)
    if source in RAW_PAYLOAD_SOURCES:
        return records.select(*KEY_COLUMNS, "landed_at", F.col("payload").alias("raw_payload"), "reason")
    return records.select(*KEY_COLUMNS, "landed_at", *typed_from_texts(fields), "reason")


def bronze_columns(source: str) -> list[str]:
    if source == "schedules":
        return ["source_file", "line_no", *SCHEDULE_COLUMNS]
    if source in RAW_PAYLOAD_SOURCES:
        return [*KEY_COLUMNS, "raw_payload"]
    return [*KEY_COLUMNS, *[k for k, _ in TYPED_JSON_SOURCES[source]]]


def accepted(candidate_rows: DataFrame, source: str) -> DataFrame:
    """Accepted records in the Bronze table's column order."""
    return candidate_rows.where(F.col("reason").isNull()).select(*bronze_columns(source))


def rejected(candidate_rows: DataFrame, source: str) -> DataFrame:
    """Refused units: ``source, source_file, line_no, element_no, reason``."""
    element_no = (
        F.lit(None).cast("int") if source == "schedules" else F.col("element_no")
    )
    return candidate_rows.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"),
        "source_file",
        "line_no",
        element_no.alias("element_no"),
        "reason",
    )


def landed(lines: DataFrame, source: str) -> DataFrame:
    """Accepted records with ``landed_at``, so that versions of one record can be told apart."""
    rows = candidates(lines, source).where(F.col("reason").isNull())
    return rows.select(*bronze_columns(source), "landed_at")


def landing_order(source: str) -> list[str]:
    """The columns that say which of two records of ``source`` landed last."""
    return ["landed_at", *[c for c in KEY_COLUMNS if c in bronze_columns(source)]]


def load(lines: DataFrame, source: str) -> DataFrame:
    """Accepted Bronze records of ``source`` from its landed lines."""
    return accepted(candidates(lines, source), source)


def load_ais(lines: DataFrame) -> DataFrame:
    """Position reports: ``source_file, line_no, element_no, raw_payload``."""
    return load(lines, "ais")


def load_weather(lines: DataFrame) -> DataFrame:
    """Weather observations: ``source_file, line_no, element_no, raw_payload``."""
    return load(lines, "weather")


def load_schedules(lines: DataFrame) -> DataFrame:
    """Voyage schedules: six typed columns after ``source_file, line_no``."""
    return load(lines, "schedules")


# Accepted notice records in plain SQL over a view named ``notice_lines``.
LOAD_PORT_NOTICES_SQL = r"""WITH lines AS (
    SELECT source_file, line_no, raw_line FROM notice_lines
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
    SELECT source_file, line_no, element_no,
           json_extract_string(e, '$.doc_id') AS doc_id,
           json_extract_string(e, '$.port_code') AS port_code,
           json_extract_string(e, '$.doc_text') AS doc_text,
           json_extract_string(e, '$.issued_at') AS issued_text
    FROM objects
),
typed AS (SELECT *, (try_strptime(regexp_extract(issued_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(issued_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(substr(regexp_extract(issued_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), 2), ''), '0'), 6, '0') AS BIGINT))) AS issued_at FROM texts)
SELECT source_file, line_no, element_no, doc_id, port_code, doc_text, issued_at
FROM typed
WHERE issued_text IS NULL OR (regexp_matches(issued_text, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND issued_at IS NOT NULL)
"""


def load_notices(lines: DataFrame) -> DataFrame:
    """Port notices: ``doc_id, port_code, doc_text, issued_at`` per record."""
    return load(lines, "port_notices")


# Accepted media catalog records in plain SQL over a view named ``media_lines``.
LOAD_MEDIA_CATALOG_SQL = r"""WITH lines AS (
    SELECT source_file, line_no, raw_line FROM media_lines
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
    SELECT source_file, line_no, element_no,
           json_extract_string(e, '$.file_name') AS file_name,
           json_extract_string(e, '$.file_url') AS file_url,
           json_extract_string(e, '$.file_type') AS file_type,
           json_extract_string(e, '$.size_bytes') AS size_text
    FROM objects
)
SELECT source_file, line_no, element_no, file_name, file_url, file_type, TRY_CAST(size_text AS BIGINT) AS size_bytes
FROM texts
WHERE size_text IS NULL OR (regexp_matches(size_text, '^[+-]?\d+$') AND TRY_CAST(size_text AS BIGINT) IS NOT NULL)
"""


def load_media(lines: DataFrame) -> DataFrame:
    """Media catalog: ``file_name, file_url, file_type, size_bytes`` per record."""
    return load(lines, "media")


# Every refused line or array element of the five loads, restated in plain
# SQL over views named after the line tables (ais_lines, weather_lines,
# schedule_lines, notice_lines, media_lines): the same file, line, array,
# field-count and cast rules, with the same reasons.
LOAD_REJECTS_SQL = r"""SELECT 'ais' AS source, source_file, line_no, element_no, reason FROM (
    WITH lines AS (
        SELECT source_file, line_no, raw_line FROM ais_lines
        WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
    ),
    whole AS (
        SELECT source_file, line_no, CAST(NULL AS INTEGER) AS element_no,
               CASE WHEN NOT json_valid(raw_line) THEN 'unparseable' ELSE 'not_object' END AS reason
        FROM lines
        WHERE NOT json_valid(raw_line) OR json_type(raw_line::JSON) NOT IN ('OBJECT', 'ARRAY')
    ),
    elements AS (
        SELECT source_file, line_no, 0 AS element_no, raw_line::JSON AS e
        FROM lines WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT'
        UNION ALL
        SELECT source_file, line_no, CAST(u.i - 1 AS INTEGER) AS element_no, u.e
        FROM lines,
             LATERAL (SELECT unnest(json_extract(raw_line::JSON, '$[*]')) AS e,
                             generate_subscripts(json_extract(raw_line::JSON, '$[*]'), 1) AS i) u
        WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'ARRAY'
    )
    SELECT * FROM whole
    UNION ALL
    SELECT source_file, line_no, element_no,
           CASE WHEN json_type(e) <> 'OBJECT' THEN 'not_object' ELSE 'bad_value' END AS reason
    FROM elements
    WHERE json_type(e) <> 'OBJECT' OR ((json_extract_string(e, '$.latitude') IS NOT NULL AND NOT regexp_matches(json_extract_string(e, '$.latitude'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(e, '$.longitude') IS NOT NULL AND NOT regexp_matches(json_extract_string(e, '$.longitude'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(e, '$.position_ts') IS NOT NULL AND NOT (regexp_matches(json_extract_string(e, '$.position_ts'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(regexp_extract(json_extract_string(e, '$.position_ts'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(json_extract_string(e, '$.position_ts'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) OR (json_extract_string(e, '$.speed_knots') IS NOT NULL AND NOT regexp_matches(json_extract_string(e, '$.speed_knots'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')))
)
UNION ALL

SELECT 'weather' AS source, source_file, line_no, element_no, reason FROM (
    WITH lines AS (
        SELECT source_file, line_no, raw_line FROM weather_lines
        WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
    ),
    whole AS (
        SELECT source_file, line_no, CAST(NULL AS INTEGER) AS element_no,
               CASE WHEN NOT json_valid(raw_line) THEN 'unparseable' ELSE 'not_object' END AS reason
        FROM lines
        WHERE NOT json_valid(raw_line) OR json_type(raw_line::JSON) NOT IN ('OBJECT', 'ARRAY')
    ),
    elements AS (
        SELECT source_file, line_no, 0 AS element_no, raw_line::JSON AS e
        FROM lines WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT'
        UNION ALL
        SELECT source_file, line_no, CAST(u.i - 1 AS INTEGER) AS element_no, u.e
        FROM lines,
             LATERAL (SELECT unnest(json_extract(raw_line::JSON, '$[*]')) AS e,
                             generate_subscripts(json_extract(raw_line::JSON, '$[*]'), 1) AS i) u
        WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'ARRAY'
    )
    SELECT * FROM whole
    UNION ALL
    SELECT source_file, line_no, element_no,
           CASE WHEN json_type(e) <> 'OBJECT' THEN 'not_object' ELSE 'bad_value' END AS reason
    FROM elements
    WHERE json_type(e) <> 'OBJECT' OR ((json_extract_string(e, '$.observed_at') IS NOT NULL AND NOT (regexp_matches(json_extract_string(e, '$.observed_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(regexp_extract(json_extract_string(e, '$.observed_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(json_extract_string(e, '$.observed_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) OR (json_extract_string(e, '$.wind_speed_knots') IS NOT NULL AND NOT regexp_matches(json_extract_string(e, '$.wind_speed_knots'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(e, '$.wave_height_m') IS NOT NULL AND NOT regexp_matches(json_extract_string(e, '$.wave_height_m'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')))
)
UNION ALL

SELECT 'port_notices' AS source, source_file, line_no, element_no, reason FROM (
    WITH lines AS (
        SELECT source_file, line_no, raw_line FROM notice_lines
        WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
    ),
    whole AS (
        SELECT source_file, line_no, CAST(NULL AS INTEGER) AS element_no,
               CASE WHEN NOT json_valid(raw_line) THEN 'unparseable' ELSE 'not_object' END AS reason
        FROM lines
        WHERE NOT json_valid(raw_line) OR json_type(raw_line::JSON) NOT IN ('OBJECT', 'ARRAY')
    ),
    elements AS (
        SELECT source_file, line_no, 0 AS element_no, raw_line::JSON AS e
        FROM lines WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT'
        UNION ALL
        SELECT source_file, line_no, CAST(u.i - 1 AS INTEGER) AS element_no, u.e
        FROM lines,
             LATERAL (SELECT unnest(json_extract(raw_line::JSON, '$[*]')) AS e,
                             generate_subscripts(json_extract(raw_line::JSON, '$[*]'), 1) AS i) u
        WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'ARRAY'
    )
    SELECT * FROM whole
    UNION ALL
    SELECT source_file, line_no, element_no,
           CASE WHEN json_type(e) <> 'OBJECT' THEN 'not_object' ELSE 'bad_value' END AS reason
    FROM elements
    WHERE json_type(e) <> 'OBJECT' OR ((json_extract_string(e, '$.issued_at') IS NOT NULL AND NOT (regexp_matches(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(regexp_extract(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(json_extract_string(e, '$.issued_at'), '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)))
)
UNION ALL

SELECT 'media' AS source, source_file, line_no, element_no, reason FROM (
    WITH lines AS (
        SELECT source_file, line_no, raw_line FROM media_lines
        WHERE suffix(source_file, '.json') AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
    ),
    whole AS (
        SELECT source_file, line_no, CAST(NULL AS INTEGER) AS element_no,
               CASE WHEN NOT json_valid(raw_line) THEN 'unparseable' ELSE 'not_object' END AS reason
        FROM lines
        WHERE NOT json_valid(raw_line) OR json_type(raw_line::JSON) NOT IN ('OBJECT', 'ARRAY')
    ),
    elements AS (
        SELECT source_file, line_no, 0 AS element_no, raw_line::JSON AS e
        FROM lines WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT'
        UNION ALL
        SELECT source_file, line_no, CAST(u.i - 1 AS INTEGER) AS element_no, u.e
        FROM lines,
             LATERAL (SELECT unnest(json_extract(raw_line::JSON, '$[*]')) AS e,
                             generate_subscripts(json_extract(raw_line::JSON, '$[*]'), 1) AS i) u
        WHERE json_valid(raw_line) AND json_type(raw_line::JSON) = 'ARRAY'
    )
    SELECT * FROM whole
    UNION ALL
    SELECT source_file, line_no, element_no,
           CASE WHEN json_type(e) <> 'OBJECT' THEN 'not_object' ELSE 'bad_value' END AS reason
    FROM elements
    WHERE json_type(e) <> 'OBJECT' OR ((json_extract_string(e, '$.size_bytes') IS NOT NULL AND NOT (regexp_matches(json_extract_string(e, '$.size_bytes'), '^[+-]?\d+$') AND TRY_CAST(json_extract_string(e, '$.size_bytes') AS BIGINT) IS NOT NULL)))
)
UNION ALL

SELECT 'schedules' AS source, source_file, line_no, CAST(NULL AS INTEGER) AS element_no, reason FROM (
    WITH lines AS (
        SELECT source_file, line_no, raw_line FROM schedule_lines
        WHERE suffix(source_file, '.csv') AND line_no <> 1 AND NOT regexp_matches(raw_line, '^[ \t\r\n]*$')
    ),
    tokens AS (
        SELECT source_file, line_no, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS t FROM lines
    ),
    fields AS (
        SELECT source_file, line_no, len(t) AS n,
               list_transform(t, lambda x: CASE WHEN regexp_matches(x, '^"(?s:.*)"$')
                                     THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f
        FROM tokens
    ),
    typed AS (
        SELECT source_file, line_no, n,
               CASE WHEN n = 6 THEN nullif(nullif(f[5], ''), 'NULL') END AS est,
               CASE WHEN n = 6 THEN nullif(nullif(f[6], ''), 'NULL') END AS act
        FROM fields
    )
    SELECT source_file, line_no,
           CASE WHEN n <> 6 THEN 'field_count' ELSE 'bad_value' END AS reason
    FROM typed
    WHERE n <> 6 OR (est IS NOT NULL AND NOT (regexp_matches(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND try_strptime(regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(est, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) OR (act IS NOT NULL AND NOT (regexp_matches(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$') AND try_strptime(regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 1) || ' ' || regexp_extract(act, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
)
"""


def rejects(lines_by_source: dict[str, DataFrame]) -> DataFrame:
    """The quarantine of several sources as one table."""
    parts = [rejected(candidates(lines, source), source) for source, lines in lines_by_source.items()]
    return reduce(DataFrame.unionByName, parts)

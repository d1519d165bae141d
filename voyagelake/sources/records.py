"""Turning landed lines into records, with a reason for every refusal.

JSON lines hold one object, an array of objects (one record per element), or
nothing. CSV lines hold six comma-separated fields, optionally quoted.

Both readers return a single DataFrame in which every candidate record has a
``reason`` column: null for an accepted record, otherwise one of
``unparseable``, ``not_object``, ``bad_value`` or ``field_count``. Callers
split it into the Bronze table and the quarantine, so a bad record never
stops a load and nothing is parsed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelake.functions.parsing import (
    CSV_TIMESTAMP_RE,
    TIMESTAMP,
    Parsed,
    any_invalid,
    json_field,
    json_text,
    parse_text,
)

UNPARSEABLE = "unparseable"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"
FIELD_COUNT = "field_count"


def _first_char(raw: Column) -> Column:
    return F.regexp_extract(raw, r"^[ \t\r\n]*(.)", 1)


def _blank(raw: Column) -> Column:
    return raw.rlike(r"^[ \t\r\n]*$")


# Parsed as the second element of an array whose first is the line, so text
# after the line's JSON value shows: the parser itself stops at the value's end.
_LINE_END = "<end of line>"


def _whole_line_json(raw: Column) -> Column:
    """The line as an array of its value and the end mark; null when it isn't JSON."""
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_LINE_END}"]')))


def json_elements(lines: DataFrame) -> DataFrame:
    """One row per candidate record of line-delimited JSON.

    Columns: ``source_file, line_no, landed_at, element_no, payload, reason``.
    A blank line gives nothing and ``[]`` gives nothing. A line that is not
    JSON, or holds a top-level scalar or null, gives one row with a null
    ``element_no``. An array gives a row per element, and a non-object element
    is refused as ``not_object``. Anything but white space after the line's
    value makes the line ``unparseable``.
    """
    raw = F.col("raw_line")
    # Parse each line once in a projection: generator arguments are not
    # de-duplicated, so referring to the parse there would repeat it.
    staged = lines.where(~_blank(raw)).select(
        "source_file",
        "line_no",
        "landed_at",
        _whole_line_json(raw).alias("_line"),
        _first_char(raw).alias("_first"),
    )
    staged = staged.select(
        "source_file",
        "line_no",
        "landed_at",
        "_first",
        F.when(
            F.try_variant_get("_line", "$[1]", "string") == _LINE_END,
            F.try_variant_get("_line", "$[0]", "variant"),
        ).alias("_parsed"),
        (F.try_variant_get("_line", "$[1]", "string") == _LINE_END).alias("_whole"),
    )
    parsed = F.col("_parsed")
    first = F.col("_first")
    array_items = F.try_variant_get(parsed, "$", "array<variant>")

    def item(element_no: Column, payload: Column, reason: Column) -> Column:
        return F.struct(
            element_no.cast("int").alias("element_no"),
            payload.alias("payload"),
            reason.alias("reason"),
        )

    no_variant = F.lit(None).cast("variant")
    items = (
        F.when(~F.coalesce("_whole", F.lit(False)), F.array(item(F.lit(None), no_variant, F.lit(UNPARSEABLE))))
        .when(first == "{", F.array(item(F.lit(0), parsed, F.lit(None).cast("string"))))
        .when(
            first == "[",
            F.transform(
                array_items,
                lambda e, i: item(
                    i,
                    e,
                    F.when(
                        F.schema_of_variant(e).startswith("OBJECT"), F.lit(None).cast("string")
                    ).otherwise(F.lit(NOT_OBJECT)),
                ),
            ),
        )
        .otherwise(F.array(item(F.lit(None), no_variant, F.lit(NOT_OBJECT))))
    )
    return staged.select("source_file", "line_no", "landed_at", F.inline(items))


def json_records(lines: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Candidate JSON records, refused as ``bad_value`` when a listed field fails its cast.

    ``fields`` lists ``(key, kind)`` pairs that each record must be able to
    type; absent keys and JSON nulls are fine.
    """
    elements = json_elements(lines)
    # Each key's text is extracted once; validity and typed value reuse it.
    texts = elements.select(
        "*", *[json_text(F.col("payload"), key, kind).alias(f"_text_{key}") for key, kind in fields]
    )
    parsed = [parse_text(F.col(f"_text_{key}"), kind) for key, kind in fields]
    reason = F.coalesce(
        F.col("reason"),
        F.when(any_invalid(parsed), F.lit(BAD_VALUE)),
    )
    return texts.withColumn("reason", reason)


def typed_json_columns(payload: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """The listed keys of a JSON record as typed, named columns."""
    return [json_field(payload, key, kind).value.alias(key) for key, kind in fields]


def typed_from_texts(fields: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed columns from the per-key texts that :func:`json_records` extracted."""
    return [parse_text(F.col(f"_text_{key}"), kind).value.alias(key) for key, kind in fields]


# Stands for a comma that separates fields; a control character that text lines don't hold.
_SEPARATOR = "\x1f"


def csv_fields(raw: Column) -> Column:
    """Fields of one CSV line as an array of strings, quotes removed.

    A comma separates fields when an even number of quotes stands before it, so
    fields of any length need no recursive pattern. A doubled quote inside quotes
    is one quote; text after a closing quote keeps the field as written. A field
    that is empty or exactly ``NULL`` after unquoting is null; nothing is trimmed.
    """
    between_quotes = F.transform(
        F.split(raw, '"'),
        lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part),
    )
    tokens = F.split(F.array_join(between_quotes, '"'), _SEPARATOR)

    def unquote(tok: Column) -> Column:
        quoted = tok.rlike(r'(?s)^".*"$')
        body = F.regexp_replace(F.regexp_extract(tok, r'(?s)^"(.*)"$', 1), '""', '"')
        value = F.when(quoted, body).otherwise(tok)
        return F.when((value == "") | (value == "NULL"), F.lit(None).cast("string")).otherwise(value)

    return F.transform(tokens, unquote)


def csv_records(
    lines: DataFrame,
    columns: Sequence[str],
    timestamp_columns: Sequence[str],
) -> DataFrame:
    """Candidate CSV rows: line 1 of each file is a header and blank lines give nothing.

    A line whose field count differs from ``columns`` is refused as
    ``field_count``; one whose present timestamp does not parse, as
    ``bad_value``. Returns the named, typed columns plus ``reason``.
    """
    body = lines.where((F.col("line_no") != 1) & ~_blank(F.col("raw_line")))
    with_fields = body.select(
        "source_file", "line_no", "landed_at", csv_fields(F.col("raw_line")).alias("_fields")
    )
    n = len(columns)
    parsed: dict[str, Parsed] = {}
    out_cols = []
    for i, name in enumerate(columns):
        text = F.when(F.size("_fields") == n, F.col("_fields")[i])
        if name in timestamp_columns:
            p = parse_text(text, TIMESTAMP, CSV_TIMESTAMP_RE)
            parsed[name] = p
            out_cols.append(p.value.alias(name))
        else:
            out_cols.append(text.alias(name))
    reason = (
        F.when(F.size("_fields") != n, F.lit(FIELD_COUNT))
        .when(any_invalid(list(parsed.values())), F.lit(BAD_VALUE))
    )
    return with_fields.select(
        "source_file", "line_no", "landed_at", *out_cols, reason.alias("reason")
    )

"""Text-to-type rules shared by the loads and the Silver flattening.

Every rule is a native Spark expression (regular expression plus ``try_cast``)
so it stays inside whole-stage code generation and never leaves the JVM.

A field of a JSON record is read with :func:`json_field`, which returns the
typed value and whether a present, non-null value failed its cast. Keys are
case-sensitive: ``Wave_Height_M`` is not ``wave_height_m``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. JSON numbers read back as
# text (``51.95``, ``8.0E8``) follow the same rule.
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# How the JSON parser writes numbers that are very large or very small.
SCIENTIFIC_RE = r"^(-?)(\d)\.(\d+)E(-?\d+)$"

# An integer written as text, optionally signed.
INTEGER_RE = r"^[+-]?\d+$"

# Wall-clock timestamp: date, space or 'T', time with up to 6 fraction digits,
# then optionally 'Z' or a +HH:MM / -HH:MM offset that is dropped.
JSON_TIMESTAMP_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"

# CSV timestamps carry no zone suffix.
CSV_TIMESTAMP_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)$"

STRING, DOUBLE, LONG, TIMESTAMP = "string", "double", "long", "timestamp"


class Parsed(NamedTuple):
    """A typed value and a flag that is true when a present value is invalid."""

    value: Column
    invalid: Column


def parse_text(text: Column, kind: str, timestamp_re: str = JSON_TIMESTAMP_RE) -> Parsed:
    """Cast ``text`` to ``kind``; null text is valid and gives null.

    Impossible dates (``2026-02-30``), free text and epoch numbers fail the
    timestamp rule; ``bad`` and ``n/a`` fail the number rules.
    """
    if kind == STRING:
        return Parsed(text, F.lit(False))
    if kind == DOUBLE:
        value = F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))
    elif kind == LONG:
        value = F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))
    elif kind == TIMESTAMP:
        value = F.when(
            text.rlike(timestamp_re),
            F.regexp_replace(text, timestamp_re, "$1 $2").try_cast("timestamp_ntz"),
        )
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return Parsed(value, text.isNotNull() & value.isNull())


def json_text(payload: Column, key: str, kind: str = STRING) -> Column:
    """The value under ``key`` as text; null when the key is missing or JSON null.

    For a string or integer field, a JSON number becomes its decimal digits, all
    of them. A double is read from the number as the parser writes it.
    """
    text = F.try_variant_get(payload, f"$.{key}", "string")
    if kind not in (STRING, LONG):
        return text
    # Large and small numbers come as 2.0E8; a JSON string that looks so stays as it is.
    is_number = F.schema_of_variant(F.try_variant_get(payload, f"$.{key}", "variant")) == "DOUBLE"
    # Such numbers are rare: as a lambda, their rule stays out of the code generated for every field.
    digits = F.get(F.transform(F.array(text), plain_digits), F.lit(0))
    return F.when(text.rlike(SCIENTIFIC_RE) & is_number, digits).otherwise(text)


def plain_digits(text: Column) -> Column:
    """A number like ``-1.25E-7`` written without an exponent: ``-0.000000125``."""
    part = lambda group: F.regexp_extract(text, SCIENTIFIC_RE, group)
    exponent = part(4).try_cast("int")
    fraction = F.when(part(3) == "0", "").otherwise(part(3))
    digits = F.rpad(F.concat(part(2), fraction), F.greatest(exponent + 1, F.length(fraction) + 1), "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(F.substring(digits, F.lit(1), exponent + 1), F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), part(2), fraction)
    return F.concat(part(1), F.when(exponent < 0, small).otherwise(large))


def json_field(payload: Column, key: str, kind: str) -> Parsed:
    """Typed value of one key of a JSON object held in a variant column."""
    return parse_text(json_text(payload, key, kind), kind, JSON_TIMESTAMP_RE)


def any_invalid(parsed: list[Parsed]) -> Column:
    """True when at least one of the parsed fields failed its cast."""
    flags = [p.invalid for p in parsed]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out

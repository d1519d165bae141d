"""Scalar measures of the delay analysis: hours, days, labels and risk scores.

All are native column expressions computed in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_between(start: Column, end: Column) -> Column:
    """Signed count of wall-clock hour boundaries crossed from ``start`` to ``end``.

    08:59 -> 09:01 is 1, 08:00 -> 08:59 is 0 and 00:10 -> 21:50 the day before
    is -3. Works on ``timestamp_ntz`` so no zone or daylight-saving shift
    applies. Null when either side is null.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 24 + (F.hour(end) - F.hour(start)).cast("long")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_of_day(ts: Column) -> Column:
    """Microseconds from midnight to a wall-clock time; no zone applies."""
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.hour(ts).cast("long") * MICROS_PER_HOUR + F.minute(ts).cast("long") * 60_000_000 + seconds


def days_until(ts: Column, as_of: Column) -> Column:
    """Signed calendar days from ``as_of``'s date to ``ts``'s date (negative when past)."""
    return F.datediff(F.to_date(ts), F.to_date(as_of)).cast("long")


def zero_if_null(c: Column) -> Column:
    """A missing measure counts as zero."""
    return F.coalesce(c.cast("double"), F.lit(0.0))


def delay_risk(delay_hours: Column, max_wave_height: Column, port_queue_depth: Column) -> Column:
    """Heuristic delay risk in [0, 1].

    ``delay/48 * 0.5 + wave/10 * 0.3 + depth/20 * 0.2`` with nulls read as 0;
    only the sum is clamped.
    """
    raw = (
        zero_if_null(delay_hours) / 48.0 * 0.5
        + zero_if_null(max_wave_height) / 10.0 * 0.3
        + zero_if_null(port_queue_depth) / 20.0 * 0.2
    )
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))


def weather_risk(avg_wind_speed: Column, max_wave_height: Column) -> Column:
    """Weather severity ``wind/50 * 0.5 + wave/10 * 0.5``, capped at 1, no lower bound."""
    raw = zero_if_null(avg_wind_speed) / 50.0 * 0.5 + zero_if_null(max_wave_height) / 10.0 * 0.5
    return F.least(F.lit(1.0), raw)


def is_delayed(delay_hours: Column) -> Column:
    """1 when the delay is positive, otherwise 0 (a null delay included)."""
    return F.when(delay_hours > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def feature_record(
    days_to_arrival: Column,
    route_historical_delay_avg: Column,
    weather_risk_score: Column,
    port_congestion_index: Column,
) -> Column:
    """The four model features packed into one named record."""
    return F.struct(
        days_to_arrival.alias("days_to_arrival"),
        route_historical_delay_avg.alias("route_historical_delay_avg"),
        weather_risk_score.alias("weather_risk_score"),
        port_congestion_index.alias("port_congestion_index"),
    )

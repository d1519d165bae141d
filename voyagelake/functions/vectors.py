"""Vector expressions: cosine similarity and class-probability lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _sum_squares(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two numeric arrays in double precision.

    Null when either array is null, their lengths differ, an element is null or
    either has zero length (Euclidean norm 0).
    """
    norms = F.sqrt(_sum_squares(a)) * F.sqrt(_sum_squares(b))
    return F.when(
        (F.size(a) == F.size(b)) & (norms > 0),
        _dot(a, b) / norms,
    )


def probability_of(probabilities: Column, label: str) -> Column:
    """One class's probability from a ``map<string, double>``, as a double."""
    return F.try_element_at(probabilities, F.lit(label)).cast("double")

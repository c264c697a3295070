"""Rows made from an integer range, for series and labelled records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_rows(spark: SparkSession, start: int, stop: int, exprs: dict[str, Column] | None = None) -> DataFrame:
    """One row per integer in ``[start, stop)`` as column ``id``, plus ``exprs`` computed from it."""
    rows = spark.range(start, stop)
    return rows.select("id", *[e.alias(name) for name, e in (exprs or {}).items()])


def labelled(prefix: str, c: str | Column = "id") -> Column:
    """Labels such as ``Person_7`` from a whole number."""
    return F.format_string(f"{prefix}_%d", F.col(c) if isinstance(c, str) else c)


def sum_of_square_roots(spark: SparkSession, limit: int) -> float:
    """The sum of the square roots of 1 to ``limit``, computed as one distributed aggregate."""
    return generate_rows(spark, 1, limit + 1).agg(F.sum(F.sqrt("id"))).first()[0]

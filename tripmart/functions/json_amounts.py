"""Totals of JSON objects that map names to amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.strict_json import strict_json

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_object_total(c: str | Column) -> Column:
    """Sum of the numeric values of a JSON object held as text.

    NULL when the text is NULL, is not exactly one JSON object without repeated
    keys, or holds no number;
    values that are not numbers (text, booleans, nulls, nested objects) are
    skipped.
    """
    c = F.col(c) if isinstance(c, str) else c
    obj = F.try_variant_get(strict_json(c), "$", "map<string,variant>")
    numbers = F.filter(F.map_values(obj), lambda v: F.schema_of_variant(v).rlike(_NUMERIC))
    values = F.transform(numbers, lambda v: F.variant_get(v, "$", "double"))
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, b: a + b))


def two_decimals(c: str | Column) -> Column:
    """The value rounded half away from zero and written with exactly two decimals."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string("%.2f", F.round(c, 2)))

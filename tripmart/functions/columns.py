"""Column expressions shared by the models and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"
NULL_MARKER = "_null_"

# Payment type codes and their labels; anything else, NULL included, is 'EMPTY'.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_OTHER = "EMPTY"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_to_long(c: str | Column) -> Column:
    """Round half away from zero to a whole number; NULL, NaN or out of range give NULL."""
    return F.round(_col(c)).try_cast("bigint")


def truncate_to_int(c: str | Column) -> Column:
    """Truncate toward zero to an int; NULL, NaN or out of range give NULL."""
    return _col(c).try_cast("int")


def to_money(c: str | Column) -> Column:
    """Exact decimal(38,9) money or distance; NaN becomes NULL."""
    return _col(c).try_cast(MONEY)


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values joined by '-', with a marker for NULL.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss.SSSSSS`` so that the key keeps
    microseconds; whole numbers are written in decimal.
    """
    parts = []
    for c in cols:
        c = _col(c)
        parts.append(F.coalesce(c.cast("string"), F.lit(NULL_MARKER)))
    return F.md5(F.concat_ws("-", *parts))


def timestamp_text(c: str | Column) -> Column:
    """A timestamp written with microseconds."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def payment_type_label(c: str | Column) -> Column:
    """Label of a whole-number payment type code."""
    c = _col(c)
    expr = None
    for code, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(c == code, F.lit(label))
    return expr.otherwise(F.lit(PAYMENT_TYPE_OTHER))


def month_start(c: str | Column) -> Column:
    """Midnight of the first day of the month, as a zoneless timestamp."""
    return F.date_trunc("month", _col(c)).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """Start of the hour, as a zoneless timestamp."""
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")


def positive(c: str | Column) -> Column:
    """True when the value is above zero; NULL and NaN give False."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def plain_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double: their sum divided by their count."""
    c = _col(c)
    return (F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))).cast("double")

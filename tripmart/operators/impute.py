"""Fill missing values with each column's exact upper median.

The upper median of n values is the element at 0-based position floor(n/2)
of the ascending sort; for 1, 2, 3, 4 it is 3. NULL and NaN are missing.

Sorting a whole column into one task does not scale, so the median is searched
by counting. Each pass over the data cuts the range in which a column's median
lies into ``BINS`` parts and counts the values in each; only the part
that holds the median is cut again, from its least to its greatest value, until
these are equal. All columns share each pass, tasks count before they send
anything, and the driver sees one row for each part, however many values there are.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
LARGEST = sys.float_info.max


def _present(c: str) -> Column:
    return F.when(~F.isnan(F.col(c).cast("double")), F.col(c))


def _scaled(value: Column) -> Column:
    """A number that grows with the value's order of magnitude, falling below zero for negative values."""
    return F.when(value == 0, F.lit(0.0)).otherwise(F.signum(value) * (F.log(F.abs(value)) + 746))  # the smallest number's logarithm is -744.4


def _bin(value: Column, least: float, greatest: float) -> Column:
    """Which part of the range from ``least`` to ``greatest`` a value lies in; NULL outside it.

    A range over several orders of magnitude is cut by these, so that few passes reach any value.
    """
    inside = (value >= least) & (value <= greatest)
    low, high, value = (F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) for x in (F.lit(least), F.lit(greatest), value))
    if not 0 < 2 * least > greatest and not 0 > 2 * greatest > least:
        low, high, value = map(_scaled, (low, high, value))
    return F.when(inside, F.least(F.floor((value - low) / (high - low) * BINS), F.lit(BINS - 1)).cast("int"))


def upper_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """The exact upper median of each column; ``None`` for a column with no values."""
    value = {c: _present(c).cast("double") for c in cols}
    found = df.agg(*[f(value[c]).alias(f"{name}_{i}") for i, c in enumerate(cols) for name, f in (("n", F.count), ("least", F.min), ("greatest", F.max))]).first()
    # For each column the position among the values between the two bounds.
    scope = {c: (found[f"n_{i}"] // 2, found[f"least_{i}"], found[f"greatest_{i}"]) for i, c in enumerate(cols)}
    while open_columns := [c for c, (_, least, greatest) in scope.items() if least != greatest]:
        parts = [F.struct(F.lit(c).alias("column"), value[c].alias("value"), _bin(value[c], *scope[c][1:]).alias("bin")) for c in open_columns]
        inside = df.select(F.inline(F.array(*parts))).filter("bin IS NOT NULL")
        counts = inside.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("greatest"))
        for row in sorted(counts.collect()):
            position = scope[row["column"]][0]
            if row["column"] in open_columns:
                if position < row["n"]:
                    open_columns.remove(row["column"])
                    scope[row["column"]] = position, row["least"], row["greatest"]
                else:
                    scope[row["column"]] = position - row["n"], None, None
    return {c: least for c, (_, least, _) in scope.items()}


def impute_upper_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace missing values of ``cols`` by each column's upper median."""
    medians = upper_medians(df, cols)
    filled = []
    for c in df.columns:
        if c in medians:
            m = medians[c]
            target = dict(df.dtypes)[c]
            value = F.lit(m).cast(target) if m is not None else F.lit(None).cast(target)
            filled.append(F.coalesce(_present(c), value).alias(c))
        else:
            filled.append(F.col(c))
    return df.select(*filled)

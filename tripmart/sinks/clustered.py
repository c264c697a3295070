"""Parquet files clustered by several columns at once.

Sorting by one column and then another lets only filters on the first skip
data. Here each column's values are cut into parts of about equal row counts,
and the bits of the part numbers take turns in one sort key. Rows that are near
each other in every column then share a file, so the minimum and maximum that
Parquet keeps per row group are narrow for each of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 6  # of each column's part number
ROWS_PER_FILE = 1_000_000


def with_interleaved_key(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``df`` with a whole number ``key`` that interleaves the part numbers of ``cols``, the first column's bits leading.

    Columns hold numbers, dates or times. The cuts between parts are approximate
    quantiles, 63 for each column. A missing value falls in the first part.
    """
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = df.agg(*[F.percentile_approx(c, shares).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    parts = []
    for i, c in enumerate(cols):
        part = F.lit(0).cast("long")
        for cut in sorted(set(cuts[i] or [])):
            part = part + F.coalesce(F.col(c) >= F.lit(cut), F.lit(False)).cast("long")
        parts.append(part.alias(f"__part{i}"))
    bits = F.lit(0).cast("long")
    for i in range(len(cols)):
        for bit in range(BITS):
            place = bit * len(cols) + len(cols) - 1 - i
            bits = bits + F.shiftleft(F.getbit(F.col(f"__part{i}"), F.lit(bit)).cast("long"), place)
    return df.select("*", *parts).select(*df.columns, bits.alias(key))


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with files of about ``rows_per_file`` rows, clustered by ``cols``.

    Rows with equal keys are told apart by a hash of the whole row, so a
    combination of values that many rows share fills several files, not one task.
    """
    files = max(1, -(-df.count() // rows_per_file))
    keyed = with_interleaved_key(df, cols, "__key").withColumn("__row", F.xxhash64(*df.columns))
    placed = keyed.repartitionByRange(files, "__key", "__row").sortWithinPartitions("__key", "__row")
    placed.drop("__key", "__row").write.mode("overwrite").parquet(path)

"""Ranks within groups of any size, without one task per group.

A plain ``row_number`` over a group sorts the whole group in one task. Here
each group is cut into buckets by a spread value in [0, 1), every bucket is
ranked on its own, and a table of bucket sizes gives each bucket its start.
Everything follows from the rows' values, so a task that is run again gives
its rows the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = float(1 << 53)


def seeded_unit(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that the seed and the columns' values decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") / F.lit(UNIT)


def bucket_count(df: DataFrame, rows: int, rows_per_bucket: int = 50_000) -> int:
    """Buckets so that none is large and every shuffle partition has work."""
    return max(rows // rows_per_bucket + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_in_groups(df: DataFrame, groups: Sequence[str], spread: str, ties: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Add ``name``: the rank from 0 within ``groups`` by ``spread``, then ``ties``.

    ``spread`` holds values in [0, 1); ranks are whole and without gaps. Null
    group values form one group.
    """
    cut = df.withColumn("__bucket", F.least(F.floor(F.col(spread) * buckets), F.lit(buckets - 1)).cast("int"))
    sizes = cut.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col("__bucket").alias("__start_bucket"),
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"),
    )
    on = F.col("__bucket") == F.col("__start_bucket")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy(*groups, "__bucket").orderBy(spread, *ties)
    ranked = cut.withColumn("__place", F.row_number().over(within) - 1)
    return ranked.join(starts, on).withColumn(name, F.col("__start") + F.col("__place")).select(*df.columns, name)

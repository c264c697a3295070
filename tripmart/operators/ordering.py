"""Global row numbering without a global window.

A window with no partition sorts every row in one task. Instead the rows are
range-partitioned and sorted within each partition, each row takes its
position inside its partition, and a tiny table of partition sizes gives each
partition's starting offset. The partition-local numbers are cut from their
lineage by a checkpoint in the shared checkpoint folder, so the sizes and the
final numbers come from the same rows even if an executor is lost between the
two passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# More partitions than this are joined to their offsets without broadcast.
OFFSET_BROADCAST_LIMIT = 1_000_000


def add_row_index(df: DataFrame, order_by: Sequence[Column], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_by`` order, as column ``name`` placed first."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    local = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        (F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33))).alias("__pos"),
    ).checkpoint(eager=True)
    sizes = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__start"),
    ).fillna(0, subset=["__start"])
    if offsets.count() <= OFFSET_BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    out = local.join(offsets, "__part").withColumn(name, (F.col("__start") + F.col("__pos")).cast("bigint"))
    return out.select(name, *df.columns)


def nth_row(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The ``n``-th row (from 1) in ``order_by`` order; each task keeps only its best ``n`` rows."""
    return df.orderBy(*order_by).offset(n - 1).limit(1)

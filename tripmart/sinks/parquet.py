"""Parquet sinks: plain overwrite, a fixed number of files, and folders keyed by columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.relational import broadcast_if_small

# A larger index of folders, or of their parts, is joined without broadcast.
FOLDER_BROADCAST_LIMIT = 1_000_000


def spread_into_slots(df: DataFrame, folder_cols: Sequence[str], files: int) -> DataFrame:
    """Repartition so that each folder's rows fill exactly ``min(files, rows)`` tasks.

    Every folder (a distinct value of ``folder_cols``, NULL included; the whole
    frame when there are none) gets ``files`` slots of its own. Its rows are
    numbered, and a row's slot is its number modulo ``files``, so a hot folder
    is spread evenly over all its slots.

    The rows are sorted by folder within each task and kept in a reliable
    checkpoint. A row's number is then its place in the task's run of that
    folder plus the rows that earlier tasks hold, which a small table of runs
    gives; a lost executor cannot change it.
    """
    folder_cols = list(folder_cols)
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ordered = df.sortWithinPartitions(*folder_cols) if folder_cols else df
    kept = ordered.select("*", F.spark_partition_id().alias("__part"), place.alias("__place")).checkpoint()
    runs = kept.groupBy("__part", *folder_cols).agg(F.count(F.lit(1)).alias("__rows"), F.min("__place").alias("__first"))
    folders = runs.groupBy(*folder_cols).agg(F.sum("__rows").alias("__total"))
    folders = folders.withColumn("__folder", F.row_number().over(Window.orderBy(*folder_cols or ["__total"])) - 1).drop("__total")
    folders = folders.select(*[F.col(c).alias(f"__{c}") for c in folder_cols], "__folder").checkpoint()
    of_folder = F.lit(True)
    for c in folder_cols:
        of_folder = of_folder & F.col(c).eqNullSafe(F.col(f"__{c}"))
    earlier = Window.partitionBy("__folder").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        runs.join(broadcast_if_small(folders, FOLDER_BROADCAST_LIMIT), of_folder)
        .withColumn("__shift", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first"))
        .select(F.col("__part").alias("__run_part"), *[f"__{c}" for c in folder_cols], "__folder", "__shift")
        .checkpoint()
    )
    numbered = kept.join(broadcast_if_small(runs, FOLDER_BROADCAST_LIMIT), (F.col("__part") == F.col("__run_part")) & of_folder)
    slot = F.col("__folder") * files + F.pmod(F.col("__place") + F.col("__shift"), F.lit(files))
    return numbered.repartitionById(max(1, folders.count() * files), slot.cast("int")).select(*df.columns)


def write_files(df: DataFrame, path: str, files: int) -> None:
    """Overwrite ``path`` with exactly ``min(files, rows)`` Parquet files."""
    spread_into_slots(df, [], files).write.mode("overwrite").parquet(path)


def write_files_per_folder(
    df: DataFrame, path: str, folder_cols: Sequence[str], files: int, dynamic: bool = False
) -> None:
    """Write one folder per value of ``folder_cols`` holding ``min(files, rows)`` files.

    With ``dynamic``, only the folders present in ``df`` are replaced; others keep their rows.
    """
    writer = spread_into_slots(df, folder_cols, files).write.mode("overwrite").partitionBy(*folder_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], dynamic: bool = False) -> None:
    """Write one folder per value of ``cols``.

    The rebalance hint shuffles rows by folder, and adaptive execution splits a
    hot folder over several tasks and merges small ones, so files stay near
    the advisory size whatever the skew.

    With ``dynamic``, only the folders present in ``df`` are replaced.
    """
    writer = df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)

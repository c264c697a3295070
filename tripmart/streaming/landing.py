"""Streams that land raw trip files, ride lines and ride status changes.

Every stream keeps its progress in a checkpoint folder and runs with an
``availableNow`` trigger: it processes what has arrived, in bounded
micro-batches, and stops. Running it again resumes after the last committed
batch, so a stop at any point neither loses nor repeats input:

* trip files land through the Parquet file sink, whose metadata log makes each
  micro-batch's files visible exactly once;
* ride lines are written by ``foreachBatch`` to a folder for each stream and
  batch, so replaying a batch rewrites its own output, and another stream, or
  the same one after its checkpoint was reset, writes beside it;
* ride status changes are merged, which changes nothing when repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.periods import file_month, file_year
from tripmart.operators.loading import TableStore
from tripmart.operators.relational import broadcast_if_small
from tripmart.plans.documents import RideLoader
from tripmart.plans.ingest import ride_lines

BROADCAST_PARTS = 100_000
BATCH_BYTES = 256 << 20  # of ride lines in a micro-batch


def _run(query_writer) -> None:
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_folder(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Where a micro-batch's output goes below its target: batch ids start again in every stream, so the stream's own id comes first."""
    stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
    return f"stream={stream}/batch={batch_id}"


def land_trip_files_stream(
    spark: SparkSession, incoming: str, schema_ddl: str | StructType, lake_root: str, service: str, checkpoint: str, files_per_batch: int = 1
) -> str:
    """Land raw monthly files as they arrive under ``<lake>/<service>/year=/month=`` by file month."""
    stream = (
        spark.readStream.schema(schema_ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(incoming)
    )
    dated = stream.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))
    path = f"{lake_root.rstrip('/')}/{service}"
    _run(
        dated.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
    )
    return path


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, counted from 1 within each file, to lines that several tasks read.

    ``lines`` comes straight from the scan, with ``file_name``, ``block`` (the
    byte of the file at which the task's part starts) and ``line``. Lines are
    numbered in their order within a part; a table of part sizes, one row for
    each part, moves them to their place in the file.
    """
    # Kept in the shared checkpoint folder: both passes must see the same positions.
    placed = lines.withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("file_name", "block").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    shifts = parts.select("file_name", "block", (F.coalesce(F.sum("__lines").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    numbered = placed.join(broadcast_if_small(shifts, BROADCAST_PARTS), ["file_name", "block"])
    return numbered.select("file_name", (F.col("__at") + F.col("__shift")).alias("line_no"), "line")


def stream_ride_lines(spark: SparkSession, incoming: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Load JSON Lines ride files as they arrive into ``<target>/records`` and
    ``<target>/quarantine``, one folder per micro-batch.

    A micro-batch takes files up to ``BATCH_BYTES``, or one larger file, so many
    small files don't cost a batch each; ``files_per_batch`` bounds their number instead.
    """
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option(*bound)
        .load(incoming)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = ride_lines(number_lines(batch))
        folder = batch_folder(spark, checkpoint, batch_id)
        records.write.mode("overwrite").parquet(f"{target}/records/{folder}")
        quarantine.write.mode("overwrite").parquet(f"{target}/quarantine/{folder}")

    _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_stream_output(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written in folders for each stream and batch, without those columns."""
    return spark.read.parquet(folder).drop("stream", "batch")


def stream_ride_merges(
    spark: SparkSession, incoming: str, schema_ddl: str | StructType, store: TableStore, checkpoint: str
) -> RideLoader:
    """Merge ride document batches into the rides tables as they arrive, one file per micro-batch.

    A merge replaces a ride only by an equal or newer version, so a batch that
    is replayed, or loaded again after the checkpoint was reset, changes nothing.
    """
    loader = RideLoader(store)
    stream = spark.readStream.schema(schema_ddl).option("maxFilesPerTrigger", 1).parquet(incoming)
    _run(stream.writeStream.foreachBatch(lambda batch, _: loader.merge(batch)).option("checkpointLocation", checkpoint))
    return loader

"""The trip lake: monthly landing, file listing, date partitions and pruning.

Raw trip files land in a folder per service, year and month, where year and
month come from the file's name and never from the rows, so a stray pickup
date never moves a row into another month's folder. Landing a month again
replaces only that month (dynamic partition overwrite).

Green trips are also stored partitioned by pickup date and sorted by pickup
location inside each partition, so a date-bounded query reads only its dates'
folders and the location statistics of each file stay tight.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.periods import file_month, file_year
from tripmart.sinks.clustered import write_clustered
from tripmart.sinks.parquet import write_partitioned
from tripmart.sinks.warehouse import create_database, register_external_table, repoint_table
from tripmart.sources.lake import list_data_files

PICKUP_COLUMNS = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime", "fhvhv": "pickup_datetime"}
SERVICE_TABLES = {"green": "green_trips", "yellow": "yellow_trips"}

RANGE_LO = "2022-06-01 00:00:00"
RANGE_HI = "2022-06-30 00:00:00"


def land_months(raw: DataFrame, lake_root: str, service: str) -> str:
    """Land raw rows, unchanged, in ``<lake>/<service>/year=YYYY/month=M`` by their file's month.

    Only the months present in ``raw`` are replaced; other months keep their files.
    """
    path = f"{lake_root.rstrip('/')}/{service}"
    dated = raw.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))
    write_partitioned(dated, path, ["year", "month"], dynamic=True)
    return path


def landed_summary(spark: SparkSession, lake_root: str, services: list[str]) -> DataFrame:
    """Rows, first and last pickup per landed service, year and month."""
    out = None
    for service in services:
        landed = spark.read.parquet(f"{lake_root.rstrip('/')}/{service}")
        part = landed.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(PICKUP_COLUMNS[service]).alias("min_pickup"),
            F.max(PICKUP_COLUMNS[service]).alias("max_pickup"),
        ).select(F.lit(service).alias("service"), F.col("year").cast("int"), F.col("month").cast("int"), "row_count", "min_pickup", "max_pickup")
        out = part if out is None else out.unionByName(part)
    return out


class TripLake:
    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = session.prepare(spark)
        self.tables_dir = tables_dir
        self.root = (root or session.run_folder(spark, "trip-lake")).rstrip("/")

    def raw(self, service: str) -> DataFrame:
        return session.read_table(self.spark, self.tables_dir, SERVICE_TABLES[service])

    def backfill(self) -> DataFrame:
        for service in SERVICE_TABLES:
            land_months(self.raw(service), self.root, service)
        return landed_summary(self.spark, self.root, list(SERVICE_TABLES))

    def files(self) -> DataFrame:
        out = None
        for service in SERVICE_TABLES:
            part = list_data_files(self.spark, f"{self.root}/{service}").select(
                "path", "bytes", F.lit(service).alias("service"), F.col("year").cast("int"), F.col("month").cast("int"), "row_count"
            )
            out = part if out is None else out.unionByName(part)
        return out


def run_lake_backfill_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw green and yellow trips by service and file month; summarise each landed month."""
    return TripLake(spark, tables_dir).backfill()


def run_lake_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data file of the landed lake with its size and row count."""
    lake = TripLake(spark, tables_dir)
    lake.backfill()
    return lake.files()


def partition_and_cluster(
    df: DataFrame, path: str, ts_col: str, date_col: str, cluster_by: list[str], table: str | None = None
) -> None:
    """Store ``df`` with one folder per calendar date of ``ts_col``, rows sorted by
    ``cluster_by`` inside each file. The rebalance hint lets a hot date spread
    over several tasks instead of one.

    With ``table`` (``database.name``), the write also registers the table and
    its partitions in the catalog, so later queries prune dates from the
    catalog without listing every folder.
    """
    dated = df.withColumn(date_col, F.to_date(ts_col))
    writer = (
        dated.hint("rebalance", date_col)
        .sortWithinPartitions(date_col, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .format("parquet")
        .option("path", path)
    )
    if table:
        writer.saveAsTable(table)
    else:
        writer.save()


class DatePartitionedGreen:
    """Green trips stored by pickup date and clustered by pickup location."""

    table = "green_trips_by_date_clustered"

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = session.prepare(spark)
        self.tables_dir = tables_dir
        self.root = (root or session.run_folder(spark, "green-by-date")).rstrip("/")
        self.path = f"{self.root}/{self.table}"
        self.database = session.database(spark)

    def plain(self) -> DataFrame:
        return session.read_table(self.spark, self.tables_dir, "green_trips")

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.table}`"

    def store(self) -> DataFrame:
        """Write a new version in full, then give it the table's name."""
        create_database(self.spark, self.database)
        version = f"v_{uuid.uuid4().hex[:12]}"
        written = f"{self.table}_{version}"
        partition_and_cluster(
            self.plain(), f"{self.path}/{version}", "lpep_pickup_datetime", "pickup_date", ["PULocationID"], table=f"`{self.database}`.`{written}`"
        )
        repoint_table(self.spark, self.database, written, self.table)
        return self.partitioned()

    def partitioned(self) -> DataFrame:
        return self.spark.table(self.qualified)


def pickups_in_range(
    df: DataFrame, lo: str, hi: str, date_col: str | None = None, whole_days: bool = False, ts_col: str = "lpep_pickup_datetime"
) -> DataFrame:
    """Rows picked up between ``lo`` and ``hi``, both inclusive, as SQL ``BETWEEN`` on those
    literals: a ``hi`` of midnight leaves out the rest of that day. With ``whole_days``,
    every time on ``hi``'s date counts. On a date-partitioned table the same bounds on the
    date column let Spark read only those folders."""
    ts = F.col(ts_col)
    upper = (
        ts < F.date_add(F.lit(hi[:10]).cast("date"), 1).cast("timestamp_ntz")
        if whole_days
        else ts <= F.lit(hi).cast("timestamp_ntz")
    )
    cond = (ts >= F.lit(lo).cast("timestamp_ntz")) & upper
    if date_col:
        cond = cond & F.col(date_col).between(F.lit(lo[:10]).cast("date"), F.lit(hi[:10]).cast("date"))
    return df.filter(cond)


def run_green_trips_by_date_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store green trips by pickup date, clustered by pickup location; trips and zones per date."""
    table = DatePartitionedGreen(spark, tables_dir).store()
    return table.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("PULocationID").alias("pickup_zones")
    )


def run_yellow_trip_files_by_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store yellow trips clustered by pickup and drop-off zone together; the zones that each file spans.

    A query for one zone, at either end of the trip, opens only the files whose span holds it.
    """
    path = f"{session.run_folder(session.prepare(spark), 'yellow-by-zones')}/yellow_trips"
    write_clustered(session.read_table(spark, tables_dir, "yellow_trips"), path, ["PULocationID", "DOLocationID"])
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("PULocationID").alias("first_pickup_zone"),
        F.max("PULocationID").alias("last_pickup_zone"),
        F.min("DOLocationID").alias("first_dropoff_zone"),
        F.max("DOLocationID").alias("last_dropoff_zone"),
    )


def run_distinct_pickup_zones_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct June pickup locations on the plain and on the date-partitioned green table."""
    job = DatePartitionedGreen(spark, tables_dir)
    job.store()
    plain = pickups_in_range(job.plain(), RANGE_LO, RANGE_HI)
    parted = pickups_in_range(job.partitioned(), RANGE_LO, RANGE_HI, "pickup_date")
    count = F.count_distinct("PULocationID").alias("distinct_pickup_zones")
    return plain.agg(count).select(F.lit("plain").alias("source"), "distinct_pickup_zones").unionByName(
        parted.agg(count).select(F.lit("partitioned").alias("source"), "distinct_pickup_zones")
    )


def scanned_files(df: DataFrame) -> DataFrame:
    """Files, bytes and rows that a scan opens: the data files behind ``df`` and their rows.

    Rows per file are counted first, so the second aggregate sees one row per file."""
    per_file = df.groupBy(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_scanned"),
    )


def run_pruned_scan_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and rows the June distinct-pickup query opens on the plain and on
    the date-partitioned green table, with the answer each gives.

    The partitioned scan opens only June's date folders; the plain scan opens
    every file. On tiny tables the footers of many small date files can
    outweigh one plain file, so rows scanned is reported beside bytes."""
    job = DatePartitionedGreen(spark, tables_dir)
    job.store()
    parts = []
    for source, df, date_col in [("plain", job.plain(), None), ("partitioned", job.partitioned(), "pickup_date")]:
        if date_col:
            opened = df.filter(F.col(date_col).between(F.lit(RANGE_LO[:10]).cast("date"), F.lit(RANGE_HI[:10]).cast("date")))
        else:
            opened = df
        answer = pickups_in_range(df, RANGE_LO, RANGE_HI, date_col).agg(F.count_distinct("PULocationID").alias("distinct_pickup_zones"))
        parts.append(scanned_files(opened).withColumn("source", F.lit(source)))
        parts.append(answer.withColumn("source", F.lit(source)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return rows.groupBy("source").agg(
        F.max("files").alias("files"),
        F.max("bytes").alias("bytes"),
        F.max("rows_scanned").alias("rows_scanned"),
        F.max("distinct_pickup_zones").alias("distinct_pickup_zones"),
    )


def ingest_monthly_files(
    spark: SparkSession,
    source_folder: str,
    pattern: str,
    lake_root: str,
    service: str,
    database: str,
    table: str,
) -> DataFrame:
    """Land the monthly files matching ``pattern``, list them, create the dataset if
    absent and register an external table over the landed files.

    Returns the rows per landed source file, read through the external table.
    """
    raw = spark.read.option("pathGlobFilter", pattern).parquet(source_folder)
    path = land_months(raw, lake_root, service)
    list_data_files(spark, path).count()
    create_database(spark, database)
    external = register_external_table(spark, database, table, path)
    return external.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def external_file_counts(spark: SparkSession, folder: str, pattern: str, database: str, table: str) -> DataFrame:
    """Register the files of ``folder`` matching ``pattern`` as a table, copying nothing,
    and count its rows per source file."""
    external = register_external_table(spark, database, table, folder, glob=pattern)
    return external.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


LAKE_BACKFILL_BY_MONTH_SQL = """
SELECT 'green' AS service, CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month,
       COUNT(*) AS row_count, MIN(lpep_pickup_datetime) AS min_pickup, MAX(lpep_pickup_datetime) AS max_pickup
FROM green_trips GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})', 2) AS INTEGER),
       COUNT(*), MIN(tpep_pickup_datetime), MAX(tpep_pickup_datetime)
FROM yellow_trips GROUP BY 1, 2, 3
"""

GREEN_TRIPS_BY_DATE_CLUSTERED_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips, COUNT(DISTINCT PULocationID) AS pickup_zones
FROM green_trips GROUP BY 1
"""

DISTINCT_PICKUP_ZONES_IN_RANGE_SQL = f"""
WITH n AS (
  SELECT COUNT(DISTINCT PULocationID) AS distinct_pickup_zones FROM green_trips
  WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '{RANGE_LO}' AND TIMESTAMP '{RANGE_HI}'
)
SELECT 'plain' AS source, distinct_pickup_zones FROM n
UNION ALL SELECT 'partitioned', distinct_pickup_zones FROM n
"""

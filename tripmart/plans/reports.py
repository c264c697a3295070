"""Batch revenue reports over the stacked green and yellow trips.

Monthly files of both services drift in their column types; each service is
conformed to one schema, the two are stacked on their shared columns, and
three reports are computed and stored:

* monthly revenue per pickup location id, month and service (one file);
* hourly revenue and trip count per pickup zone, per service (twenty files);
* the two hourly reports side by side, joined after aggregation.

Report folders are siblings under one root, so writing one never removes another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.columns import hour_start, month_start, truncate_to_int
from tripmart.functions.periods import file_month, file_year
from tripmart.operators.relational import union_common_columns
from tripmart.sinks.parquet import write_files, write_files_per_folder, write_partitioned

TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}

# Target types of the stacked trips; other shared columns keep their own.
CONFORMED_TYPES = {
    "VendorID": "int",
    "RatecodeID": "int",
    "PULocationID": "int",
    "DOLocationID": "int",
    "passenger_count": "int",
    "payment_type": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Columns of both services' stored monthly files.
CONFORMED_MONTH_COLUMNS = [
    "service_type",
    "VendorID",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "airport_fee",
    "source_file",
]

REPORT_MONEY = [
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]

HOURLY_SINCE = "2022-01-01 00:00:00"
HOURLY_FILES = 20
MONTHLY_FILES = 1
CONFORMED_FILES_PER_MONTH = 4


def conform(df: DataFrame, types: Mapping[str, str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns and cast them by name to fixed types in one projection.

    Whole-number targets truncate toward zero; NULL, NaN and out-of-range
    values give NULL, so a file whose ids arrive as doubles conforms to the
    same schema as one with integers.
    """
    renames = dict(renames or {})
    cols = []
    for c in df.columns:
        name = renames.get(c, c)
        target = types.get(name)
        if target in ("int", "bigint"):
            cols.append(truncate_to_int(F.col(c)).cast(target).alias(name))
        elif target:
            cols.append(F.col(c).cast(target).alias(name))
        else:
            cols.append(F.col(c).alias(name))
    return df.select(*cols)


def conform_service(raw: DataFrame, service: str) -> DataFrame:
    pickup, dropoff = TIME_COLUMNS[service]
    return conform(raw, CONFORMED_TYPES, {pickup: "pickup_datetime", dropoff: "dropoff_datetime"})


def read_conformed(spark: SparkSession, paths: list[str], service: str) -> DataFrame:
    """Read monthly files whose column types differ as one table.

    Files of equal schema are read together, so the plan grows with the number
    of schemas and not with the number of months.
    """
    by_schema: dict[str, list[str]] = {}
    for path in paths:
        by_schema.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    out = None
    for same in by_schema.values():
        part = conform_service(spark.read.parquet(*same), service)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def conform_months(spark: SparkSession, files: Mapping[str, list[str]], lake: str) -> DataFrame:
    """Store each service's monthly ``files`` with one schema, by service and file month; return the stored trips.

    Columns that a service lacks are NULL in its rows.
    """
    stacked = None
    for service, paths in files.items():
        trips = read_conformed(spark, paths, service).withColumn("service_type", F.lit(service))
        stacked = trips if stacked is None else stacked.unionByName(trips, allowMissingColumns=True)
    dated = stacked.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))
    write_partitioned(dated, lake, ["service_type", "year", "month"])
    return spark.read.parquet(lake).select(*CONFORMED_MONTH_COLUMNS)


def union_trip_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack conformed green and yellow trips on their shared columns, tagged by service."""
    return union_common_columns(
        {"green": conform_service(green, "green"), "yellow": conform_service(yellow, "yellow")},
        "service_type",
    )


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per pickup location id, month and service."""
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(c).alias(f"revenue_monthly_{name}") for name, c in REPORT_MONEY],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def hourly_revenue(trips: DataFrame, since: str = HOURLY_SINCE) -> DataFrame:
    """Revenue and trip count per pickup hour and zone, from ``since`` on."""
    return (
        trips.filter(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
        .groupBy(hour_start("pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def hourly_side_by_side(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Full outer join of two hourly reports on (hour, zone); a missing side stays NULL."""
    g = green.select("hour", "zone", F.col("amount").alias("green_amount"), F.col("number_records").alias("green_number_records"))
    y = yellow.select("hour", "zone", F.col("amount").alias("yellow_amount"), F.col("number_records").alias("yellow_number_records"))
    return g.join(y, ["hour", "zone"], "full_outer").select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records"
    )


class BatchReports:
    """The batch report job: conformed trips and the reports, stored under one root."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = session.prepare(spark)
        self.tables_dir = tables_dir
        self._root = root.rstrip("/") if root else None
        self._conformed: str | None = None

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = session.run_folder(self.spark, "batch-reports")
        return self._root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def trips(self) -> DataFrame:
        """The stacked trips: the stored ones once written, so that each raw table is read once."""
        if self._conformed:
            return self.spark.read.parquet(self._conformed).drop("year", "month").withColumnRenamed("service", "service_type")
        green = session.read_table(self.spark, self.tables_dir, "green_trips")
        yellow = session.read_table(self.spark, self.tables_dir, "yellow_trips")
        return union_trip_services(green, yellow)

    def service_trips(self, service: str) -> DataFrame:
        if self._conformed:
            return self.trips().filter(F.col("service_type") == service)
        raw = session.read_table(self.spark, self.tables_dir, f"{service}_trips")
        return conform_service(raw, service).withColumn("service_type", F.lit(service))

    def write_conformed(self) -> str:
        """Conformed trips filed by service and the year and month of their source file."""
        trips = self.trips().withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))
        path = self.path("trips")
        write_files_per_folder(
            trips.withColumnRenamed("service_type", "service"),
            path,
            ["service", "year", "month"],
            CONFORMED_FILES_PER_MONTH,
        )
        self._conformed = path
        return path

    def write_monthly(self) -> str:
        path = self.path("reports/monthly_location_revenue")
        write_files(monthly_location_revenue(self.trips()), path, MONTHLY_FILES)
        return path

    def write_hourly(self, service: str) -> str:
        path = self.path(f"reports/hourly_{service}_revenue")
        write_files(hourly_revenue(self.service_trips(service)), path, HOURLY_FILES)
        return path

    def write_joined(self) -> str:
        green = self.spark.read.parquet(self.write_hourly("green"))
        yellow = self.spark.read.parquet(self.write_hourly("yellow"))
        path = self.path("reports/hourly_revenue_green_vs_yellow")
        write_files(hourly_side_by_side(green, yellow), path, HOURLY_FILES)
        return path

    def run(self) -> DataFrame:
        self.write_conformed()
        self.write_monthly()
        return self.spark.read.parquet(self.write_joined())


def run_union_trip_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and yellow trips conformed and stacked on their shared columns."""
    return BatchReports(spark, tables_dir).trips()


def run_trips_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stacked trips per service."""
    return BatchReports(spark, tables_dir).trips().groupBy("service_type").count()


def run_monthly_location_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup location id, stored as a single file."""
    job = BatchReports(spark, tables_dir)
    return spark.read.parquet(job.write_monthly())


def run_hourly_green_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly green revenue per pickup zone, stored in twenty files, ordered by hour and zone."""
    job = BatchReports(spark, tables_dir)
    return spark.read.parquet(job.write_hourly("green")).orderBy("hour", "zone")


def run_hourly_yellow_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly yellow revenue per pickup zone, stored in twenty files, ordered by hour and zone."""
    job = BatchReports(spark, tables_dir)
    return spark.read.parquet(job.write_hourly("yellow")).orderBy("hour", "zone")


def run_hourly_revenue_green_vs_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and yellow hourly revenue side by side, joined from the stored reports."""
    job = BatchReports(spark, tables_dir)
    return spark.read.parquet(job.write_joined())


def run_batch_revenue_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job: conformed trips, monthly, hourly and joined reports."""
    return BatchReports(spark, tables_dir).run()


def count_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files of a Parquet folder, from the files' own metadata."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").cast("int").alias("files"))
    )


def run_report_file_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reports with their fixed file counts and report rows and files of each."""
    job = BatchReports(spark, tables_dir)
    job.write_conformed()
    outputs = {
        "monthly_location_revenue": job.write_monthly(),
        "hourly_green_revenue": job.write_hourly("green"),
        "hourly_yellow_revenue": job.write_hourly("yellow"),
    }
    parts = [count_data_files(spark, p).select(F.lit(name).alias("output"), "row_count", "files") for name, p in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_trips_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly report twice into one folder; the folder keeps only the last write."""
    job = BatchReports(spark, tables_dir)
    job.write_monthly()
    return spark.read.parquet(job.write_monthly())


def _union_sql() -> str:
    def side(table: str, service: str, pickup: str, dropoff: str) -> str:
        return f"""SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID, {pickup} AS pickup_datetime,
       {dropoff} AS dropoff_datetime, store_and_fwd_flag,
       TRY_CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID, TRY_CAST(trunc(PULocationID) AS INTEGER) AS PULocationID,
       TRY_CAST(trunc(DOLocationID) AS INTEGER) AS DOLocationID, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
       CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge, CAST(total_amount AS DOUBLE) AS total_amount,
       TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       source_file, '{service}' AS service_type
FROM {table}"""

    return (
        side("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
        + "\nUNION ALL\n"
        + side("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


# Oracle SQL (DuckDB dialect, raw tables as views) for the stacked trips and reports.
UNION_TRIP_SERVICES_SQL = _union_sql()

TRIPS_BY_SERVICE_SQL = f"SELECT service_type, COUNT(*) AS count FROM ({UNION_TRIP_SERVICES_SQL}) GROUP BY 1"

MONTHLY_LOCATION_REVENUE_SQL = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, service_type,
       SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       SUM(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       AVG(passenger_count) AS avg_monthly_passenger_count, AVG(trip_distance) AS avg_monthly_trip_distance
FROM ({UNION_TRIP_SERVICES_SQL})
GROUP BY 1, 2, 3
"""


def _hourly_sql(service: str) -> str:
    return f"""
SELECT date_trunc('hour', pickup_datetime)::TIMESTAMP AS hour, PULocationID AS zone,
       SUM(total_amount) AS amount, COUNT(*) AS number_records
FROM ({UNION_TRIP_SERVICES_SQL})
WHERE service_type = '{service}' AND pickup_datetime >= TIMESTAMP '{HOURLY_SINCE}'
GROUP BY 1, 2
ORDER BY 1, 2
"""


HOURLY_GREEN_REVENUE_SQL = _hourly_sql("green")
HOURLY_YELLOW_REVENUE_SQL = _hourly_sql("yellow")

HOURLY_REVENUE_GREEN_VS_YELLOW_SQL = f"""
SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records
FROM ({HOURLY_GREEN_REVENUE_SQL}) g
FULL OUTER JOIN ({HOURLY_YELLOW_REVENUE_SQL}) y ON g.hour = y.hour AND g.zone = y.zone
"""

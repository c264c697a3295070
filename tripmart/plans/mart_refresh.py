"""The monthly revenue mart kept up to date over a lake of monthly trip files.

The mart is stored by service and month. When a trip file is landed again, only
the months in which a trip of its old or new version was picked up can change:
they are computed anew from the lake, and all other months keep their files.
Trips that repeat one another share their pickup time, so a month's trips are
told apart without those of other months.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.columns import month_start
from tripmart.functions.periods import file_month, file_year
from tripmart.plans.lake import PICKUP_COLUMNS, land_months
from tripmart.plans.models import dim_zones, fact_trips, monthly_zone_revenue, stage_green, stage_yellow
from tripmart.sinks.warehouse import create_partitioned_table, replace_partitions

PARTITIONS = ["service_type", "month"]
STAGES = {"green": stage_green, "yellow": stage_yellow}


class RevenueMart:
    """The mart ``table`` over the green and yellow trips that :func:`land_months` put into ``lake``."""

    def __init__(self, spark: SparkSession, lake: str, zones: DataFrame, root: str, table: str = "monthly_revenue_by_file"):
        self.spark, self.lake, self.zones, self.root, self.table = session.prepare(spark), lake, dim_zones(zones), root, table
        self.database = session.database(spark)

    def trips(self, service: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.lake}/{service}")

    def _revenue(self, trips: dict[str, DataFrame]) -> DataFrame:
        staged = {service: STAGES[service](rows.drop("year", "month")) for service, rows in trips.items()}
        mart = monthly_zone_revenue(fact_trips(staged["green"], staged["yellow"], self.zones))
        return mart.withColumn("month", F.date_format("revenue_month", "yyyy-MM"))

    def build(self) -> DataFrame:
        """Compute all months."""
        mart = self._revenue({service: self.trips(service) for service in STAGES}).checkpoint()
        create_partitioned_table(self.spark, self.database, self.table, mart.schema, PARTITIONS, f"{self.root}/{self.table}/{uuid.uuid4().hex[:12]}")
        replace_partitions(mart, self.database, self.table, mart.select(*PARTITIONS).limit(0))
        return self.read()

    def read(self) -> DataFrame:
        order = monthly_zone_revenue(fact_trips(*(STAGES[s](self.trips(s).limit(0)) for s in ("green", "yellow")), self.zones)).columns
        return self.spark.table(f"`{self.database}`.`{self.table}`").select(*order)

    def replace_file(self, service: str, rows: DataFrame) -> DataFrame:
        """Land monthly files again, ``rows`` being all their trips, and refresh the months they touch; returns these months."""
        pickup = PICKUP_COLUMNS[service]
        files = rows.select(file_year("source_file").alias("year"), file_month("source_file").alias("month")).distinct()
        before = self.trips(service).join(F.broadcast(files), ["year", "month"], "left_semi")
        months = before.select(pickup).union(rows.select(pickup)).select(month_start(pickup).alias("revenue_month")).distinct().checkpoint()
        land_months(rows, self.lake, service)
        starts = sorted(r[0] for r in months.collect())
        if not starts:
            return months
        # Ranges of pickup times let the scan skip row groups of other months.
        ends = months.select("revenue_month", (F.col("revenue_month") + F.expr("INTERVAL 1 MONTH")).alias("end")).collect()
        touched = reduce(or_, [(F.col(pickup) >= F.lit(start)) & (F.col(pickup) < F.lit(end)) for start, end in ends])
        trips = {other: self.trips(other).filter(touched if other == service else F.lit(False)) for other in STAGES}
        parts = months.select(F.lit(service.capitalize()).alias("service_type"), F.date_format("revenue_month", "yyyy-MM").alias("month"))
        replace_partitions(self._revenue(trips), self.database, self.table, parts)
        return months


def refreshed_after_correction(spark: SparkSession, faulty: dict[str, DataFrame], corrected: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Build the mart from ``faulty`` trips, land the ``corrected`` yellow files, and return the refreshed mart.

    ``refreshed`` tells which rows belong to months that were computed again.
    """
    for service, rows in faulty.items():
        land_months(rows, f"{root}/lake", service)
    mart = RevenueMart(spark, f"{root}/lake", zones, root)
    mart.build()
    months = mart.replace_file("yellow", corrected).select("revenue_month", F.lit(True).alias("__touched"))
    joined = mart.read().join(F.broadcast(months), "revenue_month", "left")
    touched = F.coalesce("__touched", F.lit(False)) & (F.col("service_type") == "Yellow")
    return joined.select(*mart.read().columns, touched.alias("refreshed"))

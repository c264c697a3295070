"""The revenue mart after a monthly file is landed again."""

from __future__ import annotations

from conftest import normalise
from pyspark.sql import functions as F

from tripmart import session
from tripmart.plans.lake import land_months
from tripmart.plans.mart_refresh import RevenueMart


def test_only_touched_months_are_written_again(spark, sf0001):
    session.prepare(spark)
    root = session.run_folder(spark, "test-mart-refresh")
    trips = {s: session.read_table(spark, sf0001, f"{s}_trips") for s in ("green", "yellow")}
    zones = session.read_table(spark, sf0001, "taxi_zones")
    name = "yellow_tripdata_2023-03.parquet"
    # A made-up fault: the file's trips are dated 60 years too early, in months that hold no other trips.
    early = F.when(F.col("source_file") == name, F.col("tpep_pickup_datetime") - F.expr("INTERVAL 60 YEARS")).otherwise(F.col("tpep_pickup_datetime"))
    for service, rows in (trips | {"yellow": trips["yellow"].withColumn("tpep_pickup_datetime", early)}).items():
        land_months(rows, f"{root}/faulty", service)
        land_months(trips[service], f"{root}/right", service)
    mart = RevenueMart(spark, f"{root}/faulty", zones, root, "refreshed_mart")
    assert mart.build().filter("year(revenue_month) < 1970").count() > 0
    files = set(mart.read().inputFiles())
    right = trips["yellow"].filter(F.col("source_file") == name)
    months = {f"{r[0]:%Y-%m}" for r in mart.replace_file("yellow", right).collect()}
    want = normalise(RevenueMart(spark, f"{root}/right", zones, root, "rebuilt_mart").build().collect())
    assert normalise(mart.read().collect()) == want
    gone = files - set(mart.read().inputFiles())
    assert gone and all("service_type=Yellow" in f and f.split("month=")[1][:7] in months for f in gone)
    mart.replace_file("yellow", right)
    assert normalise(mart.read().collect()) == want

from __future__ import annotations

import glob
import os

from conftest import assert_matches_sql

from tripmart.plans import reports


def test_union_trip_services(spark, sf001):
    df = reports.run_union_trip_services(spark, sf001)
    assert dict(df.dtypes)["VendorID"] == "int"
    assert df.columns[-1] == "service_type"
    assert_matches_sql(df, sf001, reports.UNION_TRIP_SERVICES_SQL)


def test_union_on_odd_rows(spark, odd):
    assert_matches_sql(reports.run_union_trip_services(spark, odd), odd, reports.UNION_TRIP_SERVICES_SQL)


def test_trips_by_service(spark, sf001):
    assert_matches_sql(reports.run_trips_by_service(spark, sf001), sf001, reports.TRIPS_BY_SERVICE_SQL)


def test_monthly_location_revenue(spark, sf001):
    assert_matches_sql(reports.run_monthly_location_revenue(spark, sf001), sf001, reports.MONTHLY_LOCATION_REVENUE_SQL)


def test_hourly_reports_ordered(spark, sf001):
    green = reports.run_hourly_green_revenue(spark, sf001)
    assert_matches_sql(green, sf001, reports.HOURLY_GREEN_REVENUE_SQL)
    rows = green.collect()
    assert [(r.hour, r.zone) for r in rows] == sorted((r.hour, r.zone) for r in rows)
    assert_matches_sql(reports.run_hourly_yellow_revenue(spark, sf001), sf001, reports.HOURLY_YELLOW_REVENUE_SQL)


def test_joined_report_and_batch_job(spark, sf001):
    job = reports.BatchReports(spark, sf001)
    out = job.run()
    assert_matches_sql(out, sf001, reports.HOURLY_REVENUE_GREEN_VS_YELLOW_SQL)
    for sibling in ["monthly_location_revenue", "hourly_green_revenue", "hourly_yellow_revenue"]:
        assert spark.read.parquet(job.path(f"reports/{sibling}")).count() > 0
    trips = spark.read.parquet(job.path("trips"))
    assert trips.count() == reports.run_union_trip_services(spark, sf001).count()
    first = sorted(out.collect())
    # Rerunning over the same root gives identical rows.
    again = reports.BatchReports(spark, sf001, root=job.root).run()
    assert sorted(again.collect()) == first


def test_file_layout(spark, sf001):
    layout = {r.output: r for r in reports.run_report_file_layout(spark, sf001).collect()}
    assert layout["monthly_location_revenue"].files == 1
    assert layout["hourly_green_revenue"].files == min(20, layout["hourly_green_revenue"].row_count)
    assert layout["hourly_yellow_revenue"].files == min(20, layout["hourly_yellow_revenue"].row_count)


def test_conformed_months_hold_four_files(spark, sf001):
    job = reports.BatchReports(spark, sf001)
    root = job.write_conformed().replace("file:", "")
    trips = spark.read.parquet(root)
    counts = {(r.service, r.year, r.month): r["count"] for r in trips.groupBy("service", "year", "month").count().collect()}
    for (service, year, month), n in counts.items():
        files = glob.glob(os.path.join(root, f"service={service}", f"year={year}", f"month={month}", "*.parquet"))
        assert len(files) == min(4, n), (service, year, month, n, len(files))


def test_overwrite_keeps_one_copy(spark, sf001):
    assert_matches_sql(reports.run_trips_parquet_overwrite(spark, sf001), sf001, reports.MONTHLY_LOCATION_REVENUE_SQL)


def test_slots_fill_exactly(spark):
    from pyspark.sql import functions as F

    from tripmart.sinks.parquet import spread_into_slots

    sizes = [1, 2, 3, 5, 19, 20, 21, 150, 700, 3000]
    df = spark.createDataFrame([(f"k{n}", i) for n in sizes for i in range(n)], "k string, i int").repartition(5)
    for files in (4, 20):
        spread = spread_into_slots(df, ["k"], files).select("k", F.spark_partition_id().alias("p"))
        used = {r.k: r.n for r in spread.groupBy("k").agg(F.count_distinct("p").alias("n")).collect()}
        assert used == {f"k{n}": min(files, n) for n in sizes}
        parts = spread.groupBy("p").agg(F.count_distinct("k").alias("n")).collect()
        assert all(r.n == 1 for r in parts)


def test_report_plans_aggregate_before_the_shuffle(spark, sf001):
    job = reports.BatchReports(spark, sf001)
    hourly = reports.hourly_revenue(job.service_trips("yellow"))
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PULocationID" in scan and "fare_amount" not in scan


def test_slots_keep_rows_without_a_folder_value(spark):
    from tripmart.sinks.parquet import spread_into_slots

    df = spark.createDataFrame([(None, i) for i in range(7)] + [("a", 1)], "k string, i int")
    assert sorted(r.i for r in spread_into_slots(df, ["k"], 3).collect()) == [0, 1, 1, 2, 3, 4, 5, 6]


def test_months_with_different_types_read_as_one(spark):
    from tripmart import session

    root = session.run_folder(spark, "test-drift")
    months = {"01": "bigint", "02": "double", "03": "bigint"}
    for month, kind in months.items():
        spark.sql(
            f"""SELECT CAST(2 AS {kind}) AS VendorID, CAST(74 AS {kind}) AS PULocationID,
            TIMESTAMP_NTZ '2022-{month}-05 10:00:00' AS lpep_pickup_datetime, TIMESTAMP_NTZ '2022-{month}-05 10:09:00' AS lpep_dropoff_datetime"""
        ).write.parquet(f"{root}/{month}")
    trips = reports.read_conformed(spark, [f"{root}/{m}" for m in months], "green")
    assert dict(trips.dtypes)["PULocationID"] == "int"
    assert [tuple(r) for r in trips.select("VendorID", "PULocationID").collect()] == [(2, 74)] * 3
    # One scan for each schema, not for each month.
    assert trips._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2

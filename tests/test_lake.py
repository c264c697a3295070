from __future__ import annotations

from conftest import assert_matches_sql
from pyspark.sql import functions as F

from tripmart.plans import lake


def test_backfill_and_rerun_one_month(spark, sf001):
    job = lake.TripLake(spark, sf001)
    summary = job.backfill()
    assert_matches_sql(summary, sf001, lake.LAKE_BACKFILL_BY_MONTH_SQL)
    before = {(r.service, r.year, r.month): r.row_count for r in summary.collect()}
    # Land one month again with changed rows: only that month's folder changes.
    raw = job.raw("green").filter(F.col("source_file") == "green_tripdata_2022-03.parquet")
    lake.land_months(raw.limit(5), job.root, "green")
    after = {(r.service, r.year, r.month): r.row_count for r in lake.landed_summary(spark, job.root, ["green", "yellow"]).collect()}
    for k, n in before.items():
        assert after[k] == (5 if k == ("green", 2022, 3) else n)


def test_file_listing_adds_up(spark, sf001):
    job = lake.TripLake(spark, sf001)
    summary = {(r.service, r.year, r.month): r.row_count for r in job.backfill().collect()}
    files = job.files().collect()
    assert len({r.path for r in files}) == len(files)
    assert all(r.bytes > 0 and r.path.endswith(".parquet") for r in files)
    sums: dict = {}
    for r in files:
        sums[(r.service, r.year, r.month)] = sums.get((r.service, r.year, r.month), 0) + r.row_count
    assert sums == summary


def test_date_partitions_and_clustering(spark, sf001):
    assert_matches_sql(lake.run_green_trips_by_date_clustered(spark, sf001), sf001, lake.GREEN_TRIPS_BY_DATE_CLUSTERED_SQL)


def test_range_reads_only_june(spark, sf001):
    assert_matches_sql(lake.run_distinct_pickup_zones_in_range(spark, sf001), sf001, lake.DISTINCT_PICKUP_ZONES_IN_RANGE_SQL)
    job = lake.DatePartitionedGreen(spark, sf001)
    job.store()
    q = lake.pickups_in_range(job.partitioned(), lake.RANGE_LO, lake.RANGE_HI, "pickup_date")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    files = {r[0] for r in q.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("pickup_date=2022-06-" in f for f in files)


def test_pruned_scan_bytes(spark, sf001):
    rows = {r.source: r for r in lake.run_pruned_scan_bytes(spark, sf001).collect()}
    assert rows["partitioned"].rows_scanned < rows["plain"].rows_scanned
    assert rows["plain"].rows_scanned == spark.read.parquet(f"{sf001}/green_trips.parquet").count()
    assert rows["partitioned"].distinct_pickup_zones == rows["plain"].distinct_pickup_zones

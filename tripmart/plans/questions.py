"""Ad-hoc questions and data checks over the raw trip tables.

Each answer is a small aggregate or a top-k over the whole table: filters are
built-in predicates that reach the Parquet scan, aggregates combine on the map
side before the shuffle, and a top-k keeps only its k best rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.columns import PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER, nan_to_null, positive, round_to_long
from tripmart.functions.json_amounts import json_object_total, two_decimals
from tripmart.functions.periods import (
    file_period,
    file_period_underscore,
    file_service,
    file_year,
    lake_folder,
    month_padded,
)
from tripmart.operators.quality import duplicate_values, failing_rows
from tripmart.operators.relational import broadcast_if_small, join_dimension_roles
from tripmart.plans.reports import BatchReports

# Parameters of the questions, as asked.
QUESTION_DAY = "2022-09-18"
BOROUGH_THRESHOLD = 25.0
TIP_PICKUP_ZONE = 74
TIP_MONTH = "2022-09"
FHV_LICENSE = "HV0302"
ZONE_BROADCAST_LIMIT = 100_000


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def _day_bounds(day: str) -> tuple[str, str]:
    d = dt.date.fromisoformat(day)
    return f"{d} 00:00:00", f"{d + dt.timedelta(days=1)} 00:00:00"


def _month_bounds(month: str) -> tuple[str, str]:
    y, m = (int(x) for x in month.split("-"))
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{nxt} 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, name)


def values_at(rows: DataFrame, keys: list[str], value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Per key, ``rows`` with a value, and the value at position floor(n * a / b) from 0 for each share (a, b).

    Equal values are counted before they are sorted, so a busy key costs its
    distinct values, not its rows.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    one_key = Window.partitionBy(*keys)
    ranked = counted.select(
        "*", F.sum("__n").over(one_key.orderBy(value)).alias("__upto"), F.sum("__n").over(one_key).alias("__all")
    )
    picked = [F.min(F.when(F.expr(f"__upto > __all * {a} div {b}"), F.col(value))).alias(name) for name, (a, b) in shares.items()]
    return ranked.groupBy(*keys).agg(F.first("__all").alias("rows"), *picked)


def route_travel_times(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile of minutes, and median price, for every pair of zones with trips that end after they start."""
    keys = ["pickup_location_id", "dropoff_location_id"]

    def timed(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
        return trips.filter(F.col(dropoff) > F.col(pickup)).select(
            F.col("PULocationID").cast("bigint").alias(keys[0]),
            F.col("DOLocationID").cast("bigint").alias(keys[1]),
            (F.unix_micros(F.col(dropoff).cast("timestamp")) - F.unix_micros(F.col(pickup).cast("timestamp"))).alias("micros"),
            nan_to_null("total_amount").alias("amount"),
        )

    trips = timed(green, "lpep_pickup_datetime", "lpep_dropoff_datetime").unionByName(
        timed(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    times = values_at(trips, keys, "micros", {"median": (1, 2), "p90": (9, 10)})
    prices = values_at(trips, keys, "amount", {"median_total_amount": (1, 2)}).drop("rows")
    # Stacked and grouped rather than joined, so that pairs with an unknown end meet too.
    routes = times.unionByName(prices, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("rows").alias("trips"),
        (F.max("median") / 1e6 / 60).alias("median_minutes"),
        (F.max("p90") / 1e6 / 60).alias("p90_minutes"),
        F.max("median_total_amount").alias("median_total_amount"),
    )
    named = join_dimension_roles(
        routes, broadcast_if_small(zones, ZONE_BROADCAST_LIMIT), "location_id", {"pickup": keys[0], "dropoff": keys[1]}, ["zone"], "left"
    )
    return named.select(*keys, "pickup_zone", "dropoff_zone", "trips", "median_minutes", "p90_minutes", "median_total_amount")


def run_route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical travel time and price between every pair of zones."""
    return route_travel_times(*[_read(spark, tables_dir, t) for t in ("green_trips", "yellow_trips", "taxi_zones")])


def trip_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("source"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_trip_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each raw trip table."""
    return trip_row_counts({n: _read(spark, tables_dir, n) for n in ["green_trips", "yellow_trips", "fhv_trips"]})


def run_zero_fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips whose fare is exactly zero."""
    return _read(spark, tables_dir, "green_trips").agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fares"))


def run_distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct pickup locations in the green trips."""
    return _read(spark, tables_dir, "green_trips").agg(F.count_distinct("PULocationID").alias("distinct_pickup_zones"))


def same_day_trips(trips: DataFrame, pickup: str, dropoff: str, day: str) -> DataFrame:
    lo, hi = _day_bounds(day)

    def inside(c: str):
        return (F.col(c) >= _ts(lo)) & (F.col(c) < _ts(hi))

    return trips.filter(inside(pickup) & inside(dropoff)).agg(F.count(F.lit(1)).alias("trips"))


def run_same_day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips that start and end on the question's day."""
    return same_day_trips(_read(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", "lpep_dropoff_datetime", QUESTION_DAY)


def boroughs_over_threshold(trips: DataFrame, zones: DataFrame, day: str, threshold: float, top: int = 3) -> DataFrame:
    """The ``top`` pickup boroughs by revenue on ``day`` whose revenue exceeds ``threshold``."""
    lo, hi = _day_bounds(day)
    known = zones.filter(F.col("borough").isNotNull() & (F.col("borough") != "Unknown")).select(
        F.col("location_id"), "borough"
    )
    day_trips = trips.filter((F.col("lpep_pickup_datetime") >= _ts(lo)) & (F.col("lpep_pickup_datetime") < _ts(hi)))
    joined = day_trips.join(broadcast_if_small(known, ZONE_BROADCAST_LIMIT), day_trips.PULocationID == known.location_id)
    by_borough = joined.groupBy("borough").agg(F.sum("total_amount").alias("amount")).filter(F.col("amount") > threshold)
    best = by_borough.orderBy(F.desc("amount"), F.asc("borough")).limit(top)
    rank = Window.orderBy(F.desc("amount"), F.asc("borough"))
    return best.select(F.row_number().over(rank).cast("int").alias("place"), "borough", "amount")


def run_boroughs_over_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three largest pickup boroughs by green-trip revenue on the question's day, above the threshold."""
    return boroughs_over_threshold(
        _read(spark, tables_dir, "green_trips"), _read(spark, tables_dir, "taxi_zones"), QUESTION_DAY, BOROUGH_THRESHOLD
    )


def run_longest_trip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup day of the longest green trip; the earliest day on a tie."""
    trips = _read(spark, tables_dir, "green_trips")
    valid = trips.filter(F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance"))
    return (
        valid.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")
        .orderBy(F.desc("trip_distance"), F.asc("pickup_date"))
        .limit(1)
    )


def run_top_tip_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off zone of the largest tip from the question's pickup zone and month."""
    trips = _read(spark, tables_dir, "green_trips")
    zones = _read(spark, tables_dir, "taxi_zones").select("location_id", F.col("zone").alias("dropoff_zone"))
    lo, hi = _month_bounds(TIP_MONTH)
    picked = trips.filter(
        (F.col("PULocationID") == TIP_PICKUP_ZONE)
        & (F.col("lpep_pickup_datetime") >= _ts(lo))
        & (F.col("lpep_pickup_datetime") < _ts(hi))
        & F.col("tip_amount").isNotNull()
    )
    joined = picked.join(broadcast_if_small(zones, ZONE_BROADCAST_LIMIT), picked.DOLocationID == zones.location_id)
    return joined.select("dropoff_zone", "tip_amount").orderBy(F.desc("tip_amount"), F.asc("dropoff_zone")).limit(1)


def run_fhv_trips_for_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips of one license holder."""
    fhv = _read(spark, tables_dir, "fhv_trips")
    return fhv.filter(F.col("hvfhs_license_num") == FHV_LICENSE).select(
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )


def run_trips_missing_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null check on the vendor of raw green and yellow trips."""
    parts = [
        _read(spark, tables_dir, f"{s}_trips").agg(F.count_if(F.col("VendorID").isNull()).alias("failures")).select(
            F.lit(s).alias("service"), "failures"
        )
        for s in ["green", "yellow"]
    ]
    return parts[0].unionByName(parts[1])


def run_nonpositive_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row check: green passenger count and distance must both be above zero."""
    trips = _read(spark, tables_dir, "green_trips")
    cond = positive("passenger_count") & positive("trip_distance")
    return trips.agg(F.count(F.lit(1)).alias("checked"), failing_rows(cond).alias("failures")).select(
        "checked", "failures", (F.col("failures") == 0).alias("passed")
    )


def run_duplicate_ride_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride keys that occur on more than one ride document row."""
    return duplicate_values(_read(spark, tables_dir, "ride_documents"), "record_hash")


def run_event_props_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's JSON amounts summed and written with two decimals."""
    events = _read(spark, tables_dir, "events")
    total = json_object_total("props")
    return events.select("event_id", total.alias("total")).select("event_id", "total", two_decimals("total").alias("total_text"))


def run_landing_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period labels and lake folders of every landed monthly trip file."""
    files = None
    for name in ["green_trips", "yellow_trips", "fhv_trips"]:
        part = _read(spark, tables_dir, name).select("source_file")
        files = part if files is None else files.unionByName(part)
    counts = files.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    sf = F.col("source_file")
    return counts.select(
        "source_file",
        file_service(sf).alias("service"),
        file_period(sf).alias("period"),
        file_period_underscore(sf).alias("period_underscore"),
        file_year(sf).alias("year"),
        month_padded(sf).alias("month_padded"),
        lake_folder(sf).alias("lake_folder"),
        "row_count",
    )


def run_approx_distinct_pickup_zones_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct pickup locations per service and month, with exact trip counts."""
    trips = BatchReports(spark, tables_dir).trips()
    return trips.groupBy(
        "service_type", F.date_trunc("month", "pickup_datetime").cast("timestamp_ntz").alias("pickup_month")
    ).agg(
        F.approx_count_distinct("PULocationID", rsd=0.01).alias("approx_pickup_zones"),
        F.count(F.lit(1)).alias("trips"),
    )


def run_approx_median_trip_distance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median trip distance per service and month, rank error well under 1% of n."""
    trips = BatchReports(spark, tables_dir).trips()
    valid = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    return trips.groupBy(
        "service_type", F.date_trunc("month", "pickup_datetime").cast("timestamp_ntz").alias("pickup_month")
    ).agg(
        F.percentile_approx(valid, 0.5, 1000).alias("approx_median"),
        F.count(valid).alias("n"),
    )


def payment_type_function_sql(name: str = "payment_type_label") -> str:
    """SQL that defines the payment-type label as a reusable SQL function."""
    whens = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPE_LABELS.items())
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code BIGINT) RETURNS STRING "
        f"RETURN CASE code {whens} ELSE '{PAYMENT_TYPE_OTHER}' END"
    )


def run_payment_type_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment code in the raw trips, labelled by the SQL function, with trip counts."""
    spark.sql(payment_type_function_sql())
    codes = _read(spark, tables_dir, "green_trips").select(round_to_long("payment_type").alias("payment_type")).unionByName(
        _read(spark, tables_dir, "yellow_trips").select(round_to_long("payment_type").alias("payment_type"))
    )
    codes.createOrReplaceTempView("raw_payment_codes")
    return spark.sql(
        "SELECT payment_type, payment_type_label(payment_type) AS description, COUNT(*) AS trips "
        "FROM raw_payment_codes GROUP BY payment_type"
    )


# Oracle SQL (DuckDB dialect, raw tables as views).
ROUTE_TRAVEL_TIMES_SQL = """
WITH raw AS (
  SELECT PULocationID AS p, DOLocationID AS d, lpep_pickup_datetime AS t0, lpep_dropoff_datetime AS t1, total_amount FROM green_trips
  UNION ALL SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount FROM yellow_trips
), trips AS (
  SELECT p, d, (epoch_us(t1) - epoch_us(t0)) / 6e7 AS minutes,
         CASE WHEN lower(CAST(total_amount AS VARCHAR)) <> 'nan' THEN total_amount END AS amount
  FROM raw WHERE t1 > t0
), routes AS (
  SELECT p, d, COUNT(*) AS trips, COUNT(amount) AS priced, list_sort(list(minutes)) AS m,
         list_sort(list(amount) FILTER (amount IS NOT NULL)) AS a
  FROM trips GROUP BY 1, 2
)
SELECT p AS pickup_location_id, d AS dropoff_location_id, z.zone AS pickup_zone, y.zone AS dropoff_zone, trips,
       m[trips // 2 + 1] AS median_minutes, m[trips * 9 // 10 + 1] AS p90_minutes, a[priced // 2 + 1] AS median_total_amount
FROM routes LEFT JOIN taxi_zones z ON p = z.location_id LEFT JOIN taxi_zones y ON d = y.location_id
"""
TRIP_ROW_COUNTS_SQL = """
SELECT 'green_trips' AS source, COUNT(*) AS row_count FROM green_trips
UNION ALL SELECT 'yellow_trips', COUNT(*) FROM yellow_trips
UNION ALL SELECT 'fhv_trips', COUNT(*) FROM fhv_trips
"""
ZERO_FARE_TRIPS_SQL = "SELECT COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fares FROM green_trips"
DISTINCT_PICKUP_ZONES_SQL = "SELECT COUNT(DISTINCT PULocationID) AS distinct_pickup_zones FROM green_trips"
SAME_DAY_TRIPS_SQL = f"""
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '{QUESTION_DAY} 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '{QUESTION_DAY} 00:00:00' + INTERVAL 1 DAY
  AND lpep_dropoff_datetime >= TIMESTAMP '{QUESTION_DAY} 00:00:00' AND lpep_dropoff_datetime < TIMESTAMP '{QUESTION_DAY} 00:00:00' + INTERVAL 1 DAY
"""
BOROUGHS_OVER_THRESHOLD_SQL = f"""
WITH b AS (
  SELECT z.borough, SUM(t.total_amount) AS amount
  FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.location_id
  WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '{QUESTION_DAY}' AND z.borough IS NOT NULL AND z.borough <> 'Unknown'
  GROUP BY 1 HAVING SUM(t.total_amount) > {BOROUGH_THRESHOLD}
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, borough) AS INTEGER) AS place, borough, amount
FROM b ORDER BY amount DESC, borough LIMIT 3
"""
LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) <> 'nan'
ORDER BY trip_distance DESC, pickup_date LIMIT 1
"""
TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT z.zone AS dropoff_zone, t.tip_amount FROM green_trips t JOIN taxi_zones z ON t.DOLocationID = z.location_id
WHERE t.PULocationID = {TIP_PICKUP_ZONE} AND t.tip_amount IS NOT NULL
  AND t.lpep_pickup_datetime >= TIMESTAMP '{TIP_MONTH}-01 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '{TIP_MONTH}-01 00:00:00' + INTERVAL 1 MONTH
ORDER BY t.tip_amount DESC, dropoff_zone LIMIT 1
"""
FHV_TRIPS_FOR_LICENSE_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM fhv_trips WHERE hvfhs_license_num = '{FHV_LICENSE}'
"""
TRIPS_MISSING_VENDOR_SQL = """
SELECT 'green' AS service, COUNT(*) FILTER (WHERE VendorID IS NULL) AS failures FROM green_trips
UNION ALL SELECT 'yellow', COUNT(*) FILTER (WHERE VendorID IS NULL) FROM yellow_trips
"""
NONPOSITIVE_TRIP_ROWS_SQL = """
WITH c AS (
  SELECT COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE NOT COALESCE(passenger_count > 0 AND NOT isnan(passenger_count)
                                 AND trip_distance > 0 AND NOT isnan(trip_distance), FALSE)) AS failures
  FROM green_trips
)
SELECT checked, failures, failures = 0 AS passed FROM c
"""
DUPLICATE_RIDE_HASHES_SQL = """
SELECT record_hash, COUNT(*) AS occurrences FROM ride_documents WHERE record_hash IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 1
"""
LANDING_PERIOD_LABELS_SQL = """
WITH f AS (
  SELECT source_file, COUNT(*) AS row_count FROM (
    SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM yellow_trips
    UNION ALL SELECT source_file FROM fhv_trips) GROUP BY 1
), p AS (
  SELECT source_file, row_count,
         regexp_extract(source_file, '^(.*)_tripdata_(\\d{4})-(\\d{2})', 1) AS service,
         regexp_extract(source_file, '^(.*)_tripdata_(\\d{4})-(\\d{2})', 2) AS y,
         regexp_extract(source_file, '^(.*)_tripdata_(\\d{4})-(\\d{2})', 3) AS m
  FROM f
)
SELECT source_file, service, y || '-' || m AS period, y || '_' || m AS period_underscore,
       CAST(y AS INTEGER) AS year, m AS month_padded, service || '/' || y || '/' || m AS lake_folder, row_count
FROM p
"""
PAYMENT_TYPE_LOOKUP_SQL = """
WITH c AS (
  SELECT TRY_CAST(round(payment_type) AS BIGINT) AS payment_type FROM green_trips
  UNION ALL SELECT TRY_CAST(round(payment_type) AS BIGINT) FROM yellow_trips
)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS description,
       COUNT(*) AS trips
FROM c GROUP BY 1
"""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, duck_rows

from tripmart.plans import questions


CASES = [
    ("run_trip_row_counts", "TRIP_ROW_COUNTS_SQL"),
    ("run_zero_fare_trips", "ZERO_FARE_TRIPS_SQL"),
    ("run_distinct_pickup_zones", "DISTINCT_PICKUP_ZONES_SQL"),
    ("run_same_day_trips", "SAME_DAY_TRIPS_SQL"),
    ("run_boroughs_over_threshold", "BOROUGHS_OVER_THRESHOLD_SQL"),
    ("run_longest_trip_day", "LONGEST_TRIP_DAY_SQL"),
    ("run_top_tip_dropoff_zone", "TOP_TIP_DROPOFF_ZONE_SQL"),
    ("run_fhv_trips_for_license", "FHV_TRIPS_FOR_LICENSE_SQL"),
    ("run_trips_missing_vendor", "TRIPS_MISSING_VENDOR_SQL"),
    ("run_nonpositive_trip_rows", "NONPOSITIVE_TRIP_ROWS_SQL"),
    ("run_duplicate_ride_hashes", "DUPLICATE_RIDE_HASHES_SQL"),
    ("run_landing_period_labels", "LANDING_PERIOD_LABELS_SQL"),
    ("run_payment_type_lookup", "PAYMENT_TYPE_LOOKUP_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_question_matches_oracle(spark, sf001, fn, sql):
    assert_matches_sql(getattr(questions, fn)(spark, sf001), sf001, getattr(questions, sql))


@pytest.mark.parametrize("fn,sql", CASES)
def test_question_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(getattr(questions, fn)(spark, odd), odd, getattr(questions, sql))


def test_event_totals(spark, sf001):
    rows = questions.run_event_props_totals(spark, sf001).collect()
    _, raw = duck_rows(sf001, "SELECT event_id, props FROM events")
    assert len(rows) == len(raw)
    import json

    want = {}
    for event_id, props in raw:
        try:
            obj = json.loads(props) if props is not None else None
        except ValueError:
            obj = None
        nums = [v for v in obj.values() if isinstance(v, (int, float)) and not isinstance(v, bool)] if isinstance(obj, dict) else []
        want.setdefault(event_id, []).append(float(sum(nums)) if nums else None)
    for r in rows:
        assert r.total in want[r.event_id]
        if r.total is None:
            assert r.total_text is None
        else:
            assert r.total_text == f"{round(r.total + 0.0, 2):.2f}" or abs(float(r.total_text) - r.total) <= 0.005


def test_json_totals_edge_cases(spark):
    from tripmart.functions.json_amounts import json_object_total, two_decimals

    df = spark.createDataFrame(
        [('{"a": 1200, "b": 36.7}',), ('{"a": "x", "b": true}',), ("[1, 2]",), ("not json",), (None,), ('{"a": -0.125}',)],
        "props string",
    )
    out = df.select(json_object_total("props").alias("t")).select("t", two_decimals("t").alias("s")).collect()
    assert [r.s for r in out] == ["1236.70", None, None, None, None, "-0.13"]


def test_approx_distinct_within_ten_percent(spark, sf001):
    approx = questions.run_approx_distinct_pickup_zones_by_month(spark, sf001)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck_rows(
            sf001,
            f"SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP, COUNT(DISTINCT PULocationID), COUNT(*) "
            f"FROM ({__import__('tripmart.plans.reports', fromlist=['x']).UNION_TRIP_SERVICES_SQL}) GROUP BY 1, 2",
        )[1]
    }
    rows = approx.collect()
    assert len(rows) == len(exact)
    for r in rows:
        zones, trips = exact[(r.service_type, r.pickup_month)]
        assert r.trips == trips
        assert abs(r.approx_pickup_zones - zones) <= 0.1 * zones


def test_approx_median_rank_error(spark, sf001):
    from tripmart.plans.reports import UNION_TRIP_SERVICES_SQL

    rows = questions.run_approx_median_trip_distance_by_month(spark, sf001).collect()
    _, values = duck_rows(
        sf001,
        f"SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP, trip_distance FROM ({UNION_TRIP_SERVICES_SQL})",
    )
    groups: dict = {}
    for s, m, d in values:
        groups.setdefault((s, m), [])
        if d is not None and d == d:
            groups[(s, m)].append(d)
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.service_type, r.pickup_month)]
        assert r.n == len(vals)
        if not vals:
            assert r.approx_median is None
            continue
        smaller = sum(v < r.approx_median for v in vals)
        larger = sum(v > r.approx_median for v in vals)
        assert r.approx_median in vals
        assert smaller <= 0.51 * len(vals) and larger <= 0.51 * len(vals)


def test_route_travel_times(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(questions.run_route_travel_times(spark, tables), tables, questions.ROUTE_TRAVEL_TIMES_SQL)

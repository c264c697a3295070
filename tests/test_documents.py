from __future__ import annotations

import pytest
from conftest import assert_matches_sql, duck_rows, normalise
from pyspark.sql import functions as F

from tripmart import session
from tripmart.operators.loading import MergeKeyError, TableStore, merge_table
from tripmart.operators.nested import child_table, promote_timestamps
from tripmart.plans import documents as d


def test_flatten_names_and_types(spark, sf001):
    flat = d.run_rides_flatten(spark, sf001)
    assert flat.columns[:6] == ["batch_id", "extracted_at", "vendor_name", "record_hash", "time__pickup", "time__dropoff"]
    assert dict(flat.dtypes)["store_and_forward"] == "string"
    assert_matches_sql(flat, sf001, d.RIDES_FLATTEN_SQL)


def test_promote_timestamps(spark, sf001):
    out = d.run_rides_promote_timestamps(spark, sf001)
    types = dict(out.dtypes)
    assert types["time__pickup"] == "timestamp_ntz"
    assert types["time__dropoff"] == "timestamp_ntz"
    for c in ["vendor_name", "record_hash", "payment__type", "payment__status", "store_and_forward"]:
        assert types[c] == "string"
    flat = d.run_rides_flatten(spark, sf001)
    assert out.count() == flat.count()
    back = out.filter(F.col("time__pickup").isNotNull()).count()
    assert back == flat.filter(F.col("time__pickup").isNotNull()).count()


def test_promote_leaves_mixed_text(spark):
    df = spark.createDataFrame(
        [("2022-01-01 10:00:00", "2022-01-01 10:00:00.5", "x", None), (None, "2022-02-30 10:00:00", "2022-01-01 00:00:00", None)],
        "a string, b string, c string, e string",
    )
    types = dict(promote_timestamps(df).dtypes)
    assert types == {"a": "timestamp_ntz", "b": "string", "c": "string", "e": "string"}


def test_load_replace(spark, sf001):
    assert_matches_sql(d.run_rides_load_replace(spark, sf001), sf001, d.RIDES_LOAD_REPLACE_SQL)


def test_merging_all_batches_equals_one_at_a_time(spark, odd):
    together = d.merged_rides(spark, odd)
    apart = d.merged_rides(spark, odd, one_at_a_time=True)
    assert normalise(together.store.read("rides").collect()) == normalise(apart.store.read("rides").collect())
    for child in ("passengers", "stops"):
        assert normalise(together.child(child).collect()) == normalise(apart.child(child).collect())


def test_merge_nested_and_children(spark, sf001):
    loader = d.merged_rides(spark, sf001, one_at_a_time=True)
    assert_matches_sql(loader.store.read("rides"), sf001, d.RIDES_MERGE_NESTED_SQL)
    assert_matches_sql(loader.child("passengers"), sf001, d.RIDE_PASSENGERS_MERGED_SQL)
    assert_matches_sql(loader.child("stops"), sf001, d.RIDE_STOPS_MERGED_SQL)
    rejoined = d.rejoin_children(loader.store.read("rides"), loader.child("passengers"), loader.child("stops"))
    assert_matches_sql(rejoined, sf001, d.RIDES_REJOIN_CHILDREN_SQL)
    # Merging a batch again, even an old one, changes nothing.
    before = normalise(loader.store.read("rides").collect())
    kids = normalise(loader.child("passengers").collect())
    docs = session.read_table(spark, sf001, "ride_documents")
    loader.merge(docs.filter("batch_id = 1"))
    loader.merge(docs.filter("batch_id = 8"))
    assert normalise(loader.store.read("rides").collect()) == before
    assert normalise(loader.child("passengers").collect()) == kids


def test_merge_on_odd_rows_keeps_one_candidate(spark, odd):
    rides = d.run_rides_merge_nested(spark, odd)
    got = normalise(rides.collect())
    _, want = duck_rows(odd, d.RIDES_MERGE_NESTED_SQL)
    want = set(normalise(want))
    assert all(r in want for r in got)
    assert rides.select("record_hash").distinct().count() == rides.count()
    _, keys = duck_rows(odd, "SELECT COUNT(DISTINCT record_hash) FROM ride_documents")
    assert rides.count() == keys[0][0]


def _made_up_ride(spark, batch, status, passengers, stops):
    # Made-up ride document for the test.
    return spark.createDataFrame(
        [(batch, "abc", status, passengers, stops)],
        "batch_id bigint, record_hash string, status string, "
        "passengers array<struct<name:string,rating:double>>, Stops array<struct<lon:double,lat:double>>",
    ).select("batch_id", "record_hash", F.struct(F.col("status")).alias("Payment"), "passengers", "Stops")


def test_ride_merged_again_replaces_children(spark):
    store = TableStore.fresh(spark, session.run_folder(spark, "test-rides"), "tripmart_test")
    loader = d.RideLoader(store)
    loader.merge(_made_up_ride(spark, 1, "booked", [("Rider A", 2.5), ("Rider B", 3.0)], [(10.0, 20.0), (11.0, 21.0)]))
    rows = d.rejoin_children(store.read("rides"), loader.child("passengers"), loader.child("stops")).collect()
    assert len(rows) == 4
    loader.merge(_made_up_ride(spark, 2, "no_show", [("Rider A", 1.5), ("Rider C", 5.0)], []))
    assert [r.payment__status for r in store.read("rides").collect()] == ["no_show"]
    assert sorted(r.rating for r in loader.child("passengers").collect()) == [1.5, 5.0]
    assert loader.child("stops").count() == 0
    rows = d.rejoin_children(store.read("rides"), loader.child("passengers"), loader.child("stops")).collect()
    assert len(rows) == 2 and all(r.stop_position is None for r in rows)


def test_merge_rejects_missing_key(spark):
    store = TableStore.fresh(spark, session.run_folder(spark, "test-riders"), "tripmart_test")
    df = spark.createDataFrame([(1, "a")], "batch_no bigint, name string")
    with pytest.raises(MergeKeyError):
        merge_table(store, "people", df, "id", "batch_no")
    with pytest.raises(MergeKeyError):
        merge_table(store, "people", df, None, "batch_no")


def test_child_table_positions(spark):
    df = spark.createDataFrame([("k", [1.0, 2.0]), ("e", []), ("n", None)], "k string, xs array<double>")
    rows = child_table(df, "k", "xs").collect()
    assert [(r.k, r.position, r.value) for r in rows] == [("k", 0, 1.0), ("k", 1, 2.0)]


def test_riders(spark, sf001, odd):
    for tables in (sf001,):
        assert_matches_sql(d.run_riders_replace(spark, tables), tables, d.RIDERS_REPLACE_SQL)
        assert_matches_sql(d.run_riders_append(spark, tables), tables, d.RIDERS_APPEND_SQL)
        assert_matches_sql(d.run_riders_merge(spark, tables), tables, d.RIDERS_MERGE_SQL)
        assert_matches_sql(d.run_riders_current_versions(spark, tables), tables, d.RIDERS_CURRENT_VERSIONS_SQL)
    assert_matches_sql(d.run_riders_append(spark, odd), odd, d.RIDERS_APPEND_SQL)
    assert_matches_sql(d.run_riders_replace(spark, odd), odd, d.RIDERS_REPLACE_SQL)


def test_made_up_people_known_answers(spark):
    # Made-up people: ids 1-5 in the first batch, ids 3-8 with new ages and a new column in the second.
    first = spark.createDataFrame([(1, i, f"Person_{i}", 25 + i, "City") for i in range(1, 6)], "batch_no bigint, ID bigint, Name string, Age bigint, City string")
    second = spark.createDataFrame(
        [(2, i, f"Person_{i}", 30 + i, "City", "Job") for i in range(3, 9)],
        "batch_no bigint, ID bigint, Name string, Age bigint, City string, Occupation string",
    )
    raw = first.unionByName(second, allowMissingColumns=True)
    store = TableStore.fresh(spark, session.run_folder(spark, "test-people"), "tripmart_test")
    for _, batch in d.rider_batches(raw):
        appended = store.append("people", batch)
    assert appended.count() == 11
    assert appended.filter("batch_no = 1 AND occupation IS NOT NULL").count() == 0
    store2 = TableStore.fresh(spark, session.run_folder(spark, "test-people-merge"), "tripmart_test")
    for _, batch in d.rider_batches(raw):
        merged = merge_table(store2, "people", batch, "id", "batch_no")
    assert merged.count() == 8
    assert merged.agg(F.sum("age")).first()[0] == 26 + 27 + sum(30 + i for i in range(3, 9))


def test_promote_matches_oracle(spark, sf001):
    assert_matches_sql(d.run_rides_promote_timestamps(spark, sf001), sf001, d.RIDES_PROMOTE_TIMESTAMPS_SQL)


def test_ride_status_history(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(d.run_ride_status_history(spark, tables), tables, d.RIDE_STATUS_HISTORY_SQL)


def test_small_merge_leaves_other_folders_alone(spark):
    # Made-up rides, each with one stop.
    def rides(batch, ids, status):
        return spark.range(1).select(
            F.explode(F.lit(ids)).alias("n")
        ).selectExpr(
            f"{batch}L AS batch_id",
            "concat('ride-', n) AS record_hash",
            f"named_struct('status', '{status}') AS Payment",
            "CAST(array() AS array<struct<name:string,rating:double>>) AS passengers",
            "array(named_struct('lon', CAST(n AS double), 'lat', 1.5D)) AS Stops",
        )

    def files(name):
        return set(store.read(name).inputFiles())

    store = TableStore.fresh(spark, session.run_folder(spark, "test-folders"), "tripmart_test")
    loader = d.RideLoader(store)
    loader.merge(rides(1, list(range(200)), "booked"))
    before = {name: files(name) for name in ("rides", "rides__stops")}
    loader.merge(rides(2, [7], "completed"))
    for name, old in before.items():
        assert len(old) >= store.key_folders - 2
        assert len(old - files(name)) == 1 and len(files(name) - old) == 1
    status = {r.record_hash: r.payment__status for r in store.read("rides").collect()}
    assert len(status) == 200 and [k for k, v in status.items() if v == "completed"] == ["ride-7"]
    assert loader.child("stops").count() == 200
    # An older batch wins no key, so it writes nothing.
    now = files("rides")
    loader.merge(rides(1, [7, 8], "booked").filter("record_hash = 'ride-7'"))
    assert files("rides") == now
    with pytest.raises(ValueError):
        store.append("rides", store.read("rides"))


def test_current_version_types(spark, sf001):
    types = dict(d.run_riders_current_versions(spark, sf001).dtypes)
    assert types["current_batch_no"] == types["versions"] == "bigint"

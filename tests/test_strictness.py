"""Strict JSON, tables that survive a failed rebuild, streams under a new checkpoint, and result types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart import session
from tripmart.functions.json_amounts import json_object_total
from tripmart.operators.loading import TableStore
from tripmart.plans import documents
from tripmart.sinks.warehouse import store_table
from tripmart.sources.jsonl import parse_json_lines
from tripmart.streaming.landing import stream_ride_merges


def test_only_whole_objects_become_records(spark):
    # Made-up lines: three good ones, four bad ones and three blank ones.
    good = ['{"a":1}', ' \t{"a":2} ', '{"a":3}\r']
    bad = ['{"a":4} trailing', '{"a":5} {"a":6}', '{"a":7}, {"a":8}', '{"a":9,"a":10}', '{"a":1}] x', '{"a":1}} x', "[1]"]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad, "", "\t", " \r"]], "text string")
    records, quarantine = parse_json_lines(lines, "text", "a int", [])
    assert sorted(r.a for r in records.collect()) == [1, 2, 3]
    assert sorted(r.text for r in quarantine.collect()) == sorted(bad)


def test_amounts_need_one_object(spark):
    rows = spark.createDataFrame([('{"a":1,"b":2.5}',), ('{"a":1} x',), ('{"a":1,"a":2}',), ("[1]",), (None,)], "t string")
    assert [r[0] for r in rows.select(json_object_total("t")).collect()] == [3.5, None, None, None, None]


def test_a_failed_rebuild_keeps_the_stored_table(spark):
    root = session.run_folder(session.prepare(spark), "test-rebuild")
    store_table(spark.range(3), "tripmart_test", "rebuilt", root)
    with pytest.raises(Exception, match="broken on purpose"):
        store_table(spark.range(5).select(F.raise_error(F.lit("broken on purpose")).alias("id")), "tripmart_test", "rebuilt", root)
    assert spark.table("tripmart_test.rebuilt").count() == 3
    again = store_table(spark.table("tripmart_test.rebuilt").filter("id > 0"), "tripmart_test", "rebuilt", root)
    assert again.count() == 2


def test_a_new_checkpoint_loads_new_ride_batches(spark, sf0001):
    session.prepare(spark)
    root = session.run_folder(spark, "test-stream-merge")
    rides = session.read_table(spark, sf0001, "ride_documents")
    store = TableStore.fresh(spark, root, "tripmart_test")
    for batch in (1, 2):
        rides.filter(f"batch_id = {batch}").coalesce(1).write.parquet(f"{root}/in-{batch}")
        stream_ride_merges(spark, f"{root}/in-{batch}", rides.schema, store, f"{root}/checkpoint-{batch}")
    expected = rides.filter("batch_id <= 2").select("record_hash").distinct().count()
    assert store.read("rides").count() == expected
    before = {t: sorted(map(str, store.read(t).collect())) for t in ("rides", "rides__passengers", "rides__stops")}
    # The same files under yet another checkpoint are a real replay: nothing changes.
    stream_ride_merges(spark, f"{root}/in-1", rides.schema, store, f"{root}/checkpoint-3")
    stream_ride_merges(spark, f"{root}/in-2", rides.schema, store, f"{root}/checkpoint-4")
    assert before == {t: sorted(map(str, store.read(t).collect())) for t in before}


def test_current_versions_types(spark, sf0001):
    found = dict(documents.run_riders_current_versions(spark, sf0001).dtypes)
    assert found["current_batch_no"] == "bigint" and found["versions"] == "bigint"

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripmart.operators.ordering import nth_row
from tripmart.plans.lake import pickups_in_range
from tripmart.sources.generate import generate_rows, labelled, sum_of_square_roots
from tripmart.streaming import paged_api


def test_square_root_series(spark):
    assert math.isclose(sum_of_square_roots(spark, 5), 8.382332347441762)
    roots = generate_rows(spark, 1, 100, {"root": F.sqrt("id")})
    assert math.isclose(nth_row(roots, [F.col("id")], 13).first().root, 3.605551275463989)


def test_labels_and_generated_rows(spark):
    rows = generate_rows(spark, 1, 4, {"name": labelled("Person")}).collect()
    assert [r.name for r in rows] == ["Person_1", "Person_2", "Person_3"]


def test_range_end_at_midnight_or_whole_day(spark):
    df = spark.createDataFrame(
        [("2022-06-30 00:00:00",), ("2022-06-30 10:00:00",), ("2022-07-01 00:00:00",), ("2022-05-31 23:59:59",)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("lpep_pickup_datetime"))
    assert pickups_in_range(df, "2022-06-01 00:00:00", "2022-06-30 00:00:00").count() == 1
    assert pickups_in_range(df, "2022-06-01 00:00:00", "2022-06-30 00:00:00", whole_days=True).count() == 2


def test_paged_source_batch_read(spark, tmp_path):
    # Made-up stored responses: feed 3 has two pages, an empty page and a stale page after it.
    rec = '[{"vendor_name": "V", "Trip_Pickup_DateTime": "2009-06-14 23:23:00", "Total_Amt": 9.4}]'
    for page, body in [(1, rec), (2, rec), (3, "[]"), (4, rec)]:
        folder = tmp_path / "feed_id=3" / f"page_no={page}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text(body + "\n")
    rows = paged_api.read_api_pages(spark, str(tmp_path)).collect()
    assert sorted((r.feed_id, r.page_no, r.record_index) for r in rows) == [(3, 1, 0), (3, 2, 0)]

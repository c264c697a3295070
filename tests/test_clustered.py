"""Files clustered by two columns."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tripmart import session
from tripmart.plans import lake
from tripmart.sinks.clustered import write_clustered


def groups_read(path: str, column: str, value: int) -> float:
    """Share of the row groups that a filter for ``value`` can't skip."""
    may_hold = []
    for file in Path(path).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        spans = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        may_hold += [s.has_min_max and s.min <= value <= s.max for s in spans]
    return sum(may_hold) / len(may_hold)


def test_filters_on_either_zone_skip_row_groups(spark, sf001, tmp_path):
    trips = session.read_table(session.prepare(spark), sf001, "yellow_trips")
    write_clustered(trips, f"{tmp_path}/both", ["PULocationID", "DOLocationID"], rows_per_file=trips.count() // 64)
    for column in ("PULocationID", "DOLocationID"):
        shares = [groups_read(f"{tmp_path}/both", column, zone) for zone in (20, 74, 132, 200, 250)]
        assert sum(shares) / len(shares) < 0.35
    stored = spark.read.parquet(f"{tmp_path}/both")
    assert stored.exceptAll(trips).isEmpty() and trips.exceptAll(stored).isEmpty()


@pytest.mark.parametrize("pairs", [[(None, None), (1, None), (None, 2)], [(7, 7)], []])
def test_a_shared_pair_fills_several_files(spark, tmp_path, pairs):
    rows = [(a, b, i) for a, b in pairs for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b long, n int")
    write_clustered(df, f"{tmp_path}/out", ["a", "b"], rows_per_file=100)
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/out").collect())) == sorted(map(str, df.collect()))
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in Path(f"{tmp_path}/out").glob("*.parquet")]
    assert max(sizes) <= max(200, len(rows) // 4)


def test_each_file_is_reported_once(spark, sf0001):
    files = lake.run_yellow_trip_files_by_zones(spark, sf0001).collect()
    assert sum(f.trips for f in files) == session.read_table(spark, sf0001, "yellow_trips").count()
    assert all(f.first_pickup_zone <= f.last_pickup_zone and f.first_dropoff_zone <= f.last_dropoff_zone for f in files)

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from tripmart.operators import impute
from tripmart.operators.impute import impute_upper_median, upper_medians
from tripmart.operators.ordering import add_row_index


def test_upper_median_small_cases(spark):
    df = spark.createDataFrame(
        [(1.0, None, 5.0), (2.0, None, float("nan")), (3.0, None, None), (4.0, None, 7.0)],
        "a double, b double, c double",
    )
    m = upper_medians(df, ["a", "b", "c"])
    assert m == {"a": 3.0, "b": None, "c": 7.0}
    filled = impute_upper_median(df, ["a", "b", "c"]).collect()
    assert [r.c for r in filled] == [5.0, 7.0, 7.0, 7.0]
    assert all(r.b is None for r in filled)


def test_row_index_independent_of_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 3, 17):
        rows = add_row_index(df.repartition(parts), [F.col("k")], partitions=parts).collect()
        assert sorted((r.row_index, r.k) for r in rows) == [(i, i) for i in range(5000)]


def test_upper_median_narrows_all_columns(spark, monkeypatch):
    monkeypatch.setattr(impute, "BINS", 4)
    values = [float((i * 7919) % 1000) / 7 for i in range(1000)]
    wide = [10.0 ** (i % 600 - 300) * (-1) ** i for i in range(999)] + [float("inf")]
    df = spark.createDataFrame(list(zip(values, wide, [1.5] * 1000)), "x double, y double, z double")
    assert impute.upper_medians(df, ["x", "y", "z"]) == {"x": sorted(values)[500], "y": sorted(wide)[500], "z": 1.5}

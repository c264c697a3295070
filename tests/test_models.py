from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.naming import ColumnNameError, snake_case, snake_case_columns


def test_snake_case_rule():
    assert snake_case("VendorID") == "vendor_id"
    assert snake_case("PULocationID") == "pu_location_id"
    assert snake_case("RatecodeID") == "ratecode_id"
    assert snake_case("lpep_pickup_datetime") == "lpep_pickup_datetime"
    assert snake_case("Trip_Distance") == "trip_distance"


def test_snake_case_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int")
    with pytest.raises(ColumnNameError):
        snake_case_columns(df)
    df = spark.createDataFrame([(1,)], "`1st` int")
    with pytest.raises(ColumnNameError):
        snake_case_columns(df)

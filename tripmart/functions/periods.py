"""Periods and lake folders derived from monthly file names.

A monthly file is named ``<service>_tripdata_<YYYY>-<MM>.<ext>``; its service,
year and month come from the name, never from the rows inside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_PATTERN = r"^(.*)_tripdata_(\d{4})-(\d{2})"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_service(c: str | Column) -> Column:
    return F.regexp_extract(_c(c), FILE_PATTERN, 1)


def file_year(c: str | Column) -> Column:
    return F.regexp_extract(_c(c), FILE_PATTERN, 2).cast("int")


def file_month(c: str | Column) -> Column:
    return F.regexp_extract(_c(c), FILE_PATTERN, 3).cast("int")


def file_period(c: str | Column) -> Column:
    """'YYYY-MM' of the file."""
    return F.format_string("%04d-%02d", file_year(c), file_month(c))


def file_period_underscore(c: str | Column) -> Column:
    """'YYYY_MM' of the file."""
    return F.format_string("%04d_%02d", file_year(c), file_month(c))


def month_padded(c: str | Column) -> Column:
    return F.lpad(file_month(c).cast("string"), 2, "0")


def lake_folder(c: str | Column) -> Column:
    """'<service>/<YYYY>/<MM>' for the file."""
    return F.concat_ws("/", file_service(c), file_year(c).cast("string"), month_padded(c))

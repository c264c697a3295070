"""Snake-case column names.

An underscore goes before a capital that follows a lower-case letter or a
digit, or that follows a capital and precedes a lower-case letter; then the
name is lower-cased. ``VendorID`` becomes ``vendor_id``, ``PULocationID``
becomes ``pu_location_id`` and ``Trip_Distance`` becomes ``trip_distance``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_VALID = re.compile(r"[a-z_][a-z0-9_]*")


class ColumnNameError(ValueError):
    """A renamed column is not a valid snake-case name, or two names collide."""


def snake_case(name: str) -> str:
    return _BOUNDARY.sub("_", name).lower()


def check_names(names: list[str]) -> None:
    """Raise unless every name is snake case and no two are equal."""
    bad = [n for n in names if not _VALID.fullmatch(n)]
    if bad:
        raise ColumnNameError(f"not snake case: {bad}")
    seen: set[str] = set()
    dups = sorted({n for n in names if n in seen or seen.add(n)})
    if dups:
        raise ColumnNameError(f"names collide: {dups}")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column to snake case, checking the result."""
    names = [snake_case(c) for c in df.columns]
    check_names(names)
    return df.toDF(*names)

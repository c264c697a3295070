"""Normalising nested documents into a flat parent table and child tables.

Struct fields become columns named by their snake-cased path joined with
``__`` (``coordinates.start.lon`` becomes ``coordinates__start__lon``); each
list becomes a child table with one row per element, linked to its parent by
the parent's key and the element's position. Everything is a projection or a
``posexplode``, so it runs per row inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructType

from tripmart.functions.naming import check_names, snake_case

SEPARATOR = "__"


def _leaves(dtype: DataType, path: list[str], expr: Column, keep_lists: bool = False) -> list[tuple[str, Column]]:
    if isinstance(dtype, StructType):
        out = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, [*path, f.name], expr.getField(f.name), keep_lists))
        return out
    if isinstance(dtype, ArrayType) and not keep_lists:
        return []
    if isinstance(dtype, NullType):
        expr = expr.cast(StringType())
    return [(SEPARATOR.join(snake_case(p) for p in path), expr)]


def flatten_structs(df: DataFrame, keep_lists: bool = False) -> DataFrame:
    """One column per struct leaf, named by its snake-cased path.

    Lists are left out for their child tables, or with ``keep_lists`` kept as
    list columns in place. A NULL struct gives NULL leaves; an always-NULL
    field without a type becomes text.
    """
    cols: list[Column] = []
    names: list[str] = []
    for f in df.schema.fields:
        for name, expr in _leaves(f.dataType, [f.name], F.col(f"`{f.name}`"), keep_lists):
            cols.append(expr.alias(name))
            names.append(name)
    check_names(names)
    return df.select(*cols)


def list_columns(df: DataFrame) -> list[str]:
    """Top-level columns that hold lists."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def child_table(df: DataFrame, key: str, list_col: str, key_name: str | None = None) -> DataFrame:
    """One row per element of ``list_col``: the parent's key, the element's 0-based
    position and the element's fields (snake-cased). Empty and NULL lists give no rows."""
    elem = df.schema[list_col].dataType.elementType
    exploded = df.select(F.col(key).alias(key_name or key), F.posexplode(F.col(f"`{list_col}`")).alias("position", "__e"))
    if isinstance(elem, StructType):
        fields = [F.col("__e").getField(f.name).alias(snake_case(f.name)) for f in elem.fields]
    else:
        fields = [F.col("__e").alias("value")]
    return exploded.select(key_name or key, F.col("position").cast("int").alias("position"), *fields)


def child_tables(df: DataFrame, key: str) -> dict[str, DataFrame]:
    """Every list column as a child table, named by the snake-cased list name."""
    return {snake_case(c): child_table(df, key, c) for c in list_columns(df)}


TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def promote_timestamps(df: DataFrame, candidates: Sequence[str] | None = None) -> DataFrame:
    """Turn text columns whose every non-NULL value is a time ``YYYY-MM-DD HH:MM:SS[.f]``
    into timestamp columns; one aggregate over the data decides for all columns.

    A column with any other value, or with no value at all, stays text.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if candidates is not None:
        text = [c for c in text if c in candidates]
    if not text:
        return df
    stats = df.agg(
        *[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(text)],
        *[
            F.count_if(
                F.col(c).isNotNull() & (~F.col(c).rlike(TIMESTAMP_TEXT) | F.col(c).try_cast("timestamp_ntz").isNull())
            ).alias(f"bad_{i}")
            for i, c in enumerate(text)
        ],
    ).first()
    times = {c for i, c in enumerate(text) if stats[f"n_{i}"] > 0 and stats[f"bad_{i}"] == 0}
    return df.select(
        *[
            F.col(c).try_cast("timestamp_ntz").alias(c) if c in times else F.col(f"`{c}`")
            for c in df.columns
        ]
    )

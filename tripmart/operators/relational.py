"""Joins and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is taken on the (small, usually stored) side itself; a larger
    side is left to Spark's shuffle joins.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` once per role: for role ``r`` on fact column ``roles[r]``,
    adding ``r_<column>`` for each of ``columns``."""
    out = fact
    for role, fact_key in roles.items():
        side = dim.select(
            F.col(key).alias(f"__{role}_key"),
            *[F.col(c).alias(f"{role}_{c}") for c in columns],
        )
        out = out.join(side, out[fact_key] == side[f"__{role}_key"], how).drop(f"__{role}_key")
    return out


def union_common_columns(frames: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Stack frames on the columns they share, in the first frame's order,
    tagging each row with its frame's name. Duplicates are kept."""
    items = list(frames.items())
    first_cols = items[0][1].columns
    common = [c for c in first_cols if all(c in df.columns for _, df in items[1:])]
    out = None
    for tag, df in items:
        part = df.select(*common, F.lit(tag).alias(tag_column))
        out = part if out is None else out.unionByName(part)
    return out

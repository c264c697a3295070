"""A pandas step applied to bounded chunks of rows.

The step's own module is shipped to the Python workers by value, so the
workers need no copy of this package on their path.

The rows stay in their Spark partitions; the batches that Arrow hands to the
Python worker are cut to at most ``chunk_rows`` rows, so memory per call is
bounded however large a partition is.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType



class ChunkTooLarge(RuntimeError):
    """A chunk arrived with more rows than allowed."""


def map_chunks(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType,
    chunk_rows: int = 1000,
) -> DataFrame:
    """Apply ``fn`` to chunks of at most ``chunk_rows`` rows; ``fn`` must treat rows independently."""

    def run(batches):
        for chunk in batches:
            for start in range(0, len(chunk), chunk_rows):
                piece = chunk.iloc[start : start + chunk_rows]
                if len(piece) > chunk_rows:
                    raise ChunkTooLarge(len(piece))
                yield fn(piece)

    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)
    return df.mapInPandas(run, schema)

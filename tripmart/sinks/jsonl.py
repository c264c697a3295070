"""JSON Lines sink: one object per row, every field present, times with microseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines; NULL is written as ``null``, not left out."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIME_FORMAT)
        .json(path)
    )

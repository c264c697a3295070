"""JSON Lines sources.

``read_jsonl`` reads files with a declared schema. ``parse_json_lines`` turns
rows of raw text lines into records: blank lines are skipped, a line that is
one JSON object becomes a record, and any other line goes to a quarantine
with its file and line number, so one bad line never fails the load. Text after
the object and repeated keys make a line bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.strict_json import is_blank, is_json
from tripmart.sinks.jsonl import TIME_FORMAT


def read_jsonl(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read JSON Lines with a declared schema; a malformed line fails the read."""
    return (
        spark.read.schema(schema_ddl)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIME_FORMAT)
        .json(path)
    )


def parse_json_lines(lines: DataFrame, text_col: str, schema_ddl: str, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into parsed records and quarantined lines.

    Returns ``(records, quarantine)``: ``records`` holds the ``keep`` columns
    and the fields of ``schema_ddl`` (missing fields NULL, unknown ones
    ignored); ``quarantine`` holds the ``keep`` columns and the line text.
    """
    text = F.col(text_col)
    tagged = lines.filter(~is_blank(text)).withColumn("__ok", is_json(text, "OBJECT"))
    records = tagged.filter("__ok").select(*keep, F.from_json(text, schema_ddl).alias("__doc")).select(*keep, "__doc.*")
    quarantine = tagged.filter(~F.col("__ok")).select(*keep, text.alias("text"))
    return records, quarantine

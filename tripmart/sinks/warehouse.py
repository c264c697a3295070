"""Stored tables and views in the session catalog.

A stored table is Parquet at an explicit location, registered in the catalog
under a database. Replacing a table writes the new rows to a new location and
repoints the name, so a reader of the old table never sees a half-written one
and a table may be rebuilt from a query that reads its previous version.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it does not exist; an existing one is kept."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def store_table(df: DataFrame, database: str, name: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace ``database.name`` with the rows of ``df``; return the stored table."""
    spark = df.sparkSession
    create_database(spark, database)
    version = f"v_{uuid.uuid4().hex[:12]}"
    written = f"{name}_{version}"
    writer = df.write.format("parquet").option("path", f"{root.rstrip('/')}/{database}/{name}/{version}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{written}`")
    return repoint_table(spark, database, written, name)


def repoint_table(spark: SparkSession, database: str, written: str, name: str) -> DataFrame:
    """Give the completely written external table ``written`` the name ``name``, in place of an older one."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.sql(f"ALTER TABLE `{database}`.`{written}` RENAME TO `{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def create_partitioned_table(spark: SparkSession, database: str, name: str, schema: StructType, partition_by: list[str], location: str) -> None:
    """Create an empty table at ``location`` whose partitions :func:`replace_partitions` replaces one by one."""
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    fields = sorted(schema.fields, key=lambda f: f.name in partition_by)  # partition columns come last
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{location}'"
    )


def replace_partitions(rows: DataFrame, database: str, name: str, touched: DataFrame) -> DataFrame:
    """Make ``rows`` the only ones in the ``touched`` partitions of a table; all others keep their files.

    ``touched`` lists the partitions, its columns being those that the table is
    partitioned by. One that gets no row is emptied. ``rows`` may come from the
    table itself: they are kept in the shared checkpoint folder before any file
    is replaced. Columns that the table lacks are added to it.
    """
    spark, table = rows.sparkSession, f"`{database}`.`{name}`"
    parts = touched.columns
    kept = rows.checkpoint()
    stored = spark.table(table)
    new = [f for f in kept.schema.fields if f.name not in stored.columns]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
        stored = spark.table(table)
    aligned = [(F.col(f"`{f.name}`") if f.name in kept.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema.fields]
    kept.select(*aligned).hint("rebalance", *parts).write.mode("overwrite").insertInto(table)
    same = reduce(and_, [touched[c].eqNullSafe(kept[c]) for c in parts])
    values = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored.schema.fields if f.name not in parts)
    for row in touched.join(kept.select(*parts).distinct(), same, "left_anti").collect():
        place = ", ".join(f"`{c}` = " + ("NULL" if row[c] is None else f"'{row[c]}'") for c in parts)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({place}) SELECT {values} WHERE false")
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(table)


def store_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so that later SQL can use it; nothing is computed."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_external_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    glob: str | None = None,
    schema_ddl: str | None = None,
) -> DataFrame:
    """Name Parquet files under ``location`` (matching ``glob``) as a table, copying nothing.

    Files added later that match the pattern appear on the next read; folder
    partitions present at registration are recovered into the catalog.
    """
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    cols = f"({schema_ddl})" if schema_ddl else ""
    opts = f"OPTIONS (pathGlobFilter '{glob}')" if glob else ""
    spark.sql(f"CREATE TABLE `{database}`.`{name}` {cols} USING parquet {opts} LOCATION '{location}'")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        spark.sql(f"MSCK REPAIR TABLE `{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")

"""Session settings and shared storage locations.

Every job pins the session time zone to UTC: trip times carry no zone, and
truncating them to hours or months must not shift them.

Jobs that store tables write below one shared folder. A cluster names that
folder in ``spark.tripmart.root``; when it is unset, the folder that the
cluster names in ``spark.checkpoint.dir`` is used, so stored tables and
checkpoints live side by side on shared storage that survives the loss of an
executor. A session with neither falls back to its catalog's warehouse
location, and only then is a checkpoint folder set, below that location.
Each job run takes a fresh sub-folder, so concurrent or repeated runs never
overwrite one another's intermediate files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_SETTING = "spark.tripmart.root"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
DATABASE_SETTING = "spark.tripmart.database"
DEFAULT_DATABASE = "tripmart"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC, and a checkpoint folder when none is set."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder below which jobs store tables."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tripmart"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tripmart-runs/{job}-{uuid.uuid4().hex[:12]}"


def database(spark: SparkSession) -> str:
    """Catalog database that holds the stored models."""
    return spark.conf.get(DATABASE_SETTING, None) or DEFAULT_DATABASE


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

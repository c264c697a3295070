"""Session settings of jobs that hand whole texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmart.session import prepare

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def prepare_texts(spark: SparkSession) -> SparkSession:
    """As for every job; also at most 1000 rows go to Python at once.

    A row holds a whole text here, and each task has several batches in memory,
    on both sides. A lower limit that the session already has stays. Results do
    not depend on it.
    """
    prepare(spark)
    limit = int(spark.conf.get(BATCH_SETTING))
    if limit <= 0 or limit > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)
    return spark

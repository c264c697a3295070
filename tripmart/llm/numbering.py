"""Places of texts in the order of their keys.

Operators that keep the earliest of equal passages need one number for each
text to compare and to pack. Where whole keys tell the texts apart, that number
follows from the key alone. Only other tables need a join with the numbers, and
the texts pass through that join once, however often they are read afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.operators.ordering import add_row_index
from tripmart.session import run_folder

BROADCAST_ROWS = 500_000


def number_texts(docs: DataFrame, key: str, text: str, name: str = "at", limit: int = 1 << 62) -> DataFrame:
    """The same rows with a column ``name``, a number from 0 on and below ``limit`` that grows with the key.

    A null key comes first. Rows with equal keys are ordered by a hash of their
    text; rows that repeat both have the same number. Numbers may have gaps.
    """
    marked = docs.select(F.col(key).alias("__number_key"), F.xxhash64(text).alias("__number_mark"))
    if isinstance(docs.schema[key].dataType, IntegralType):
        keys = marked.groupBy("__number_key").agg((F.min("__number_mark") < F.max("__number_mark")).alias("several"))
        low, high, several = keys.agg(F.min("__number_key"), F.max("__number_key"), F.max("several")).first()
        if not several and (low is None or high - low + 1 < limit):
            return docs.withColumn(name, F.coalesce(F.col(key).cast("long") - F.lit(low or 0).cast("long") + 1, F.lit(0).cast("long")))
    numbers = add_row_index(marked.distinct(), [F.col("__number_key"), F.col("__number_mark")], name).checkpoint()
    same_text = F.col(key).eqNullSafe(F.col("__number_key")) & (F.xxhash64(text) == F.col("__number_mark"))
    small = numbers.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    numbered = docs.join(F.broadcast(numbers) if small else numbers, same_text).drop("__number_key", "__number_mark")
    if small:
        return numbered
    folder = run_folder(docs.sparkSession, "numbered-texts")
    numbered.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)

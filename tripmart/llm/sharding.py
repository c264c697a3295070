"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and given a fractional
rank there. Sorting by that rank interleaves the sources in proportion, so
any stretch of the order holds the whole mixture, and equal cuts of the order
are the shards. Shard sizes in rows differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.ranking import bucket_count, rank_in_groups, seeded_unit
from tripmart.session import prepare, read_table


def shard_start(shard: Column, rows: int, shards: int) -> Column:
    """The place of a shard's first row when ``rows`` are cut into ``shards`` of equal size."""
    return F.ceil(shard.cast("long") * F.lit(rows).cast("long") / F.lit(shards)).cast("long")


def interleaved_shards(rows: DataFrame, shards: int, key: str, source: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows without a source form a source of their own. Rows without a key, and
    rows that repeat a key, are placed like any other; rows equal in every
    column may swap places. An empty table gives an empty result. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    ties = [c for c, kind in kept.dtypes if c not in (source,) and not kind.startswith("map")]
    n = kept.count()
    buckets = bucket_count(kept, n)
    sizes = kept.groupBy(F.col(source).alias("__source")).agg(F.count(F.lit(1)).alias("__rows"))
    shuffled = rank_in_groups(kept.withColumn("__shuffle", seeded_unit(seed, key)), [source], "__shuffle", ties, buckets, "__rank")
    spread = (
        shuffled.join(sizes, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("__share", (F.col("__rank") + 0.5) / F.col("__rows"))
        .select(*kept.columns, "__share")
    )
    ordered = rank_in_groups(spread.withColumn("__all", F.lit(0)), ["__all"], "__share", [source, *ties], buckets, "__place")
    shard = F.floor(F.col("__place") * shards / F.lit(max(n, 1))).cast("int")
    first = shard_start(F.col("shard"), n, shards)
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("__place") - first).select(*kept.columns, "shard", "slot")


def run_mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the corpus's mixture of sources."""
    prepare(spark)
    text = F.col("text")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = interleaved_shards(rows, 8, "doc_id", "source")
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )

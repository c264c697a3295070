"""From raw documents to packed token sequences, stage by stage.

Each stage takes all documents that the stage before kept and returns the
documents it keeps, with its changes made; the last returns the sequences.
Between stages the documents are stored as Parquet in the shared folder, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.jaccard_join import near_duplicate_classes
from tripmart.llm.line_dedup import without_repeated_lines
from tripmart.llm.packing import pack_documents
from tripmart.llm.private_data import replace_private_data, surrogate_key
from tripmart.llm.quality import quality_score, train_quality
from tripmart.llm.texts import prepare_texts
from tripmart.operators.relational import broadcast_if_small
from tripmart.session import read_table, run_folder

BROADCAST_ROWS = 500_000


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not reject."""
    prepare_texts(spark)
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; one that had nothing else goes."""
    prepare_texts(spark)
    cleaned = without_repeated_lines(docs)
    return _recounted(cleaned.filter("lines_removed = 0 OR text <> ''").drop("lines_removed"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Of rows that repeat both id and text one stays. Other texts under a repeated
    id are documents of their own. Null and blank texts all stay.
    """
    prepare_texts(spark)
    rows = near_duplicate_classes(docs).groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    marked = rows.agg(F.max("stays").alias("__stays"), F.max("class_size").alias("__size"), F.count(F.lit(1)).alias("__rows"))
    # Only documents to drop, and those whose row is repeated, are looked up.
    changed = marked.filter("NOT __stays OR (__rows > 1 AND __size > 1)").select("__id", "__hash", "__stays").checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    kept = docs.join(broadcast_if_small(changed, BROADCAST_ROWS), same, "left_anti")
    repeated = changed.filter("__stays")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(broadcast_if_small(repeated, BROADCAST_ROWS), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    prepare_texts(spark)
    return _recounted(replace_private_data(docs, surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of at most 2048 tokens."""
    prepare_texts(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed sequences."""
    prepare_texts(spark)
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Exact duplicates by exchanging compressed fingerprints instead of texts.

Each block of rows sends its sorted fingerprints, Golomb-coded, to the owners
of the fingerprint ranges. An owner answers every block with a bitmap of the
fingerprints that another block sent too. Only rows marked there, or repeated
within their block, can have a copy; their texts alone are shuffled and
compared byte by byte. A text that fills a third of the corpus is one
fingerprint per block and, after map-side grouping, one text per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.texts import prepare_texts
from tripmart.operators.relational import broadcast_if_small
from tripmart.session import read_table

# Fingerprints have this many bits more than numbering the rows takes, so about 1 row in 256 is suspected wrongly.
SPARE_BITS = 8
OWNER_ROWS = 4_000_000  # fingerprints that one owner compares in memory
BROADCAST_ROWS = 1_000_000


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Sorted distinct values below 2**``bits`` as Golomb-Rice coded gaps: all quotients in unary, then all remainders."""
    shift = rice_shift(len(values), bits)
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(-1)) - 1
    quotients = np.zeros(int((gaps >> shift).sum()) + len(gaps), dtype=np.uint8)
    quotients[np.cumsum((gaps >> shift) + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(np.concatenate([quotients, remainders.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(code: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` values that ``golomb_encode`` packed."""
    shift = rice_shift(n, bits)
    flags = np.unpackbits(np.frombuffer(code, dtype=np.uint8))
    ends = np.flatnonzero(flags)[:n]
    low = flags[ends[-1] + 1 :][: n * shift].reshape(n, shift).astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64))
    gaps = ((np.diff(ends, prepend=-1) - 1) << shift) + low
    return np.cumsum(gaps + 1) - 1


def rice_shift(n: int, bits: int) -> int:
    """Remainder bits: about log2 of the mean gap between ``n`` values."""
    return max(0, bits - max(1, n).bit_length())


def fold_case(text: str | None) -> bytes:
    """A text's UTF-8 bytes with only A-Z lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, block and SHA-256 of the folded text of every row."""
    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for at, batch in enumerate(batches):
            blocks = pa.array(np.full(batch.num_rows, (part << 20) + at // 32, dtype=np.int64))
            digests = pa.array([hashlib.sha256(fold_case(t.as_py())).digest() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), blocks, digests], [key, "block", "digest"])

    return source.mapInArrow(digest, f"`{key}` {kind}, block long, digest binary")


def _fingerprints(digests: pd.Series, bits: int) -> np.ndarray:
    """The first ``bits`` bits of each digest."""
    lead = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8").astype(np.uint64)
    return (lead >> np.uint64(64 - bits)).astype(np.int64)


def _owners(values: np.ndarray, bits: int, owners: int) -> np.ndarray:
    """The owner of each fingerprint: equal ranges of their leading bits, of which 32 are enough to tell owners apart."""
    lead = min(bits, 32)
    return ((values >> (bits - lead)) * owners) >> lead


def suspects(digests: DataFrame, key: str, rows: int, owners: int) -> DataFrame:
    """Keys of the rows whose fingerprint occurs more than once."""
    bits = min(48, max(1, rows).bit_length() + SPARE_BITS)
    kind = digests.schema[key].dataType.simpleString()

    def send(block: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(_fingerprints(block["digest"], bits))
        owner = _owners(values, bits, owners)
        cuts = np.append(0, np.flatnonzero(np.diff(owner)) + 1)
        parts = np.split(values, cuts[1:])
        return pd.DataFrame(
            {
                "owner": owner[cuts],
                "block": block["block"].iloc[0],
                "n": [len(p) for p in parts],
                "code": [golomb_encode(p, bits) for p in parts],
            }
        )

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        values = [golomb_decode(code, n, bits) for code, n in zip(sent["code"], sent["n"])]
        found, times = np.unique(np.concatenate(values), return_counts=True)
        common = found[times > 1]
        marks = [np.packbits(np.isin(v, common, assume_unique=True)).tobytes() for v in values]
        return pd.DataFrame({"block": sent["block"], "owner": sent["owner"], "n": sent["n"], "bitmap": marks})

    def mark(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, times = np.unique(own := _fingerprints(block["digest"], bits), return_counts=True)
        flags = [np.unpackbits(np.frombuffer(a.bitmap, dtype=np.uint8))[: a.n] for a in answers.sort_values("owner").itertuples()]
        shared = values[(np.concatenate(flags) == 1) | (times > 1)]
        return block.loc[np.isin(own, shared), [key]]

    sent = digests.groupBy("block").applyInPandas(send, "owner long, block long, n long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "block long, owner long, n long, bitmap binary")
    return digests.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(mark, f"`{key}` {kind}")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``keep_id`` (the largest key with an equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are after lower-casing A-Z; null counts as
    empty. Rows that repeat both key and text share one fate: they are all
    marked kept or all dropped. Null keys sort below all others; a group of
    null keys alone is kept and has a null ``keep_id``.
    """
    # Kept in the shared checkpoint folder, so a block holds the same rows each time it is read.
    digests = _digests(docs, key, text).checkpoint()
    rows = digests.count()
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // OWNER_ROWS))
    suspected = suspects(digests, key, rows, owners).distinct().withColumnRenamed(key, "__key").checkpoint()
    compared = docs.select(key, text).join(broadcast_if_small(suspected, BROADCAST_ROWS), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    groups = (
        compared.groupBy(F.translate(F.coalesce(text, F.lit("")), upper, lower).cast("binary").alias("__text"))
        .agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.unhex(F.sha2("__text", 256)).alias("__digest"), "keep_id", "group_size")
    )
    joined = digests.join(groups, F.col("digest") == F.col("__digest"), "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col(key)).otherwise(F.col("keep_id"))
    return joined.select(
        key,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col(key)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    prepare_texts(spark)
    return exact_copies(read_table(spark, tables_dir, "documents"))

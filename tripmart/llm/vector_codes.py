"""Vectors compressed to one code byte for each part, by codebooks learned from whole numbers.

Every component becomes a whole number. Vectors are stored in blocks that hold,
for each dimension, the distinct numbers that occur in it and each vector's
index into them. To compare a block with a codebook, the squared differences
between the distinct numbers and all entries are tabulated once; the distances
of the vectors' parts are then rows gathered from these tables and added up.

All sums are of whole numbers, so neither the order of rows nor the number of
tasks changes a codebook. The driver holds the codebooks and nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.relational import broadcast_if_small
from tripmart.session import prepare, read_table

BLOCK = 8192  # vectors in a block, so that an index takes two bytes
LARGEST = 1 << 26  # whole numbers end here on both sides, so that squares add up within 64 bits
BROADCAST_ROWS = 500_000


def usable(vector: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    return np.clip(np.floor(scale * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


class Block:
    """The vectors of one block: per dimension the distinct numbers and each vector's index into them."""

    def __init__(self, indexes: np.ndarray, numbers: list[np.ndarray]):
        self.indexes, self.numbers = indexes, numbers

    @classmethod
    def of(cls, rows: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in rows.T]
        return cls(np.array([i for _, i in found], dtype=np.uint16).reshape(rows.shape[1], len(rows)), [n for n, _ in found])

    def distances(self, entries: np.ndarray, dimensions: slice) -> np.ndarray:
        """Squared distances of every vector's part to the codebook's ``entries``."""
        total = np.zeros((self.indexes.shape[1], len(entries)), dtype=np.int64)
        for index, numbers, goal in zip(self.indexes[dimensions], self.numbers[dimensions], entries.T):
            total += ((numbers[:, None] - goal) ** 2)[index]
        return total

    def sums(self, nearest: np.ndarray, n_entries: int, dimensions: slice) -> np.ndarray:
        """For every entry the number of parts nearest to it, then their componentwise sums."""
        out = [np.bincount(nearest, minlength=n_entries)]
        for index, numbers in zip(self.indexes[dimensions], self.numbers[dimensions]):
            seen = np.bincount(nearest * len(numbers) + index, minlength=n_entries * len(numbers))
            out.append(seen.reshape(n_entries, -1) @ numbers)
        return np.array(out).T


def part_slices(dimensions: int, parts: int) -> list[slice]:
    """Consecutive parts, equal if the dimensions can be dealt equally."""
    return [slice(dimensions * i // parts, dimensions * (i + 1) // parts) for i in range(parts)]


def _store_blocks(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """One row for each block: its keys and labels, the indexes and the distinct numbers of its dimensions."""
    source = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}

    def store(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        rows = table["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        block = Block.of(whole_numbers(rows, scale))
        lists = [pa.ListArray.from_arrays([0, table.num_rows], table[c].chunk(0)) for c in ("key", "label")]
        numbers = pa.array([[n.tolist() for n in block.numbers]], pa.list_(pa.list_(pa.int64())))
        return pa.RecordBatch.from_arrays([*lists, pa.array([block.indexes.tobytes()]), numbers], ["keys", "labels", "indexes", "numbers"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK // 4):
                held.append(batch.slice(at, BLOCK // 4))
                if sum(b.num_rows for b in held) > BLOCK - BLOCK // 4:
                    yield store(pa.Table.from_batches(held))
                    held = []
        if held:
            yield store(pa.Table.from_batches(held))

    # Read again in every round, from the shared folder.
    return source.mapInArrow(blocks, f"keys array<{kinds['key']}>, labels array<{kinds['label']}>, indexes binary, numbers array<array<long>>").checkpoint()


def _read(batch: pa.RecordBatch) -> Iterator[Block]:
    for indexes, numbers in zip(batch["indexes"], batch["numbers"]):
        columns = [np.array(n, dtype=np.int64) for n in numbers.as_py()]
        yield Block(np.frombuffer(indexes.as_py(), np.uint16).reshape(len(columns), -1), columns)


def _learn(blocks: DataFrame, codebooks: np.ndarray, slices: list[slice]) -> np.ndarray:
    """The codebooks (entries by dimensions) after one round: every entry becomes the mean of the parts nearest to it."""
    n_entries = len(codebooks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in _read(batch):
                found = [block.sums(block.distances(codebooks[:, s], s).argmin(axis=1), n_entries, s).ravel() for s in slices]
                total = total + np.concatenate(found)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    sums = blocks.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(len(slices) * n_entries + codebooks.size, dtype=np.int64)
    for row in sums.collect():  # as many rows as the codebooks have numbers, and one for each entry
        found[row["place"]] = row["total"]
    learned, at = codebooks.copy(), 0
    for s in slices:
        width = 1 + s.stop - s.start
        own = found[at : at + n_entries * width].reshape(n_entries, width)
        at += n_entries * width
        used = own[:, 0] > 0
        learned[used, s] = own[used, 1:] // own[used, :1]
    return learned


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of entries by dimensions.

    The first frame has ``key``, ``label``, ``code`` (one byte for each part:
    the index of the nearest entry, the lower one of two equally near) and
    ``error`` (the squared distances summed over the parts). The codebooks start
    as the vectors with the smallest keys; an entry that no part is nearest to
    stays as it is. With fewer vectors than ``entries`` there are fewer entries.

    Vectors that are null, hold a null or a number that isn't finite, or have
    another length than the vector with the smallest key take no part.
    Components beyond 2**26 / ``scale`` count as that. Repeated keys are rows of
    their own; null keys are last. An empty table gives an empty frame.
    """
    kept = vectors.select(key, vector, label).filter(usable(vector))
    first = [r[0] for r in kept.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {vectors.schema[key].dataType.simpleString()}, `{label}` {vectors.schema[label].dataType.simpleString()}, code binary, error long"), np.zeros((0, 0), np.int64)
    dimensions = len(first[0])
    kept = kept.filter(F.size(vector) == dimensions)
    if any(len(v) != dimensions for v in first):
        first = [r[0] for r in kept.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()]
    codebooks, slices = whole_numbers(np.array(first).reshape(-1, dimensions), scale), part_slices(dimensions, parts)
    blocks = _store_blocks(kept, key, vector, label, scale)
    for _ in range(rounds):
        codebooks = _learn(blocks, codebooks, slices)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(_read(batch)):
                distances = [block.distances(codebooks[:, s], s) for s in slices]
                codes = np.array([d.argmin(axis=1) for d in distances], dtype=np.uint8).T
                error = sum(d.min(axis=1) for d in distances)
                own = [batch["keys"][row].values, batch["labels"][row].values]
                yield pa.RecordBatch.from_arrays([*own, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [key, label, "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    return blocks.mapInArrow(assign, f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, code binary, error long"), codebooks


def with_group_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``: the ``error`` summed over all rows with the same label, null being one."""
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col(label).alias("__label")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(broadcast_if_small(sums, BROADCAST_ROWS), F.col(label).eqNullSafe(F.col("__label"))).drop("__label")


def codebook_digest(codebooks: np.ndarray, parts: int) -> str:
    """SHA-256 of all entries' decimal numbers by part, entry and place in the part, joined by commas."""
    numbers = [str(x) for s in part_slices(codebooks.shape[1], parts) for entry in codebooks[:, s] for x in entry.tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's code of eight parts, with its error, its label's error and the codebooks' digest."""
    prepare(spark)
    coded, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = codebook_digest(codebooks, 8)
    return with_group_error(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

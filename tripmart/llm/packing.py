"""Packing documents into token sequences of a fixed capacity.

Texts are tokenised once and cut into pieces no longer than the capacity.
How pieces share sequences depends only on their lengths, so it is planned on
the count of pieces of each length, a table no longer than the capacity
however many documents there are. Pieces above a third of the capacity, of
which two at most fit together, are matched greedily, each with the largest
partner that fits. Smaller pieces then go, largest first, to the tightest gap
that holds them. Every piece finds its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.ranking import bucket_count, rank_in_groups, seeded_unit
from tripmart.llm.texts import prepare_texts
from tripmart.llm.vocabulary import byte_encoding
from tripmart.session import read_table

END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every row and cut it: its key, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Each document ends with the id 0, so null and empty texts are one piece of
    one token. Of a document longer than ``capacity`` the first piece is the
    short one.
    """
    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(tokenizer_path).encode_ordinary
        for batch in batches:
            rows, out = [], []
            for row, value in enumerate(batch.column(1)):
                ids = np.array(encode(value.as_py() or ""), dtype="<u4").tobytes() + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    begin = 0 if piece == 0 else stop - capacity
                    rows.append(row)
                    out.append((piece, begin, stop - begin, zlib.crc32(ids[4 * begin : 4 * stop])))
            table = np.array(out, dtype=np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(table[:, 0].astype(np.int32)), *map(pa.array, table[:, 1:].T.copy())]
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, as rows (length, first rank, first sequence, offset).

    The piece of a length with rank ``first rank + i`` goes to sequence
    ``first sequence + i`` at ``offset``; a row holds up to the next row of its
    length.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences (first, how many)
    plan: list[tuple[int, int, int, int]] = []
    sequences = 0

    def put(length: int, first: int, n: int, offset: int) -> None:
        plan.append((length, placed[length], first, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for partner in (p for p in large if p <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                put(length, sequences, pairs, 0)
                put(partner, sequences, pairs, length)
                gaps[capacity - length - partner].append((sequences, pairs))
                sequences += pairs
        if left[length]:
            gaps[capacity - length].append((sequences, left[length]))
            sequences += left[length]
            put(length, sequences - left[length], left[length], 0)
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap < capacity and not gaps.get(gap):
                gap += 1
            each = gap // length
            if gap < capacity:
                first, run = gaps[gap].pop()
            else:
                first, run = sequences, -(-left[length] // each)
                sequences += run
            full = min(run, left[length] // each)
            filled = [(full, each)] if full else []
            if full < run and left[length] - full * each:
                filled.append((1, left[length] - full * each))
            for n, items in filled:
                for i in range(items):
                    put(length, first, n, capacity - gap + i * length)
                gaps[gap - items * length].append((first, n))
                first, run = first + n, run - n
            if run:
                gaps[gap].append((first, run))
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` up to ``capacity``.

    Sequences are filled from offset 0 without gaps. Pieces equal in every
    column may swap places; an empty table gives an empty result.
    """
    # Kept in the shared checkpoint folder: the counts and the ranks must come from the same rows.
    stored = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    starts = plan[:, 0] << 44 | plan[:, 1]
    spread = stored.withColumn("__spread", seeded_unit(0, key, "piece"))
    ranked = rank_in_groups(spread, ["length"], "__spread", [key, "piece", "ids_crc32"], bucket_count(stored, sum(counts.values())), "__rank").drop("__spread")
    columns = stored.columns
    names = [*columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "__rank"))
            row = plan[np.searchsorted(starts, length << 44 | rank, side="right") - 1]
            found = [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3].copy())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces in sequences of at most 2048 tokens."""
    prepare_texts(spark)
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and pack their pieces; the tokenizer file defaults to the one in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, path, capacity), capacity)

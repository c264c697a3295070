"""Byte-level BPE encoding by ranked merges, and decoding by joining pieces.

The vocabulary is a table of byte strings and their ranks. A word starts as
single bytes; the neighbouring pair whose joined bytes rank lowest is merged,
leftmost first, until no joined pair is in the table. Each task folds every
distinct word it meets once and looks repeats up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.texts import prepare_texts
from tripmart.llm.words import WordEncoder
from tripmart.session import read_table

# How the vocabulary's texts are cut into pieces before merging.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ranks of a vocabulary file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Fold the ranked merges over one piece; the time grows as n log n with its length."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once merged away
    start = list(range(-1, n))  # where the part that ends here starts
    pairs = [(ranks[two], i, i + 2) for i in range(n - 1) if (two := piece[i : i + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, i, to = heappop(pairs)
        middle = end[i]
        if not middle or middle >= n or end[middle] != to:
            continue
        end[i], end[middle], start[to] = to, 0, i
        if to < n and (rank := ranks.get(piece[i : end[to]])) is not None:
            heappush(pairs, (rank, i, end[to]))
        if i and (rank := ranks.get(piece[start[i] : to])) is not None:
            heappush(pairs, (rank, start[i], to))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


@lru_cache(maxsize=1)
def _coder(path: str) -> tuple[WordEncoder, list[bytes]]:
    """One encoder for each worker process and vocabulary, and the bytes of every id."""
    ranks = load_ranks(path)
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    cut = regex.compile(PIECE_PATTERN)

    def encode(text: str) -> list[int]:
        return [i for piece in cut.findall(text) for i in merge_piece(piece.encode(), ranks)]

    return WordEncoder(encode), pieces


def encode_text(text: str | None, ranks_path: str) -> bytes:
    """A text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
    return _coder(ranks_path)[0].ids(text)


def decode_ids(ids: bytes, ranks_path: str) -> bytes:
    """The bytes that packed ids stand for."""
    pieces = _coder(ranks_path)[1]
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``ids`` (packed) and ``decoded`` (the bytes the ids stand for).

    Every row gives one row, repeated and null keys included. Null and empty
    texts have no ids.
    """
    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # ids take several times the room of their text
                part = batch.slice(at, 256)
                ids = [encode_text(t.as_py(), ranks_path) for t in part.column(1)]
                decoded = [decode_ids(i, ranks_path) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], [key, "ids", "decoded"])

    return source.mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded binary")


def run_byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes."""
    prepare_texts(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(read_table(spark, tables_dir, "documents"), path)
    return coded.selectExpr(
        "doc_id",
        "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )

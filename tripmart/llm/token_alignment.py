"""Links between the tokens that two tokenizers cut the same texts into.

Both token sequences of a text cover the same bytes. Wherever a token of each
ends at the same byte, the two are linked and the text is cut: between two cuts
lies the smallest group of tokens that covers the same bytes in both.

The sequences are walked in lockstep: two NumPy arrays hold where every lane
stands in either sequence, one step moves all lanes, and lanes that are through
are taken out. A text is one lane for every ``LANE`` bytes, so a long one takes
no more steps than a short one.

How often two ids are linked is counted over all texts from each text's own
counts, which are stored in the shared folder and read again to be compared
with the totals.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.texts import prepare_texts
from tripmart.llm.vocabulary import byte_encoding
from tripmart.session import read_table, run_folder

LANE = 512  # bytes
TEXT_BYTES = 4_000_000  # aligned at once, or one text
BROADCAST_PAIRS = 2_000_000
SPACE = "▁"  # stands for a space in the second vocabulary


class Tokenizers:
    """Two tokenizers, the bytes of all their tokens, and their ids as text."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.first = byte_encoding(byte_level_path)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        first = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (first, self.second_bytes)]
        # An id as text with what follows it: a comma inside a group, at its end a bar or a semicolon.
        ids = range(max(len(first), len(self.second_bytes)))
        self.written = np.array([b"%d%s" % (i, mark) for i in ids for mark in (b",", b"|", b";")], dtype=object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of the text after a space; none if there is no text or they don't cover its bytes."""
        if not text:
            return [], []
        spaced = f" {text}"
        second = self.second.encode(text)
        if b"".join(map(self.second_bytes.__getitem__, second)) != spaced.encode():
            return [], []
        return self.first.encode_ordinary(spaced), second


@lru_cache(maxsize=1)
def _tokenizers(byte_level_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(byte_level_path, pieces_path)


def common_ends(first: np.ndarray, second: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens of two sequences that end at the same byte.

    ``first`` and ``second`` hold the ascending ends of all tokens; a lane runs
    from each of ``starts`` to the next one or the end.
    """
    a, b = (np.searchsorted(ends, starts, side="right") for ends in (first, second))
    stop_a, stop_b = np.append(a[1:], len(first)), np.append(b[1:], len(second))
    links = []
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = first[a], second[b]
        met = end_a == end_b
        links.append((a[met], b[met]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.sort(np.concatenate(side)) for side in zip(*links))


def align_batch(texts: list[str | None], tokenizers: Tokenizers) -> Iterator[tuple[int, int, int, bytes, np.ndarray, np.ndarray]]:
    """For each text the numbers of its tokens and links, its groups in writing, and its linked pairs of ids with their counts.

    A pair is one number: the first id times the size of the second vocabulary, plus the second id.
    """
    encoded = [tokenizers.encode(text) for text in texts]
    ids = [np.array([i for pair in encoded for i in pair[side]], dtype=np.int64) for side in (0, 1)]
    bounds = [np.cumsum([0, *(len(pair[side]) for pair in encoded)]) for side in (0, 1)]
    ends = [np.cumsum(lengths[own]) for lengths, own in zip(tokenizers.lengths, ids)]
    text_ends = np.append(0, ends[0])[bounds[0]]
    lanes = [np.arange(start, stop, LANE) for start, stop in zip(text_ends, text_ends[1:])]
    links = common_ends(*ends, np.concatenate([np.zeros(0, np.int64), *lanes]))
    # A group is written as its tokens of the first sequence, then those of the second.
    written = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
    after = np.append(0, links[1] + 1), links[0] + 1  # tokens of the other sequence that stand before a group's own
    for side in (0, 1):
        last = np.zeros(len(ids[side]), dtype=np.int64)
        last[links[side]] = 1
        group = np.cumsum(last) - last
        written[np.arange(len(last)) + after[side][group]] = tokenizers.written[3 * ids[side] + last * (1 + side)]
    pairs = ids[0][links[0]] * len(tokenizers.second_bytes) + ids[1][links[1]]
    in_text = np.searchsorted(links[0], bounds[0])
    for n in range(len(texts)):
        (a, b), (c, d), (e, f) = bounds[0][n : n + 2], bounds[1][n : n + 2], in_text[n : n + 2]
        yield int(b - a), int(d - c), int(f - e), b"".join(written[a + c : b + d].tolist())[:-1], *np.unique(pairs[e:f], return_counts=True)


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_first``, ``n_second``, ``n_links``, ``groups`` (as text), ``pairs`` and ``times`` (how often each pair is linked).

    ``groups`` lists the ids of either tokenizer, ``a1,a2|b1;a3|b2,b3``. Null and
    empty texts have no tokens, nor do texts whose bytes the second tokenizer
    changes. Repeated and null keys are rows of their own.
    """
    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(byte_level_path, pieces_path)
        for batch in batches:
            texts = batch.column(1)
            sizes = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
            cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                first, second, links, groups, pairs, times = zip(*align_batch(texts[start:stop].to_pylist(), tokenizers)) if stop > start else [()] * 6
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, t), *x]).astype(t))) for x, t in ((pairs, np.int64), (times, np.int32))]
                columns = [batch.column(0)[start:stop], *(pa.array(x, pa.int64()) for x in (first, second, links)), pa.array(groups, pa.binary()), *lists]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_first", "n_second", "n_links", "groups", "pairs", "times"])

    return source.mapInArrow(align, f"`{key}` {kind}, n_first long, n_second long, n_links long, groups binary, pairs array<long>, times array<int>")


def with_link_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to rows with ``pairs`` and ``times``.

    A pair's count is how many links of all rows have it. ``count_sum`` adds up
    the counts of a row's links; ``n_best`` is how many of them have the highest
    count of their second id. ``second_size`` is the size of the second
    vocabulary. The totals are sent to the rows in blocks of a bounded size.
    """
    folder = run_folder(aligned.sparkSession, "token-links")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    stored = aligned.sparkSession.read.parquet(f"{folder}/rows")
    links = stored.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("second", F.col("pair") % second_size)
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(f"{folder}/counts")
    totals = aligned.sparkSession.read.parquet(f"{folder}/counts")
    blocks = totals.count() // BROADCAST_PAIRS + 1

    def found(block: int) -> DataFrame:
        own = totals if blocks == 1 else totals.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)
        met = links.join(F.broadcast(own), "pair")
        return met.groupBy("__row").agg(F.sum(F.col("count") * F.col("times")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"))

    sums = reduce(DataFrame.union, [found(i) for i in range(blocks)])
    if blocks > 1:
        sums = sums.groupBy("__row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    rows = stored.drop("pairs", "times").join(sums, "__row", "left").drop("__row")
    return rows.fillna(0, ["count_sum", "n_best"])


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens of two tokenizers, aligned: their numbers, links and groups."""
    prepare_texts(spark)
    folder = os.environ["TOKENIZER_DIR"]
    pieces_path = os.path.join(folder, "piece_bpe_32k.model")
    size = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    aligned = align_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), pieces_path)
    digest = F.when(F.col("n_links") == 0, "").otherwise(F.sha2("groups", 256))
    short = aligned.select("doc_id", "n_first", "n_second", "n_links", digest.alias("groups_sha256"), "pairs", "times")
    counted = with_link_counts(short, size)
    # Every common end makes one link and closes one group.
    return counted.selectExpr("doc_id", "n_first AS n_a", "n_second AS n_b", "n_links AS n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

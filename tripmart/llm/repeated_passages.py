"""Bytes removed from a corpus that belong to a passage which occurs earlier.

Every string of ``LENGTH`` bytes is a window. Windows with equal bytes have to
meet, wherever they are, without sending each one:

* Each window is filed under its anchor, the run of 16 bytes in it with the
  smallest hash. Neighbouring windows mostly share their anchor and travel as
  one piece of text, so there is a piece for every 40 bytes or so, and equal
  windows always have equal anchors.
* Anchors that occur once in the corpus are dropped, by a bitmap of the others.
* Equal pieces are folded to the earliest one. Where an anchor has several
  different pieces, their texts go to one shard, whose suffix array, made by
  induced sorting, shows all windows that begin with the same ``LENGTH`` bytes.
* Pieces of an anchor that has very many different ones are cut into their
  windows, which Spark groups by their hashes, so no shard holds too much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.numbering import number_texts
from tripmart.llm.suffix_array import later_occurrences, words_at
from tripmart.llm.texts import prepare_texts
from tripmart.operators.relational import broadcast_if_small
from tripmart.session import read_table, run_folder

LENGTH = 100
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1  # anchors to choose from in a window, and windows in a piece at most
BITMAP_BITS = 27, 29  # fewest and most; the bitmap only saves work: a bit set by another anchor costs a needless comparison
PLACE = 1 << 10  # a run of windows as one number: its start times this, plus its length
CROWDED = 4096  # different pieces of one anchor
SHARD_BYTES = 2_000_000
TEXT_BYTES = 2_000_000
BROADCAST_ROWS = 500_000
BROADCAST_PLACES = 4_000_000


def pieces_of(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of every piece of the documents that ``ends`` tells apart."""
    n = len(text)
    lengths = np.diff(ends, prepend=0)
    long = lengths >= LENGTH
    begins, counts = (ends - lengths)[long], lengths[long] - LENGTH + 1
    if not counts.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    words = words_at(text)
    hashes = words * np.uint64(0x9E3779B97F4A7C15) ^ np.append(words[8:], np.zeros(min(8, n), np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The smallest hash in each window and the first place that has it, from running minima of blocks as long as a window.
    keyed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    blocks = np.concatenate([keyed, np.full(-n % SPAN + SPAN, np.iinfo(np.uint64).max)]).reshape(-1, SPAN)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(backward[windows], forward[windows + SPAN - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)))
    # Anchors were chosen for small hashes. The product spreads them over all numbers again, as the bitmap needs it.
    return windows[first], np.diff(np.append(first, len(windows))), (hashes[anchors[first]] * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of limited size, or one text, with the bytes of the last column and where each row's bytes end."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > start:
                part = batch.slice(start, stop - start)
                whole = b"".join((t or "").encode() for t in part.column(part.num_columns - 1).to_pylist())
                yield part, np.frombuffer(whole, np.uint8), sizes[start:stop].astype(np.int64) - (sizes[start - 1] if start else 0)


def _shared_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of the anchors that occur more than once, by the first ``bits`` bits of their hashes."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, ends in _text_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(pieces_of(text, ends)[2])], ["anchor"])

    shared = docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bit = F.shiftrightunsigned("anchor", 64 - bits)
    words = shared.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(anchor, {64 - bits}) & 63 AS INT)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _shared_pieces(docs: DataFrame) -> DataFrame:
    """Pieces whose anchor may occur more than once: ``at`` (the document), ``start``, ``n`` windows, ``anchor``, ``piece`` (a hash), ``again`` (in the same document)."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    used = min(max(BITMAP_BITS[0], (chars // 16).bit_length()), BITMAP_BITS[1])
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, used))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, ends in _text_batches(batches):
            windows, counts, anchors = pieces_of(text, ends)
            bits = anchors.view(np.uint64) >> np.uint64(64 - used)
            shared = np.flatnonzero(bitmap.value[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63)).astype(np.int64) & 1)
            windows, counts, anchors = windows[shared], counts[shared], anchors[shared]
            whole = text.tobytes()
            hashes = np.array([xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(windows.tolist(), (windows + counts + LENGTH - 1).tolist())], dtype=np.uint64).view(np.int64)
            rows = np.searchsorted(ends, windows, side="right")
            order = np.lexsort((windows, hashes, anchors, rows))
            same = [column[order][1:] == column[order][:-1] for column in (rows, anchors, hashes)]
            again = np.zeros(len(rows), dtype=bool)
            again[order[1:]] = same[0] & same[1] & same[2]
            begins = np.append(0, ends[:-1])[rows]
            columns = [batch.column(0).take(pa.array(rows)), *map(pa.array, (windows - begins, counts, anchors, hashes, again))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "start", "n", "anchor", "piece", "again"])

    return docs.select("at", "text").mapInArrow(cut, "at long, start long, n long, anchor long, piece long, again boolean")


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents with the ``places`` (structs) listed for them."""
    lists = places.groupBy("at").agg(F.collect_list("place").alias("places"))
    if how == "inner":
        lists = lists.checkpoint()
        if (lists.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_PLACES:
            lists = broadcast_if_small(lists, BROADCAST_ROWS)
    return docs.join(lists, "at", how).select("at", "places", "text")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of pieces (``at``, ``start``, ``n``, ``anchor``)."""
    found = _with_places(docs, wanted.select("at", F.struct("start", "n", "anchor").alias("place")), "inner")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(1)
            rows = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            start, n, anchor = (places.flatten().field(c) for c in ("start", "n", "anchor"))
            texts = [t.encode() for t in batch.column(2).to_pylist()]
            cut = [texts[row][a:b] for row, a, b in zip(rows.tolist(), start.to_pylist(), (start.to_numpy() + n.to_numpy() + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), start, n, anchor, pa.array(cut, pa.binary())], ["at", "start", "n", "anchor", "bytes"])

    return found.mapInArrow(pick, "at long, start long, n long, anchor long, bytes binary")


def repeated_in_shard(pieces: pa.Table) -> pa.RecordBatch:
    """Runs of windows (``at``, ``start``, ``n``) that have an earlier equal one among the pieces."""
    pieces = pieces.sort_by([("at", "ascending"), ("start", "ascending")])
    at, start = (pieces[c].to_numpy() for c in ("at", "start"))
    # Rows that repeat key and text bring the same piece more than once.
    pieces = pieces.take(np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (start[1:] != start[:-1]))))
    at, start, n = (pieces[c].to_numpy() for c in ("at", "start", "n"))
    text = np.frombuffer(b"".join(pieces["bytes"].to_pylist()), np.uint8)
    begins = np.cumsum(n + LENGTH - 1) - n - LENGTH + 1
    windows = np.arange(n.sum()) + np.repeat(begins - np.cumsum(n) + n, n)
    found = later_occurrences(text, windows, LENGTH)
    owner = np.searchsorted(begins, found, side="right") - 1
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1] + 1))) if len(found) else found
    own = owner[first]
    columns = at[own], start[own] + found[first] - begins[own], np.diff(np.append(first, len(found)))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["at", "start", "n"])


def _repeated_among_pieces(pieces: DataFrame) -> DataFrame:
    """Repeated windows of pieces with bytes, found by suffix arrays of shards that hold all pieces of their anchors."""

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > SHARD_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield repeated_in_shard(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield repeated_in_shard(pa.Table.from_batches(held))

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_shards, "at long, start long, n long")


def _repeated_among_windows(pieces: DataFrame) -> DataFrame:
    """Repeated windows of pieces with bytes, each window sent as a hash of 128 bits."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, start, n, _, piece in zip(*(batch.column(c).to_pylist() for c in range(5))):
                digests = pa.array([xxhash.xxh3_128_digest(piece[i : i + LENGTH]) for i in range(n)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([at] * n), pa.array(range(start, start + n)), digests], ["at", "start", "window"])

    windows = pieces.mapInArrow(cut, "at long, start long, window binary")
    firsts = windows.groupBy("window").agg(F.min(F.struct("at", "start")).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    return windows.join(firsts, "window").filter(F.struct("at", "start") > F.col("first")).select("at", "start", F.lit(1).cast("long").alias("n"))


def repeated_windows(docs: DataFrame, folder: str) -> DataFrame:
    """Runs of windows (``at``, ``start``, ``n``) of documents (``at``, ``text``) that also begin earlier."""
    pieces = _shared_pieces(docs)  # cut twice, which costs less than storing them
    firsts = pieces.filter("NOT again").groupBy("anchor", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    # Stored before the join, so that Spark can split the rows of a piece that is everywhere.
    found = pieces.join(firsts.drop("times").checkpoint(), ["anchor", "piece"], "left")
    judged = _store(found.selectExpr("at", "start", "n", "anchor", "again OR at > coalesce(first, at) AS repeated"), f"{folder}/judged")
    alone = judged.filter("NOT repeated")
    rivals = alone.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals")).filter("rivals > 1").checkpoint()
    texts = _store(_texts(docs, alone.join(rivals, "anchor")), f"{folder}/texts").join(broadcast_if_small(rivals.filter(F.col("rivals") > CROWDED).select("anchor").withColumn("crowded", F.lit(True)), BROADCAST_ROWS), "anchor", "left")
    columns = ["at", "start", "n", "anchor", "bytes"]
    few = _repeated_among_pieces(texts.filter("crowded IS NULL").select(columns))
    many = _repeated_among_windows(texts.filter("crowded").select(columns))
    return judged.filter("repeated").select("at", "start", "n").union(few).union(many)


def _with_lists(numbered: DataFrame, lists: DataFrame) -> DataFrame:
    """All texts, with the ``places`` listed for some. Only those are moved, told apart by one bit for each text."""
    bits = lists.groupBy(F.shiftright("at", 6).alias("__block")).agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("__bits")).checkpoint()
    if bits.count() > BROADCAST_ROWS:
        return numbered.join(lists, "at", "left")
    marked = numbered.join(F.broadcast(bits), F.shiftright("at", 6) == F.col("__block"), "left")
    listed = F.expr("coalesce(shiftrightunsigned(__bits, CAST(at & 63 AS INT)) & 1, 0) = 1")
    others = marked.filter(~listed).withColumn("places", F.lit(None).cast(lists.schema["places"].dataType))
    return marked.filter(listed).join(lists, "at").unionByName(others)


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).

    A byte goes if a string of ``LENGTH`` bytes around it also begins earlier:
    in a row with a smaller key, or before it in the same row. All strings are
    judged on the whole input. Matches don't cross rows; null counts as empty.
    Null keys come first; rows with equal keys are ordered by a hash of their
    text, and rows that repeat both count as one and all keep the same bytes.
    """
    spark = docs.sparkSession
    whole = docs.select(F.col(key).alias("__key"), F.coalesce(text, F.lit("")).alias("text"))
    numbered = number_texts(whole, "__key", "text")
    repeated = repeated_windows(numbered.select("at", "text"), run_folder(spark, "repeated-passages"))
    # A place is one number; rows are brought together before they are listed, as one task rarely has several of a document.
    places = repeated.select("at", (F.col("start") * PLACE + F.col("n")).alias("place")).repartition("at")
    joined = _with_lists(numbered, places.groupBy("at").agg(F.collect_list("place").alias("places")).checkpoint()).select("__key", "places", "text")
    kind = joined.schema["__key"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                rows = [keep_bytes(t.as_py().encode(), p) for p, t in zip(part.column(1), part.column(2))]
                columns = [pa.array([r[c] for r in rows], pa.int64() if c else pa.binary()) for c in range(4)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [key, "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(remove, f"`{key}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def keep_bytes(whole: bytes, places: pa.ListScalar) -> tuple[bytes, int, int, int]:
    """The bytes outside all windows that begin in ``places``, with the numbers of all and of removed bytes and of removed runs."""
    if places.values is None or not len(places.values):
        return whole, len(whole), 0, 0
    start, n = np.divmod(places.values.to_numpy(), PLACE)
    change = np.bincount(start, minlength=len(whole) + 1) - np.bincount(start + n + LENGTH - 1, minlength=len(whole) + 1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(whole, np.uint8)[~gone].tobytes()
    return kept, len(whole), len(whole) - len(kept), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes that no earlier passage of 100 bytes covers."""
    prepare_texts(spark)
    left = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

A document is the set of its five-word shingles. In every run each set follows
a path of tokens sampled from it by MinHash; sets that share much share many
tokens, so they often take the same path. A path that many sets share is
followed further as long as that saves comparisons, and sets on longer paths
make more runs, so that the target recall holds for them too. All sets that
end on one path are compared with one another by their whole shingle sets.

Pairs are never listed: a comparison returns how many partners each set has and
just enough links to hold them together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.texts import prepare_texts
from tripmart.operators.relational import broadcast_if_small
from tripmart.session import read_table

TOKENS = 64  # sampled from each set
DEPTH = 3  # tokens on a path before sets are brought together
DEEPEST = 8  # tokens on the longest path
BUCKET = 4_000  # sets on one path before it is followed further
BLOCK = 512  # sets that one task compares with as many others
BROADCAST_ROWS = 500_000
MIX = np.random.default_rng(7).integers(1, 1 << 63, size=(2, TOKENS), dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """Hashes of words seen before, bounded in size."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-cased words; a shorter text is one shingle, a blank one none."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def sample_tokens(shingles: np.ndarray) -> np.ndarray:
    """MinHash: one 32-bit token for each of the sampling functions."""
    lowest = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[at : at + 4096, None] * MIX[0] + MIX[1]).min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def set_key(shingles: np.ndarray) -> bytes | None:
    """One key for equal sets; none for an empty set."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met on a path of ``depth`` tokens with the probability ``recall``.

    Such a pair has a binomial number of its sampled tokens in common.
    """
    common = [(math.comb(TOKENS, k) * threshold**k * (1 - threshold) ** (TOKENS - k), math.comb(k, depth) / math.comb(TOKENS, depth)) for k in range(TOKENS + 1)]
    runs = 1
    while sum(chance * (1 - meet) ** runs for chance, meet in common) > 1 - recall:
        runs += 1
    return runs


def similar_sets(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """For each two sets whether their Jaccard similarity is ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        held = np.zeros((len(sets), column[high - 1] + 1 - at), np.float32)
        held[row[low:high], column[low:high] - at] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what a symmetric matrix of links does, one fewer than its members for each group."""
    links, unseen = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        todo = [root] if unseen[root] else []
        unseen[root] = False
        while todo:
            at = todo.pop()
            new = np.flatnonzero(linked[at] & unseen).tolist()
            unseen[new] = False
            links += [(at, other) for other in new]
            todo += new
    return links


def meeting_places(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``set_key``, ``path`` and ``n`` for each path that a set ends on together with others, ``n`` sets in all."""
    needed = {depth: runs_needed(threshold, recall, depth) for depth in range(DEPTH, DEEPEST + 1)}
    waiting, first, places = sets.select("set_key", "tokens", F.lit(0.0).alias("done")), 0, []
    while True:
        runs = range(first, first + needed[DEPTH])
        order = [(4 * np.random.default_rng([11, run]).permutation(TOKENS) + 1).tolist() for run in runs]
        starts = [F.struct(F.lit(i).alias("run"), F.xxhash64(F.lit(run), *[F.substring("tokens", at, 4) for at in order[i][:DEPTH]]).alias("path")) for i, run in enumerate(runs)]
        walked = waiting.select("set_key", "tokens", "done", F.inline(F.array(*starts)))
        shared = walked.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
        places.append(walked.join(broadcast_if_small(shared.filter(F.col("n") <= BUCKET), BROADCAST_ROWS), "path").select("set_key", "path", "n"))
        crowded = shared.filter(F.col("n") > BUCKET)
        if crowded.isEmpty():
            return reduce(DataFrame.union, places).checkpoint()
        rows, ended = walked.join(broadcast_if_small(crowded, BROADCAST_ROWS), "path").checkpoint(), []
        for depth in range(DEPTH, DEEPEST):
            token = F.substr("tokens", F.element_at(F.array(*[F.lit(o[depth]) for o in order]), F.col("run") + 1), F.lit(4))
            forked = rows.withColumn("fork", F.xxhash64("path", token))
            parts = forked.groupBy("path", "fork").agg(F.count(F.lit(1)).alias("m"), F.first("n").alias("whole"))
            # One more token takes 1 / threshold times the runs, so it must leave fewer than threshold times the pairs.
            pays = parts.groupBy("path").agg((F.sum(F.col("m") * F.col("m")) < threshold * F.first("whole") * F.first("whole")).alias("pays"))
            forks = parts.drop("whole").join(pays, "path").checkpoint()
            split = forked.join(broadcast_if_small(forks, BROADCAST_ROWS), ["path", "fork"]).checkpoint()
            moved = split.filter("pays").withColumn("path", F.col("fork")).withColumn("n", F.col("m")).select(rows.columns)
            ended += [split.filter("NOT pays").select(*rows.columns, F.lit(depth).alias("depth")), moved.filter(F.col("n") <= BUCKET).withColumn("depth", F.lit(depth + 1))]
            rows = moved.filter(F.col("n") > BUCKET)
            if rows.isEmpty():
                break
        last = reduce(DataFrame.union, [*ended, rows.withColumn("depth", F.lit(DEEPEST))]).checkpoint()
        places.append(last.filter("n > 1").select("set_key", "path", "n"))
        worth = F.element_at(F.array(*[F.lit(1 / needed[depth]) for depth in needed]), F.col("depth") - DEPTH + 1)
        done = last.groupBy("set_key").agg((F.first("done") + 1 + F.sum(worth - 1 / needed[DEPTH])).alias("done")).filter("done < 0.999999").checkpoint()
        waiting, first = sets.select("set_key", "tokens").join(done, "set_key"), runs.stop


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``class_id`` (the smallest key of its class), ``class_size``, ``links``, ``text_hash`` and ``stays``.

    Documents whose shingle sets have a Jaccard similarity of ``threshold`` or
    more share a class, directly or through others. ``links`` counts the
    other sets that are as similar to the document's own; copies of a set share
    its links. ``stays`` marks the one document of each class to
    keep: the smallest key and, where rows repeat it, the smallest ``text_hash``;
    only rows that repeat both share the mark. Null and blank texts stand alone,
    and null keys come after all others.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), text)
    kind = source.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sampled = [], []
            for value in batch.column(2):
                shingles = shingle_set(value.as_py())
                keys.append(set_key(shingles))
                sampled.append(sample_tokens(shingles).tobytes() if len(shingles) else None)
            columns = [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(sampled, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "set_key", "tokens"])

    sketched = source.mapInArrow(sketch, f"id {kind}, text_hash long, set_key binary, tokens binary").checkpoint()
    place = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")
    same_set = sketched.filter("set_key IS NOT NULL").groupBy("set_key")
    firsts = same_set.agg(F.min(place).alias("first"), F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies"))
    sets = firsts.withColumn("id", F.col("first.id")).checkpoint()
    found = _compared(docs.select(key, text), meeting_places(sets, threshold, recall), sets, threshold)

    joined = components(found.filter("b IS NOT NULL").select("a", "b"))
    degree = found.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    rooted = sets.select("set_key", "first", "copies").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    members = rooted.select("set_key", "root").join(classes, "root").join(degree, "set_key", "left").drop("root")
    alone = F.col("class_size").isNull()
    return sketched.drop("tokens").join(members, "set_key", "left").select(
        F.col("id").alias(key),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        "text_hash",
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash")))).alias("stays"),
    )


def _compared(docs: DataFrame, places: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """How many ``links`` a set ``a`` has, in parts to be added up, and links (``a``, ``b``) that hold the similar sets together."""
    met = places.groupBy("set_key").agg(F.collect_list("path").alias("paths")).checkpoint()
    wanted = sets.join(met, "set_key", "left_semi").select(F.col("id").alias("__id")).distinct().checkpoint()
    key, text = docs.columns

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(value.as_py()) for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], ["set_key", "shingles"])

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        path, across = tile["path"].iloc[0], tile["low"].iloc[0] < tile["high"].iloc[0]
        block, keys = tile["block"].to_numpy(), tile["set_key"].to_numpy()
        # A pair that meets on several paths counts on the lowest, and there in the one tile of its two blocks.
        here = block[:, None] != block if across else ~np.eye(len(tile), dtype=bool)
        lower = defaultdict(list)
        for row, paths in enumerate(tile["paths"]):
            for other in paths:
                if other < path:
                    lower[other].append(row)
        for rows in lower.values():
            here[np.ix_(rows, rows)] = False
        some = np.flatnonzero(here.any(axis=1))
        if not len(some):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        linked = similar_sets([np.frombuffer(s, np.uint64) for s in tile["shingles"].iloc[some]], threshold) & here[np.ix_(some, some)]
        keys, counts = keys[some], linked.sum(axis=1)
        rows = [(keys[i], None, counts[i]) for i in np.flatnonzero(counts)] + [(keys[i], keys[j], 0) for i, j in spanning_links(linked)]
        return pd.DataFrame(rows, columns=["a", "b", "links"])

    texts = docs.join(broadcast_if_small(wanted, BROADCAST_ROWS), F.col(key).eqNullSafe(F.col("__id")), "left_semi").select(text)
    shingles = texts.mapInArrow(gather, "set_key binary, shingles binary").dropDuplicates(["set_key"]).join(met, "set_key")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = places.withColumn("block", F.pmod(F.xxhash64("set_key", "path"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = dealt.select("set_key", "path", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).join(shingles, "set_key")
    return tiles.groupBy("path", "low", "high").applyInPandas(compare, "a binary, b binary, links long").checkpoint()


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    prepare_texts(spark)
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_hash", "stays")

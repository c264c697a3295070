"""Exact top-k search by inner product over a Voronoi partition.

Queries are grouped by their nearest pivot. Each group is summed up by its
radius around the pivot and by a score that every query in it is sure to
reach k times. A vector can be in a query's answer only if its score with the
pivot, plus the radius times its length, reaches that score, so it is sent to
those groups alone and scored there. Pivots decide only how much is sent,
never which answers come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import prepare, read_table

SAMPLE = 256  # vectors that the sure scores are taken from
PIVOTS = 12  # the first of them
GROUP_ROWS = 2_000  # queries that are scored together
BLOCK_ROWS = 5_000  # vectors that travel together
LANES = 8  # tasks that may share a group's vectors, at least
LANE_ROWS = 500_000  # vectors for each of them

PACKED = "ids binary, vectors binary"


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components as floor(scale * x); rows with a null id, vector or component, or a non-finite one, are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), whole.alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _pack(ids: np.ndarray, vectors: np.ndarray) -> dict[str, bytes]:
    return {"ids": ids.astype("<i8").tobytes(), "vectors": vectors.astype("<f8").tobytes()}


def top_inner_products(vectors: DataFrame, is_query: str, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For every row that the SQL condition ``is_query`` picks, its ``k`` best other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become floor(scale * x) and scores are whole inner products;
    ties go to the smaller id. Unusable vectors (see ``quantised``) take no
    part, and shorter vectors count as filled up with zeros. A query meets no
    row that carries its own id; of queries that repeat an id the smallest
    vector counts. An empty table, or a lone row, gives an empty result.
    """
    data = quantised(vectors, key, vector, scale)
    asked = quantised(vectors.filter(is_query), key, vector, scale).groupBy("id").agg(F.min("v").alias("v"))
    width, rows = data.agg(F.max(F.size("v")), F.count(F.lit(1))).first()
    width, lanes = width or 1, max(LANES, -(-rows // LANE_ROWS))
    sample = data.orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE).toPandas()
    known, known_ids = _matrix(sample["v"], width), sample["id"].to_numpy()
    pivots = known[:PIVOTS]

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["v"], width)
            away = np.sqrt(((x[:, None, :] - pivots) ** 2).sum(axis=2))
            scores = np.where(known_ids == batch["id"].to_numpy()[:, None], -np.inf, x @ known.T)
            sure = np.sort(scores, axis=1)[:, -k] if len(known) >= k else np.full(len(x), -np.inf)
            yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "pivot": away.argmin(axis=1), "away": away.min(axis=1), "sure": sure})

    grouped = asked.mapInPandas(group, "id long, v array<double>, pivot int, away double, sure double").checkpoint()
    groups = grouped.groupBy("pivot").agg(F.max("away").alias("radius"), F.min("sure").alias("sure"), F.count(F.lit(1)).alias("n")).toPandas()
    centres, radius, sure = pivots[groups["pivot"].to_numpy(dtype=int)], groups["radius"].to_numpy(), groups["sure"].to_numpy()
    parts = {int(g.pivot): -(-int(g.n) // GROUP_ROWS) for g in groups.itertuples()}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[at : at + BLOCK_ROWS].sort_values("id")
                ids, x = rows["id"].to_numpy(), _matrix(rows["v"], width)
                reach = x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * radius
                needed = reach * (1 + 1e-9) + 1 >= sure  # rounding never drops a vector
                yield pd.DataFrame(
                    [{"pivot": int(p), "lane": xxhash.xxh3_64_intdigest(ids[:1].tobytes()) % lanes, **_pack(ids[n], x[n])} for p, n in zip(groups["pivot"], needed.T) if n.any()],
                    columns=["pivot", "lane", "ids", "vectors"],
                )

    def gather(queries: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"pivot": queries["pivot"].iloc[0], **_pack(queries["id"].to_numpy(), _matrix(queries["v"], width))}])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, x = np.frombuffer(pair.ids, "<i8"), np.frombuffer(pair.vectors, "<f8").reshape(-1, width)
                own, q = np.frombuffer(pair.query_ids, "<i8"), np.frombuffer(pair.queries, "<f8").reshape(-1, width)
                for at in range(0, len(q), 200):
                    yield best(own[at : at + 200], q[at : at + 200], ids, x)

    def best(own: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> pd.DataFrame:
        scores = (q @ x.T).astype(np.int64)
        order = scores * len(ids) + np.arange(len(ids))[::-1]  # the smaller id wins a tie
        order[own[:, None] == ids] = np.iinfo(np.int64).min
        top = np.argpartition(order, max(0, len(ids) - k), axis=1)[:, -k:]
        query = np.repeat(np.arange(len(q)), top.shape[1])
        found = pd.DataFrame({"query_id": own[query], "vec_id": ids[top.ravel()], "score": scores[query, top.ravel()]})
        return found[found["query_id"] != found["vec_id"]]

    chunk = F.expr("CASE pivot " + " ".join(f"WHEN {p} THEN pmod(xxhash64(id), {n})" for p, n in parts.items()) + " END") if parts else F.lit(0)
    packed = grouped.withColumn("chunk", chunk).groupBy("pivot", "chunk").applyInPandas(gather, f"pivot int, {PACKED}")
    queries = packed.select("pivot", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    sent = data.mapInPandas(send, f"pivot int, lane int, {PACKED}")
    found = sent.join(queries, ["pivot", "lane"]).mapInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    prepare(spark)
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", 5)

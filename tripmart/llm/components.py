"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around: each node's larger neighbours, or its smaller ones and itself."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    around = down.union(down.select("b", "a")) if larger else down
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = around.join(lowest, "a")
    moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else met.select("b", F.col("low")).union(lowest)
    return moved.toDF("a", "b").filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, however far) for every node of ``links`` (``a``, ``b``) but the roots.

    Each round halves the distances at least, and its result is stored in the
    shared checkpoint folder.
    """
    before = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.toDF("node", "root")
        before = state

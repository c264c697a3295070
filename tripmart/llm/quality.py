"""Text quality by a regularised quadratic discriminant over document statistics.

Each class (good, poor) is a normal distribution over a dozen transformed
statistics of the whole text. Its covariance is shrunk towards the pooled one
and towards independence, then factored once; a text's score compares the two
log densities, each from a Mahalanobis distance by the cached factor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.texts import prepare_texts
from tripmart.session import read_table

# Byte classes whose shares of the text are statistics.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|", b"#$%&*@^~_=+<>{}[]\\/`", b"\n"]
TRAINING_ROWS = 20_000


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; null counts as empty."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    # Twenty plain characters are added, so that one capital or full stop does not mark a very short text.
    shares = [math.sqrt(counts[list(c)].sum() / (len(text) + 20)) for c in BYTE_CLASSES]
    distinct = len(set(words))
    repeats = sum(map(eq, words, words[1:]))
    return np.array(
        [
            *shares,
            math.log1p(len(words)),
            math.log1p(len(text) / n),
            math.log1p(distinct) / math.log1p(n),
            math.sqrt(repeats / n),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Two shrunken normal densities; index 0 is the poor class, 1 the good one."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors of the covariances
    offsets: np.ndarray  # log prior minus half the log determinant

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``statistics``."""
        x = (statistics - self.centre) / self.scale
        poor, good = (self.offsets[k] - 0.5 * (((x - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1) for k in (0, 1))
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit_discriminant(statistics: np.ndarray, good: np.ndarray, pooled: float = 0.1, ridge: float = 0.02) -> QualityModel:
    """Fit from labelled statistics.

    ``pooled`` is the weight of the covariance shared by both classes, ``ridge``
    the variance added to each standardised statistic. A class without rows
    takes the mean of all rows, so every text then scores by the prior.
    """
    centre, scale = (statistics.mean(axis=0), statistics.std(axis=0) + 1e-6) if len(statistics) else (0.0, 1.0)
    x = (statistics - centre) / scale
    width = statistics.shape[1]
    groups = [x[good == k] for k in (0, 1)]
    means = np.array([g.mean(axis=0) if len(g) else np.zeros(width) for g in groups])
    spreads = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    shared = sum(spreads) / max(1, len(x))
    factors, offsets = [], []
    for group, spread in zip(groups, spreads):
        own = spread / len(group) if len(group) else shared
        lower = np.linalg.cholesky((1 - pooled) * own + pooled * shared + ridge * np.eye(width))
        factors.append(np.linalg.inv(lower))
        offsets.append(math.log((len(group) + 1) / (len(x) + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(np.asarray(centre), np.asarray(scale), means, np.array(factors), np.array(offsets))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on documents with a ``quality`` label of 0 or 1, at most ``max_rows`` of them.

    Labels are taken in the order of a hash of their id, so the choice does not
    depend on how the tables are stored. Null labels, and labels without a
    document, take no part.
    """
    chosen = (
        labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").alias("__quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "__quality")
        .limit(max_rows)
    )
    measure = F.pandas_udf(lambda texts: pd.Series([text_statistics(t).tolist() for t in texts]), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(measure("text").alias("x"), "__quality").toPandas()
    width = len(text_statistics(""))
    return fit_discriminant(np.array(rows["x"].tolist(), dtype=float).reshape(-1, width), rows["__quality"].to_numpy())


def quality_score(text: str, model: QualityModel) -> Column:
    """The score of a text column, from 0 (poor) to 1 (good); null counts as empty."""
    score = F.pandas_udf(lambda texts: pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1))), "double")
    return score(text)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids, by a hash, is held out from training."""
    prepare_texts(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

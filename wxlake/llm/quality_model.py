"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.  Each partition sums its
share of the normal equations, so the ridge fit uses every labelled document without gathering
them.  An isotonic fit on labelled documents set aside turns scores into probabilities.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.host_rules import text_counts
from wxlake.llm.text import map_texts, read_table
from wxlake.session import checkpoint_root

LETTERS, CAPITALS, DIGITS, STOPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".!?")


def statistics(text: bytes) -> tuple[list[float]]:
    """What the classifier sees of a text; shares are of its words, characters or lines."""
    words, chars, symbols, copies, repeated = text_counts(text)
    own = text.split()
    n, size, lines = max(words, 1), max(chars, 1), text.count(b"\n") + 1

    def count(letters: bytes) -> int:
        return len(text) - len(text.translate(None, letters))

    return ([math.log1p(words), chars / n, math.sqrt(symbols / size), copies / lines, repeated / n, len(set(own)) / n,
             math.sqrt(count(CAPITALS) / size), math.sqrt(count(DIGITS) / size), math.sqrt(count(STOPS) / n),
             math.log1p(words / lines), count(LETTERS) / size, sum(len(w) < 4 for w in own) / n],)


class Kernel:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turns = rng.normal(0, 1 / width, (len(mean), features))
        self.shifts = rng.uniform(0, 2 * math.pi, features)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        own = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(own @ self.turns + self.shifts) * math.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(rows), 1))])


def fit_ridge(rows: DataFrame, kernel: Kernel, ridge: float) -> np.ndarray:
    """Ridge weights for ``label`` on the features of ``stats``, from sums over partitions."""
    size = len(kernel.shifts) + 1

    def partial(frames):
        total = np.zeros((size, size + 1))
        for frame in frames:
            if len(frame):
                z = kernel(np.stack(frame["stats"]))
                total += z.T @ np.hstack([z, frame["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"line": range(size), "sums": list(total)})

    def add(frame):
        return pd.DataFrame({"line": frame["line"][:1], "sums": [np.sum(np.stack(frame["sums"]), axis=0)]})

    sums = (rows.select("stats", "label").mapInPandas(partial, "line int, sums array<double>")
            .groupBy("line").applyInPandas(add, "line int, sums array<double>").toPandas())
    if sums.empty:
        return np.zeros(size)
    both = np.stack(sums.sort_values("line")["sums"])
    return np.linalg.solve(both[:, :size] + ridge * np.eye(size), both[:, size])


def isotonic(score: np.ndarray, weight: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing shares closest to those observed, by pooling neighbours out of order."""
    blocks: list[list[float]] = []
    for x, n, y in zip(score, weight, positive):
        blocks.append([x * n, n, y])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[1] for b in blocks]), np.array([b[2] / b[1] for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, doc: str = "doc_id", text: str = "text",
                  features: int = 256, width: float = 3.0, ridge: float = 1e-2, bins: int = 1000) -> DataFrame:
    """``doc_id`` and ``score`` for each document: the probability that its quality label is 1.

    Labels are learnt from the rows for which ``learnable`` holds.  NULL and empty texts have
    the statistics of an empty text and are scored by them; repeated rows stay repeated.
    Without usable labels every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    stats = map_texts(docs.select(F.col(f"`{doc}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text",
                      ["doc_id"], {"stats": "doubles"}, lambda: statistics).checkpoint()
    known = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").filter(learnable)
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    rows = stats.join(known, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5)))
    size = len(statistics(b"")[0])
    moments = rows.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if moments[0] is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    kernel = Kernel(np.array(moments[:size]), np.array(moments[size:]), features, width)
    weights = fit_ridge(rows.filter("fold > 0"), kernel, ridge)

    def raw(column: pd.Series) -> np.ndarray:
        return np.clip(kernel(np.stack(column)) @ weights, -0.5, 1.5)

    @F.pandas_udf("int")
    def bin_of(column: pd.Series) -> pd.Series:
        return pd.Series(np.round(raw(column) * bins).astype(int))

    held = (rows.filter("fold = 0").groupBy(bin_of("stats").alias("bin"))
            .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("bin").toPandas())
    steps, shares = (isotonic(held["bin"] / bins, held["n"], held["good"]) if len(held)
                     else (np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    @F.pandas_udf("double")
    def calibrated(column: pd.Series) -> pd.Series:
        return pd.Series(np.interp(raw(column), steps, shares))

    return stats.select("doc_id", calibrated("stats").alias("score"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of one fold in three are never learnt from."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold != 1)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

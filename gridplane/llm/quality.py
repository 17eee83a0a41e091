"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics, such as the share of
symbols or the mean word length. Every labelled text adds to the mean and the
covariance of its class; Spark sums them, so no sample is drawn. The covariances
are shrunk towards their diagonal and kept as Cholesky factors, and a score is the
difference of the two log densities, from Mahalanobis distances.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import cut_lineage, ship_package

STATISTICS = ["words", "word_length", "upper", "digits", "stops", "pipes", "symbols", "other_marks", "non_ascii", "lines", "new_words"]
SHRINKAGE = 0.1
THRESHOLD = 0.7

# What each byte counts as: 1 small letter, 2 capital, 3 digit, 4 sentence mark,
# 5 table mark, 6 symbol, 7 other mark, 8 part of a character outside ASCII, 9 line end.
KINDS = np.zeros(256, np.uint8)
for kind, characters in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)), (4, b".,;:?"), (5, b"|\t<>{}[]="),
                         (6, b"#$%&*@^~+"), (7, b"!\"'()-/\\_`"), (8, range(128, 256)), (9, b"\n")):
    KINDS[list(characters)] = kind


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, as logarithms of smoothed shares and counts."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for data, offsets in texts.slices(column):
        n = len(offsets) - 1
        kinds = np.bincount(texts.text_of(offsets) * 10 + KINDS[data], minlength=n * 10).reshape(n, 10).astype(float)
        starts, ends, first = texts.word_bounds(data, offsets)
        words = np.diff(first)
        hashes = texts.word_hashes(data, starts, ends)
        fresh = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])])
        marked = np.log((kinds[:, 2:9] + 0.5) / (words[:, None] + 10))
        size = np.log((kinds[:, 1:9].sum(axis=1) + 5) / (words + 1))
        lines = np.log((kinds[:, 9] + 1) / (words + 10))
        parts.append(np.column_stack([np.log1p(words), size, marked, lines, np.log((fresh + 1) / (words + 1))]))
    return np.concatenate(parts)


def described(text: Column) -> Column:
    """``array<double>`` of the statistics of a text column; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def describe(column: pa.Array) -> pa.Array:
        rows = statistics(column)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), pa.array(rows.ravel()))

    return describe(text)


class QuadraticDiscriminant:
    """Two Gaussian classes with shrunk covariances, each kept as a Cholesky factor."""

    def __init__(self, counts: list[float], sums: list[np.ndarray], products: list[np.ndarray], shrinkage: float = SHRINKAGE):
        self.prior = [math.log(c / sum(counts)) for c in counts]
        self.means = [s / c for s, c in zip(sums, counts)]
        self.factors = []
        for count, mean, product in zip(counts, self.means, products):
            spread = product / count - np.outer(mean, mean)
            least = np.diag(np.maximum(np.diag(spread), 0) + 1e-3)
            self.factors.append(np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * least + 1e-6 * np.eye(len(mean))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the second class."""
        density = []
        for prior, mean, factor in zip(self.prior, self.means, self.factors):
            away = np.linalg.solve(factor, (rows - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (away**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(rows: DataFrame, statistic: str = "statistics", label: str = "quality") -> QuadraticDiscriminant | None:
    """Fit on all rows with a label 0 or 1. Returns None unless both labels occur."""
    size = len(STATISTICS)
    x = [F.element_at(statistic, i + 1) for i in range(size)]
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("products"),
    ).orderBy("label").collect()
    if len(found) < 2:
        return None
    products = []
    for r in found:
        full = np.zeros((size, size))
        for (i, j), value in zip(upper, r.products):
            full[i, j] = full[j, i] = value
        products.append(full)
    return QuadraticDiscriminant([r.n for r in found], [np.array(r.sums) for r in found], products)


def score(statistic: Column, model: QuadraticDiscriminant | None) -> Column:
    """Probability of label 1 for a column of statistics; 0.5 without a model."""

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        rows = np.asarray(column.flatten()).reshape(-1, len(STATISTICS))
        return pa.array(model.score(rows) if model else np.full(len(rows), 0.5))

    return rate(statistic)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels that aren't held out.

    The texts are read once; fitting and scoring share the table of statistics.
    """
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = cut_lineage(docs.select("doc_id", held_out.alias("held_out"), described(F.col("text")).alias("statistics")))
    model = fit(rows.filter(~F.col("held_out")).join(labels, "doc_id"))
    scored = rows.select("doc_id", "held_out", score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

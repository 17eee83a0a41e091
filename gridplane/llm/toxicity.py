"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a text's grade exceeds ``k`` is the logistic function of one weighted
sum of its words and word beginnings less threshold ``k``: all grades share the weights, and the
thresholds are ordered. The expected severity is the sum of these chances. Training
takes a bounded sample of labelled texts; prediction reads every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import ship_package

BINS = 1 << 20
SAMPLE_PER_LABEL = 3000
BEGINNINGS = (4, 5, 6)
"""Lengths, in bytes, of the word beginnings that count besides whole words, so that all
inflected and compound forms of a stem add to one weight."""
LEAST_TEXTS = 4
LEAST_DEVIATION = 3.5
GRADES = 3
TOXIC_FROM = 0.5

# Words here are runs of letters: ASCII letters and bytes of characters outside ASCII.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bin and count of every distinct word or beginning, and the words of every text."""
    owners, bins, counts, sizes, done = [], [], [], [], 0
    for data, offsets in texts.slices(column):
        starts, ends, first = texts.word_bounds(data, offsets, NO_LETTER)
        owner, keys = np.repeat(np.arange(len(offsets) - 1), np.diff(first)), []
        for length in (0, *BEGINNINGS):
            long = ends - starts > length
            cut = starts[long] + length if length else ends
            hashes = texts.word_hashes(data, starts[long], cut) + np.uint64(length << 44)
            keys.append(owner[long] * BINS + (hashes >> np.uint64(44)).astype(np.int64))
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        owners.append(key // BINS + done)
        bins.append(key % BINS)
        counts.append(count)
        sizes.append(np.diff(first))
        done += len(offsets) - 1
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(owners), join(bins), join(counts), join(sizes)


def telling_words(owner: np.ndarray, bins: np.ndarray, grade: np.ndarray) -> np.ndarray:
    """Marks the word bins whose share of texts differs between grade 0 and the others
    by at least ``LEAST_DEVIATION`` standard deviations, in ``LEAST_TEXTS`` texts or more."""
    bad = grade > 0
    inside, all_ = np.bincount(bins[bad[owner]], minlength=BINS), np.bincount(bins, minlength=BINS)
    n, m = bad.sum(), (~bad).sum()
    share = all_ / (n + m)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n + 1 / m))
    return (all_ >= LEAST_TEXTS) & (np.abs(inside / n - (all_ - inside) / m) >= LEAST_DEVIATION * spread)


class OrdinalModel:
    """Weights by word bin and ordered thresholds of a cumulative-link model."""

    def __init__(self, owner: np.ndarray, bins: np.ndarray, counts: np.ndarray, grade: np.ndarray, share: np.ndarray, steps: int = 400):
        known = telling_words(owner, bins, grade)
        number = np.cumsum(known) - 1
        keep = known[bins]
        owner, column, value = owner[keep], number[bins[keep]], np.log1p(counts[keep])
        cuts = int(grade.max())
        above = (grade[:, None] > np.arange(cuts)).astype(float)
        w, cut = np.zeros(int(known.sum())), np.linspace(2.0, 3.0, cuts)
        state = [np.zeros(len(w) + cuts), np.zeros(len(w) + cuts)]
        for step in range(1, steps + 1):
            level = np.bincount(owner, w[column] * value, minlength=len(grade))
            off = share[:, None] * (1 / (1 + np.exp(-np.clip(level[:, None] - cut, -30, 30))) - above)
            slope = np.concatenate([np.bincount(column, off.sum(axis=1)[owner] * value, minlength=len(w)) + 1e-5 * w, -off.sum(axis=0)])
            state = [0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2]
            move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            w, cut = w - move[: len(w)], np.maximum.accumulate(cut - move[len(w):])
        self.bins, self.weights, self.cuts = np.flatnonzero(known), w, cut

    def severity(self, column: pa.Array) -> np.ndarray:
        """Expected grade of every text."""
        owner, bins, counts, sizes = word_counts(column)
        at = np.minimum(np.searchsorted(self.bins, bins), len(self.bins) - 1) if len(self.bins) else np.zeros(0, int)
        hit = self.bins[at] == bins if len(self.bins) else np.zeros(len(bins), bool)
        value = self.weights[at[hit]] * np.log1p(counts[hit]) if len(self.bins) else np.zeros(0)
        level = np.bincount(owner[hit], value, minlength=len(sizes))
        return (1 / (1 + np.exp(-np.clip(level[:, None] - self.cuts, -30, 30)))).sum(axis=1)


def grades(owner: np.ndarray, bins: np.ndarray, counts: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from labels that only say whether a text is toxic.

    Words in at least ``LEAST_TEXTS`` toxic texts that are 20 times as frequent there
    as elsewhere mark toxicity. A toxic text whose share of such words is above the
    median of the toxic texts gets grade 2, the other toxic texts get 1.
    """
    bad = toxic[owner] > 0
    inside = np.bincount(bins[bad], minlength=BINS)
    outside = np.bincount(bins[~bad], minlength=BINS)
    marks = (inside >= LEAST_TEXTS) & (inside / max(1, toxic.sum()) > 20 * (outside + 0.5) / max(1, (1 - toxic).sum()))
    dense = np.bincount(owner, counts * marks[bins], minlength=len(toxic)) / np.maximum(sizes, 1)
    return np.where(toxic > 0, 1 + (dense > np.median(dense[toxic > 0])), 0) if toxic.any() else np.zeros(len(toxic), int)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        per_label: int = SAMPLE_PER_LABEL) -> OrdinalModel | None:
    """Train on about ``per_label`` texts of each label, or all where there are fewer.

    The sample is fixed by a hash of the key. Each text weighs as many labelled texts
    as it stands for. Returns None unless both labels occur.
    """
    ship_package(docs.sparkSession)
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("_toxic")).distinct()
    counts = {r[0]: r[1] for r in known.groupBy("_toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("_toxic") == 1, min(1.0, per_label / counts[1])).otherwise(min(1.0, per_label / counts[0]))
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20) < share)

    @F.arrow_udf("bins array<int>, counts array<int>, size int")
    def row(column: pa.Array) -> pa.Array:
        owner, bins, counts, sizes = word_counts(column)
        ends = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (bins, counts)]
        return pa.StructArray.from_arrays([*lists, pa.array(sizes.astype(np.int32))], ["bins", "counts", "size"])

    # The sample is bounded by per_label, so it is safe to send to every task.
    found = docs.join(F.broadcast(chosen), key).select("_toxic", row(F.col(text)).alias("r")).select("_toxic", "r.*").toPandas()
    if found["_toxic"].nunique() < 2:
        return None
    toxic = found["_toxic"].to_numpy()
    owner = np.repeat(np.arange(len(found)), found.bins.map(len))
    bins, counts_ = np.concatenate(found.bins.to_numpy()), np.concatenate(found.counts.to_numpy())
    weight = np.where(toxic == 1, counts[1] / (toxic == 1).sum(), counts[0] / (toxic == 0).sum())
    return OrdinalModel(owner, bins, counts_, grades(owner, bins, counts_, found["size"].to_numpy(), toxic), weight / weight.sum())


def severity(text: Column, model: OrdinalModel | None) -> Column:
    """Expected severity, from 0 to ``GRADES - 1``, of a text column.

    A null or empty text, and every text when there is no model, has severity 0.
    """

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        parts = [column.slice(i, 1024) for i in range(0, len(column), 1024)]
        return pa.array(np.concatenate([model.severity(p) if model else np.zeros(len(p)) for p in parts] or [np.zeros(0)]))

    return F.when(F.length(text) > 0, rate(text)).otherwise(F.lit(0.0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), severity(F.col("text"), model).alias("severity")).withColumn(
        "toxic", F.col("severity") >= TOXIC_FROM
    )

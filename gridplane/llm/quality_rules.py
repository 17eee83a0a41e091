"""Quality rules over document statistics: two fixed ones, then gradient-boosted trees.

The trees are fitted to labelled texts on Spark's driver, from a bounded sample of a dozen
numbers a text. They are kept as flat arrays of nodes, and a batch of texts walks down all
trees at once. Statistics that only speak against a text, such as its share of symbols, are
constrained: a higher value never raises the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import ship_package, stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = ["words", "word_size", "symbols", "dup_lines", "repeats", "capitals", "digits", "stops", "other_marks", "foreign", "new_words", "line_words"]
FALLING = ["symbols", "dup_lines", "repeats"]
"""Statistics that never raise the score."""

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20
"""Fixed rules: words that a text has at least, and the most of them, in percent, in repeated windows."""

SAMPLE = 20_000
"""Most labelled texts that the trees are fitted to, chosen by a hash of their key."""

TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 3, 64, 0.2, 5.0
THRESHOLD = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_END = np.arange(256) == 10
# What each byte counts as: 1 capital, 2 digit, 3 sentence mark, 4 other mark, 5 outside ASCII.
KINDS = np.zeros(256, np.uint8)
KINDS[33:127], KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 4, 0, 1, 2, 5
KINDS[list(b".,;:?!")] = 3


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur again in their text, and which of them are not the first."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, later = np.zeros((2, len(order)), bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later


def described(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``STATISTICS`` of every text; a null text counts as empty."""
    counts, rows = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(STATISTICS)))]
    for data, offsets in texts.slices(column):
        n = len(offsets) - 1
        text = texts.text_of(offsets)
        starts, ends, first = texts.word_bounds(data, offsets)
        words = np.diff(first)
        owner = np.repeat(np.arange(n), words)
        hashes = texts.word_hashes(data, starts, ends, texts.EXACT)
        runs, at = texts.shingles(hashes, first, WINDOW)
        long = np.repeat(words >= WINDOW, np.diff(at))
        again, _ = _repeated(np.repeat(np.arange(n), np.diff(at))[long], runs[long])
        begin = (np.arange(len(runs)) - np.repeat(at[:-1] - first[:-1], np.diff(at)))[long][again]
        cover = np.bincount(begin, minlength=len(hashes) + 1) - np.bincount(begin + WINDOW, minlength=len(hashes) + 1)
        repeats = np.bincount(owner, np.cumsum(cover)[:-1] > 0, minlength=n)
        from_, to, line = texts.word_bounds(data, offsets, LINE_END)
        filled = np.concatenate([[0], np.cumsum(~texts.SPACE[data])])
        filled = filled[to] > filled[from_]
        of_line = np.repeat(np.arange(n), np.diff(line))[filled]
        _, later = _repeated(of_line, texts.word_hashes(data, from_[filled], to[filled], texts.EXACT))
        chars = np.bincount(text, ~texts.SPACE[data] & (data & 0xC0 != 0x80), minlength=n)
        symbols, dup_lines, lines = np.bincount(text, SYMBOLS[data], minlength=n), np.bincount(of_line, later, minlength=n), np.bincount(of_line, minlength=n)
        counts.append(np.column_stack([words, chars, symbols, dup_lines, repeats]).astype(np.int64))
        _, known = _repeated(owner, hashes)
        kinds = np.bincount(text * 6 + KINDS[data], minlength=n * 6).reshape(n, 6)[:, 1:]
        per_char = np.column_stack([symbols, kinds]) / np.maximum(chars, 1)[:, None]
        some = np.maximum(words, 1)
        rows.append(np.column_stack([words, chars / some, per_char[:, 0], dup_lines / np.maximum(lines, 1), repeats / some, per_char[:, 1:],
                                     1 - np.bincount(owner, known, minlength=n) / some, words / np.maximum(lines, 1)]))
    return np.concatenate(counts), np.concatenate(rows)


class BoostedTrees:
    """Trees of one depth, as arrays with a row per tree and a column per node.

    Node ``k`` has the children ``2k + 1`` and ``2k + 2``; a value above the threshold goes
    to the second one.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, falling: np.ndarray):
        """Fit to ``rows`` with labels 0 and 1; ``falling`` marks the constrained columns."""
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) for c in rows.T]
        codes = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)])
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = np.log(share / (1 - share))
        inner, width = 2**DEPTH - 1, codes.shape[1]
        self.feature, self.threshold = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf)
        self.value = np.zeros((TREES, 2**DEPTH))
        level = np.full(len(rows), self.start)
        slots = codes + np.arange(width) * BINS
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-level))
            slope, bend = labels - chance, chance * (1 - chance)
            node, low, high = np.zeros(len(rows), int), np.array([-np.inf]), np.array([np.inf])
            for depth in range(DEPTH):
                nodes = 2**depth
                at = (slots + (node * width * BINS)[:, None]).ravel()
                left, weight = (np.bincount(at, np.repeat(v, width), minlength=nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2) for v in (slope, bend))
                right, other = left[:, :, -1:] - left, weight[:, :, -1:] - weight
                bound = low[:, None, None], high[:, None, None]
                below, above = np.clip(left / (weight + 1), *bound), np.clip(right / (other + 1), *bound)
                whole = np.clip(left[:, :, -1:] / (weight[:, :, -1:] + 1), *bound)
                gain = sum(2 * s * v - (w + 1) * v**2 for s, w, v in ((left, weight, below), (right, other, above)))
                gain -= 2 * left[:, :, -1:] * whole - (weight[:, :, -1:] + 1) * whole**2
                barred = (weight < LEAST_WEIGHT) | (other < LEAST_WEIGHT) | (falling[None, :, None] & (above > below))
                gain = np.where(barred, 0, gain).reshape(nodes, -1)
                best = gain.argmax(axis=1)
                column, cut = best // BINS, best % BINS
                split = gain[np.arange(nodes), best] > 1e-6
                place = nodes - 1 + np.arange(nodes)
                self.feature[tree, place] = column
                self.threshold[tree, place] = [edges[c][k] if s else np.inf for c, k, s in zip(column, cut, split)]
                middle = (below[np.arange(nodes), column, cut] + above[np.arange(nodes), column, cut]) / 2
                held = split & falling[column]
                low = np.column_stack([np.where(held, middle, low), low]).ravel()
                high = np.column_stack([high, np.where(held, middle, high)]).ravel()
                node = 2 * node + (split[node] & (codes[np.arange(len(rows)), column[node]] > cut[node]))
            total, weight = (np.bincount(node, v, minlength=2**DEPTH) for v in (slope, bend))
            self.value[tree] = RATE * np.clip(total / (weight + 1), low, high)
            level += self.value[tree][node]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        trees, node = np.arange(TREES), np.zeros((len(rows), TREES), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows))[:, None], self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.start - self.value[trees, node - 2**DEPTH + 1].sum(axis=1)))


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """A stored table of the kept columns as ``row``, with ``counts`` and ``statistics``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<counts:array<bigint>,statistics:array<double>>")
    def describe(column: pa.Array) -> pa.Array:
        lists = [pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * v.shape[1], pa.array(v.ravel())) for v in described(column)]
        return pa.StructArray.from_arrays(lists, ["counts", "statistics"])

    found = docs.select(F.struct(*keep).alias("row"), describe(F.col(text)).alias("found"))
    return stored(found.select("row", "found.*"), "statistics")


def fit(table: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", sample: int = SAMPLE) -> BoostedTrees | None:
    """Fit to at most ``sample`` labelled rows of ``with_statistics``.

    Labels other than 0 and 1 are left out. Returns None unless both occur.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("_key"), "_key", "label").limit(sample).distinct()
    found = table.join(F.broadcast(known), F.col(f"row.{key}") == F.col("_key")).select("statistics", "label", "_key").orderBy("_key").limit(sample).toArrow()
    y = found["label"].to_numpy()
    if len(np.unique(y)) < 2:
        return None
    rows = np.array(found["statistics"].to_pylist())
    return BoostedTrees(rows, y, np.isin(STATISTICS, FALLING))


def score(statistics: Column, model: BoostedTrees | None) -> Column:
    """Probability of good quality; 1 without a model, so that only the fixed rules decide."""

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        rows = np.asarray(column.flatten()).reshape(-1, len(STATISTICS))
        return pa.array(model.score(rows) if model else np.ones(len(rows)))

    return rate(statistics)


def ruled(table: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """The kept columns, ``COUNTS``, ``base_failed``, ``kept`` and ``score`` of every text.

    Fixed rules reject texts of few words and texts that mostly repeat themselves, empty
    and null ones included. The trees decide on the others.
    """
    counts = table.select("row.*", *[F.element_at("counts", i + 1).alias(c) for i, c in enumerate(COUNTS)], score(F.col("statistics"), model).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD))
    return found.select(*[c for c in found.columns if c != "score"], "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the rules keep. A quarter of the labels is held out to measure them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    table = with_statistics(docs, ["doc_id"])
    return ruled(table, fit(table, labels.filter(~held_out))).withColumn("held_out", held_out)

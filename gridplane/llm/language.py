"""Language identification in two levels: the language family, then the language in it.

A text is described by the frequencies of its letter triples. Linear support
vector machines, one for each pair of classes, first decide between families;
others, trained only on the languages of one family, then separate these close
relatives. Training takes a bounded sample of labelled texts, prediction reads
every text whole and needs no shuffle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import ship_package

BINS = 1024
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"

# Families of common languages by ISO 639-1 code; another code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# Letters get codes of their own, other ASCII characters count as gaps. The last two
# rows fold accented capitals of the two-byte Latin range onto their small forms.
CODES = np.zeros(256, np.uint32)
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
CODES[128:] = np.arange(27, 155)
CODES[0x80:0x9F] = CODES[0xA0:0xBF]


def letter_triples(column: pa.Array) -> np.ndarray:
    """One row per text: unit vector of square-rooted frequencies of hashed letter triples."""
    parts = [np.zeros((0, BINS), np.float32)]
    for data, offsets in texts.slices(column):
        n = len(offsets) - 1
        code = CODES[data]
        owner = texts.text_of(offsets)
        mixed = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
        place = owner[:-2] * BINS + ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(22))
        whole = (owner[:-2] == owner[2:]) & ((code[:-2] | code[1:-1] | code[2:]) > 0)
        counts = np.sqrt(np.bincount(place[whole], minlength=n * BINS).reshape(n, BINS)).astype(np.float32)
        parts.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9))
    return np.concatenate(parts)


def has_letters(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    out = []
    for data, offsets in texts.slices(column):
        ascii_letters = np.concatenate([[0], np.cumsum((CODES[data] > 0) & (data < 128))])
        found = np.diff(ascii_letters[offsets]) > 0
        for i in np.flatnonzero(~found):
            found[i] = any(c.isalpha() for c in data[offsets[i]: offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        out.append(found)
    return np.concatenate(out) if out else np.zeros(0, bool)


class PairwiseSvm:
    """Linear support vector machines for all pairs of classes, by accelerated gradient
    descent on the squared hinge loss; both classes of a pair weigh the same."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), rows.shape[1] + 1), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            first, second = labels == self.classes[a], labels == self.classes[b]
            x = np.concatenate([rows[first], rows[second]])
            x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
            y = np.repeat([1.0, -1.0], [first.sum(), second.sum()]).astype(np.float32)
            share = np.where(y > 0, 0.5 / first.sum(), 0.5 / second.sum()).astype(np.float32)
            w = ahead = np.zeros(x.shape[1], np.float32)
            for _ in range(steps):
                slack = np.maximum(0, 1 - y * (x @ ahead))
                new = ahead - (penalty * ahead - 2 * (share * slack * y) @ x) / (4 + penalty)
                ahead, w = new + 0.9 * (new - w), new
            self.weights[k] = w

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """One column per class, rows summing to 1: its average win over the other classes."""
        k = len(self.classes)
        if k == 1:
            return np.ones((len(rows), 1))
        wins = np.zeros((len(rows), k))
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        won = 1 / (1 + np.exp(-np.clip(4 * margins, -30, 30)))
        for j, (a, b) in enumerate(self.pairs):
            wins[:, a] += won[:, j]
            wins[:, b] += 1 - won[:, j]
        return wins / (k - 1)


class LanguageModel:
    """The family machines and, for each family, the machines of its languages."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family = np.array([FAMILY_OF.get(code, code) for code in languages], dtype=object)
        self.families = PairwiseSvm(rows, family)
        self.within = {f: PairwiseSvm(rows[family == f], languages[family == f]) for f in self.families.classes}

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of every row."""
        family = self.families.shares(rows)
        best = family.argmax(axis=1)
        language, score = np.empty(len(rows), object), family.max(axis=1)
        for k, name in enumerate(self.families.classes):
            mine = np.flatnonzero(best == k)
            if len(mine):
                shares = self.within[name].shares(rows[mine])
                language[mine] = np.array(self.within[name].classes, object)[shares.argmax(axis=1)]
                score[mine] *= shares.max(axis=1)
        return language, score


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on about ``per_language`` texts of each language, or all where there are fewer.

    Rows without text or language don't count. The sample is fixed by a hash of
    the row's key and text length, so a rerun trains the same model. Returns None
    without any labelled text.
    """
    ship_package(labelled.sparkSession)
    known = labelled.filter(F.col(language).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return None
    spot = F.pmod(F.xxhash64(F.col(key), F.length(text)), F.lit(1 << 20)) / float(1 << 20)
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))]), F.col(language))

    @F.arrow_udf("binary")
    def row(column: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in letter_triples(column)], pa.binary())

    sample = known.filter(spot < share).select(F.col(language).alias("l"), row(F.col(text)).alias("x")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["l", "x"])
    rows = np.frombuffer(b"".join(bytes(x) for x in sample.x), np.float32).reshape(-1, BINS)
    return LanguageModel(rows, sample.l.to_numpy(object))


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` for a text column.

    A null text, a text without letters, and every text when there is no model
    get the language ``und`` and the score 0.
    """

    @F.arrow_udf("lang string, score double")
    def guess(column: pa.Array) -> pa.Array:
        language, score = [], []
        for start in range(0, len(column), 512):
            part = column.slice(start, 512)
            letters = has_letters(part)
            if model is None:
                letters[:] = False
                found, sure = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
            else:
                found, sure = model.predict(letter_triples(part))
            language.append(np.where(letters, found, UNDETERMINED))
            score.append(np.where(letters, np.clip(sure, 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(language) if language else [], pa.string()), pa.array(np.concatenate(score) if score else [], pa.float64())],
            ["lang", "score"],
        )

    return guess(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out.

    ``held_out`` marks the documents whose labels training never sees.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )

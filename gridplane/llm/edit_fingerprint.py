"""Fingerprints under which texts of small edit distance agree in most places.

Shared random walks embed a text: at each step the walk writes the current character
and, depending on the step and the character, stays or moves on. After an insertion or
a deletion, two walks soon fall into step again, so the edit distance becomes a Hamming
distance between what they write. A fingerprint samples fixed places of the embedding.
The places are chosen so that texts of similar length are sampled at the same steps.

To find similar texts, bands of sampled places propose pairs, which whole fingerprints
then verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import cut_lineage, ship_package

PLACES = 256
BANDS = 32
BAND_PLACES = 8
LIKENESS = 0.7
CHUNK_CHARACTERS = 4_000_000
BLOCK = 500
RANGE_ROWS = 5000
MOST_RANGES = 4096

# How many steps the walk stays at a character, by the phase of the step count (modulo
# 256) and the character's low byte: the number of coin tosses up to the first success.
_RNG = np.random.Generator(np.random.PCG64(20240229))
_TOSSES = _RNG.random((256, 256)) < 0.5
_TOSSES[::32] = True
STAY = np.empty((256, 256), np.uint8)
_next = np.full(256, 256)
for _phase in range(511, -1, -1):
    _next = np.where(_TOSSES[_phase % 256], 0, _next + 1)
    if _phase < 256:
        STAY[_phase] = _next + 1
STAY = STAY.ravel()


def sample_steps() -> np.ndarray:
    """For every place of a fingerprint, a rising list of steps.

    A text whose walk takes ``n`` steps is sampled at the last listed step below ``n``,
    which is a uniform choice among them and stays the same for most larger ``n``.
    """
    steps = np.zeros((PLACES, 96), np.int64)
    for k in range(1, steps.shape[1]):
        steps[:, k] = np.minimum(steps[:, k - 1] / np.maximum(_RNG.random(PLACES), 1e-9), 2**60).astype(np.int64) + 1
    return steps


STEPS = sample_steps()


def fingerprints(column: list[str]) -> list[str]:
    """A string of ``PLACES`` hexadecimal digits for every text; empty for an empty text."""
    out: list[str] = [""] * len(column)
    order = sorted(range(len(column)), key=lambda i: -len(column[i]))
    low = 0
    while low < len(order):
        high, total = low, 0
        while high < len(order) and (high == low or total + len(column[order[high]]) <= CHUNK_CHARACTERS):
            total += len(column[order[high]])
            high += 1
        for i, digits in zip(order[low:high], walk([column[i] for i in order[low:high]])):
            out[i] = digits
        low = high
    return out


def walk(longest_first: list[str]) -> Iterator[str]:
    """Fingerprints of texts in order of falling length, whose walks advance side by side."""
    length = np.array([len(t) for t in longest_first])
    first = np.concatenate([[0], np.cumsum(length)])
    letters = np.frombuffer("".join(longest_first).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint8)
    stay = np.zeros(len(letters), np.uint8)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    phase, at = np.zeros(len(length), np.uint8), first[:-1].copy()
    for n in active:
        here = at[:n]
        steps = STAY[phase[:n] * np.uint32(256) + letters[here]]
        stay[here] = steps
        phase[:n] += steps
        here += 1
    digits = texts.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(60)
    symbols = np.array(list("0123456789abcdef"))
    for k, n in enumerate(length):
        if not n:
            yield ""
            continue
        ends = np.cumsum(stay[first[k]: first[k + 1]], dtype=np.int64)
        level = (STEPS < ends[-1]).sum(axis=1) - 1
        place = np.searchsorted(ends, STEPS[np.arange(PLACES), level], side="right")
        yield "".join(symbols[digits[letters[first[k] + place]].astype(int)])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places of fingerprints, less what unrelated texts have by chance.

    Two empty texts are alike (1); an empty one and another are not (0).
    """
    out = np.empty(len(a))
    for i, (x, y) in enumerate(zip(a, b)):
        if not x or not y:
            out[i] = float(x == y)
        else:
            same = np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8)
            out[i] = max(0.0, (same.mean() - 0.12) / 0.88)
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    @F.arrow_udf("string")
    def embed(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints([t or "" for t in column.to_pylist()]), pa.string())

    return embed(text)


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = LIKENESS) -> DataFrame:
    """``key, like, likeness``: rows whose fingerprint is alike to that of a lower key.

    Rows with equal fingerprints are first reduced to their least key, to which the
    others point with likeness 1. In each band, every row of a bucket is first compared
    with the least key, so a large group of copies gives one pair per row. Rows without a
    partner after that are compared with all lower keys of their buckets, in blocks of
    about ``BLOCK`` rows. Null keys and empty texts have no partner.
    """
    ship_package(docs.sparkSession)
    prints = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("k"), fingerprint(F.col(text)).alias("f")).filter(F.col("f") != "")
    heads = prints.groupBy("f").agg(F.min("k").alias("head"))
    copies = prints.join(heads, "f").filter(F.col("k") > F.col("head")).select(F.col("k").alias(key), F.col("head").alias("like"), F.lit(1.0).alias("likeness"))
    places = np.random.Generator(np.random.PCG64(7)).integers(1, PLACES + 1, (BANDS, BAND_PLACES)).tolist()
    bands = F.array(*[F.xxhash64(F.lit(b), *[F.substring("f", p, 1) for p in band]) for b, band in enumerate(places)])
    rows = heads.select(F.col("head").alias("k"), "f", F.explode(bands).alias("band"))
    least_of = rows.groupBy("band").agg(F.min(F.struct("k", "f")).alias("m"))
    pairs = rows.join(least_of, "band").filter(F.col("k") > F.col("m.k")).select("k", "f", F.col("m.k").alias("like"), F.col("m.f").alias("g")).distinct()

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likeness(np.array(a.to_pylist(), object), np.array(b.to_pylist(), object)))

    def alike(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("k").alias(key), "like", compare("f", "g").alias("likeness")).filter(F.col("likeness") >= least)

    near = cut_lineage(alike(pairs))
    # The least two keys of a bucket have no lower key that they haven't met.
    large = rows.groupBy("band").agg(F.count("*").alias("n"), F.min("k").alias("met")).filter("n > 2").select("band", "met", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = rows.join(large, "band")
    lower = members.filter(F.col("k") > F.col("met")).select("band", F.pmod(F.xxhash64("k"), F.col("blocks")).alias("block"), F.col("k").alias("like"), F.col("f").alias("g"))
    alone = members.join(near.select(F.col(key).alias("k")).distinct(), "k", "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = alone.join(lower, ["band", "block"]).filter(F.col("k") > F.col("like"))
    return copies.unionByName(near).unionByName(alike(others).distinct())


def bounds_below(value: Column, bounds: list[float]) -> Column:
    """How many of the rising ``bounds`` are less than ``value``, found by halving.

    The expression stays small to plan and quick to evaluate for thousands of bounds.
    """
    if not bounds:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    known = F.array(*[F.lit(float(b)) for b in bounds])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def with_next(docs: DataFrame, key: str, text: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rows dealt to tasks in key ranges and sorted by falling key, each range followed by
    the first row of the next one, marked ``guest``, so that every row meets its successor.

    Null keys come last, and rows that share a key are ordered by a hash of their text. The
    last row is followed by the first. Only the range bounds, ``MOST_RANGES`` numbers at
    most, pass through the driver.
    """
    ranges = max(1, min(MOST_RANGES, docs.count() // range_rows))
    bounds = sorted(set(docs.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    # A null key gets the least place there is, so that ranges of nulls alone have a first row too.
    rows = docs.select(F.col(key).alias("k"), F.coalesce(key, F.lit(-(1 << 63))).alias("place"), F.coalesce(text, F.lit("")).alias("t"))
    rows = rows.withColumn("range", bounds_below(F.col("place"), bounds))
    heads = {r.range: r.place for r in rows.groupBy("range").agg(F.max("place").alias("place")).collect()}
    number = {r: i for i, r in enumerate(sorted(heads, reverse=True))}
    of_range = lambda found, kind: F.get(F.array(*[F.lit(found.get(r)).cast(kind) for r in range(len(bounds) + 1)]), F.col("range"))
    own = F.struct(of_range(number, "int").alias("p"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(own["p"] - 1, F.lit(max(1, len(number)))).alias("p"), F.lit(True).alias("guest"))
    both = F.when(F.col("place") == of_range(heads, "long"), F.array(own, guest)).otherwise(F.array(own))
    dealt = rows.withColumn("b", F.explode(both)).select("b.p", "b.guest", "k", "place", "t")
    order = ["p", "guest", F.desc("place"), F.xxhash64("t")]
    return dealt.repartitionById(max(1, len(number)), "p").sortWithinPartitions(*order).drop("place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy swaps the second half of the text for the start of the next
    document's, in falling order of ``doc_id``, nulls last; after the last comes the first.
    """
    import hashlib

    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                columns = [part.column(n).to_pylist() for n in ("p", "guest", "k", "t")]
                columns.append(fingerprints(columns[3]))
                rows = ([last] if last else []) + list(zip(*columns))
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                edited = [a[3][: len(a[3]) - len(a[3]) // 2] + b[3][: len(a[3]) // 2] for a, b in pairs]
                prints = fingerprints(edited)
                own, after = np.array([a[4] for a, _ in pairs], object), np.array([b[4] for _, b in pairs], object)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([a[2] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array(own.tolist(), pa.string()),
                    "edited_fingerprint": pa.array(prints, pa.string()),
                    "near_edited": pa.array(likeness(own, np.array(prints, object)), pa.float64()),
                    "near_next": pa.array(likeness(own, after), pa.float64()),
                })

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, "doc_id", "text").mapInArrow(compare, schema)

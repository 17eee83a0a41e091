"""Samples a corpus so that its tokens match target shares of sources, languages and topics.

Iterative proportional fitting rakes the token totals of all combinations of source,
language and topic until each of the three margins matches its target. The ratio of
raked to present tokens is what a document's tokens must weigh. Documents are kept
with a probability in proportion to it; where it exceeds one, the document is kept
for certain and the rest stays as its weight, so expected token shares are on target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import cut_lineage, ship_package

TOPICS = 8
BINS = 64
ROUNDS = 8
FLATTENING = 0.7
KEPT_TOKENS = 0.8
MOST_CELLS = 1_000_000
MARGINS = ["source", "lang", "topic"]


def vocabulary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and square-rooted shares of hashed long words."""
    counts, rows = [np.zeros(0, np.int64)], [np.zeros((0, BINS), np.float32)]
    for data, offsets in texts.slices(column):
        n = len(offsets) - 1
        starts, ends, first = texts.word_bounds(data, offsets)
        owner = np.repeat(np.arange(n), np.diff(first))
        long = ends - starts > 4
        bins = (texts.word_hashes(data, starts[long], ends[long]) >> np.uint64(58)).astype(np.int64)
        shares = np.sqrt(np.bincount(owner[long] * BINS + bins, minlength=n * BINS).reshape(n, BINS))
        counts.append(np.diff(first))
        rows.append((shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(counts), np.concatenate(rows)


class TopicModel:
    """Centres of vocabulary clusters, after taking away what the language explains."""

    def __init__(self, means: dict[str, np.ndarray], centres: np.ndarray):
        self.means, self.centres = means, centres

    def topics(self, rows: np.ndarray, languages: list[str]) -> np.ndarray:
        none = np.zeros(BINS, np.float32)
        rows = rows - np.array([self.means.get(code, none) for code in languages], np.float32).reshape(len(rows), BINS)
        return ((rows[:, None, :] - self.centres) ** 2).sum(axis=2).argmin(axis=1)


def vocabularies(docs: DataFrame, text: str = "text", source: str = "source", language: str = "lang") -> DataFrame:
    """A stored table of source, lang, tokens and vocabulary ``v``, one row per text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("tokens long, v array<float>")
    def row(column: pa.Array) -> pa.Array:
        counts, rows = vocabulary(column)
        vectors = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BINS, pa.array(rows.ravel()))
        return pa.StructArray.from_arrays([pa.array(counts), vectors], ["tokens", "v"])

    found = docs.select(F.col(source).alias("source"), F.col(language).alias("lang"), row(F.col(text)).alias("r"))
    return cut_lineage(found.select("source", "lang", "r.*"))


def nearest_topic(model: TopicModel) -> Column:
    """The topic of every row of a table of vocabularies."""

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        found = model.topics(np.asarray(vectors.flatten(), np.float32).reshape(-1, BINS), codes.to_pylist())
        return pa.array(found.astype(np.int32))

    return nearest("v", F.coalesce("lang", F.lit("")))


def fit_topics(rows: DataFrame, topics: int = TOPICS) -> TopicModel | None:
    """Cluster all rows of a table of vocabularies. Returns None for an empty table."""
    code = F.coalesce("lang", F.lit("")).alias("l")
    means = {r.l: np.array(r.m) for r in rows.groupBy(code).agg(F.array(*[F.avg(F.col("v")[i]) for i in range(BINS)]).alias("m")).collect()}
    if not means:
        return None

    model = TopicModel(means, (np.random.default_rng(1).normal(size=(topics, BINS)) / BINS).astype(np.float32))
    for _ in range(ROUNDS):
        # One row per topic and language. A topic without texts keeps its centre.
        found = rows.groupBy(nearest_topic(model).alias("topic"), code).agg(F.count("*").alias("n"), F.array(*[F.avg(F.col("v")[i]) for i in range(BINS)]).alias("m")).collect()
        centres = model.centres.copy()
        for topic in {r.topic for r in found}:
            mine = [r for r in found if r.topic == topic]
            centres[topic] = np.average([np.array(r.m) - means[r.l] for r in mine], axis=0, weights=[r.n for r in mine])
        model = TopicModel(means, centres)
    return model


def profile(text: Column, language: Column, model: TopicModel | None) -> Column:
    """``struct<tokens, topic>`` of a text column; a null text has no tokens."""

    @F.arrow_udf("tokens long, topic int")
    def describe(column: pa.Array, codes: pa.Array) -> pa.Array:
        counts, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, len(column), 1024):
            n, rows = vocabulary(column.slice(start, 1024))
            counts.append(n)
            topics.append(model.topics(rows, codes.slice(start, 1024).to_pylist()) if model else np.zeros(len(n), np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(topics).astype(np.int32))], ["tokens", "topic"])

    return describe(text, F.coalesce(language, F.lit("")))


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-6, rounds: int = 1000) -> np.ndarray:
    """Cell totals scaled until every margin matches its target shares.

    ``groups`` has, for each margin, the group number of every cell. Ends when all
    margins are within ``tolerance`` or no round brings them closer, which happens when
    combinations are missing and no table fits all targets.
    """
    out, before = tokens / max(tokens.sum(), 1e-300), np.inf
    for _ in range(rounds):
        for group, target in zip(groups, targets):
            have = np.bincount(group, out, minlength=len(target))
            out = out * np.divide(target, have, out=np.zeros_like(target), where=have > 0)[group]
        gap = max(np.abs(np.bincount(g, out, minlength=len(t)) - t).max() for g, t in zip(groups, targets))
        if gap < tolerance or gap > before * 0.9999:
            break
        before = gap
    return out / max(out.sum(), 1e-300)


def flattened(totals: np.ndarray, power: float = FLATTENING) -> np.ndarray:
    """Shares that lift small groups: the present shares to a power below one."""
    raised = np.where(totals > 0, totals, 0.0) ** power * (totals > 0)
    return raised / max(raised.sum(), 1e-300)


def cell_weights(rows: DataFrame, margins: list[str], targets: dict[str, dict] | None = None, kept: float = KEPT_TOKENS) -> DataFrame:
    """For every combination of the margins: ``ratio``, the copies that each document should count.

    ``targets`` gives shares by value for some margins; values it doesn't name get none,
    and margins that it leaves out are flattened. More than ``MOST_CELLS`` combinations
    raise an error, since the table of them is held in memory.
    """
    cells = rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")).limit(MOST_CELLS + 1).toPandas()
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of {', '.join(margins)}; merge rare values first")
    tokens, groups, shares = cells.tokens.to_numpy(float), [], []
    for m in margins:
        values = cells[m].astype(object).where(cells[m].notna(), None)
        names = list(dict.fromkeys(values))
        group = values.map({v: i for i, v in enumerate(names)}).to_numpy(int) if len(cells) else np.zeros(0, int)
        wanted = (targets or {}).get(m)
        present = np.bincount(group, tokens, minlength=len(names))
        share = np.array([wanted.get(v, 0.0) for v in names], float) * (present > 0) if wanted else flattened(present)
        groups.append(group)
        shares.append(share / max(share.sum(), 1e-300))
    raked = rake(tokens, groups, shares) if len(cells) else tokens
    ratio = np.divide(raked * tokens.sum() * kept, tokens, out=np.ones_like(tokens), where=tokens > 0)
    kinds = ", ".join(f"`{m}` {rows.schema[m].dataType.simpleString()}" for m in margins)
    data = [tuple(None if v is None or v != v else (int(v) if "int" in rows.schema[m].dataType.simpleString() else v) for m, v in zip(margins, row)) + (float(r),)
            for row, r in zip(cells[margins].itertuples(index=False, name=None), ratio)]
    return rows.sparkSession.createDataFrame(data, f"{kinds}, ratio double")


def draw(key: Column) -> Column:
    """A number from 0 up to 1 that depends on the key only."""
    return F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 40)) / float(1 << 40)


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", language: str = "lang",
          targets: dict[str, dict] | None = None, kept: float = KEPT_TOKENS) -> DataFrame:
    """``docs`` with ``mix``: a struct of tokens, topic, probability, sampled and weight.

    Null sources and languages are groups of their own. A text without tokens changes no
    share and is kept. A hash of the key decides, so a rerun samples the same rows, and
    repeated rows share their fate.
    """
    known = vocabularies(docs, text, source, language)
    model = fit_topics(known)
    topic = nearest_topic(model) if model else F.lit(0)
    facts = cut_lineage(known.groupBy("source", "lang", topic.alias("topic")).agg(F.sum("tokens").alias("tokens")))
    rows = docs.withColumn("_p", profile(F.col(text), F.col(language), model))
    cells = cell_weights(facts, MARGINS, targets, kept).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("ratio").alias("_ratio"))
    same = F.col(source).eqNullSafe(F.col("_source")) & F.col(language).eqNullSafe(F.col("_lang")) & (F.col("_p.topic") == F.col("_topic"))
    chance = F.least(F.lit(1.0), F.col("_ratio"))
    # At most MOST_CELLS short rows, so safe to send to every task.
    return rows.join(F.broadcast(cells), same).select(*[docs[c] for c in docs.columns], F.struct(
        "_p.tokens", "_p.topic", chance.alias("probability"), (draw(F.col(key)) < chance).alias("sampled"), F.greatest(F.lit(1.0), F.col("_ratio")).alias("weight")
    ).alias("mix"))


def copies(mix: Column, key: Column) -> Column:
    """How often a row counts in the mix: its weight, rounded up or down by a hash of the key."""
    whole = F.floor(mix["weight"])
    return F.when(mix["sampled"], whole + (draw(key) < mix["weight"] - whole).cast("long")).otherwise(F.lit(0)).cast("int")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a balanced mixture keeps, with their probability and weight."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "lang", "mix.*")

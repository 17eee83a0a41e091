"""Prepares a corpus for training, in five stages that each write a table for the next.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, '/data/corpus')"

Every stage takes the documents that the stage before kept, with all their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import decontaminate, language, mixing, near_duplicates, sharding
from gridplane.session import stored, work_dir

LEAST_CONFIDENCE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear."""
    found = language.predict(F.col("text"), language.fit(docs))
    sure = (found["lang"] != language.UNDETERMINED) & (found["score"] >= LEAST_CONFIDENCE)
    return docs.filter(sure)


def whole(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one column ``document`` beside copies of the named ones, so that no name clashes."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates.

    Rows are told apart by their id and text, since ids may be null or repeat. Of rows that
    have both in common, one stays.
    """
    rows = whole(docs, "text").withColumn("row", F.struct(F.col("document.doc_id").alias("doc_id"), F.xxhash64("text").alias("text")))
    groups = stored(near_duplicates.similar_groups(rows, key="row").filter("n_shingles > 0"), "groups")
    rows = rows.join(groups.filter("row != component_id").select("row").distinct(), "row", "left_anti")
    repeated = stored(groups.groupBy("row").count().filter("count > 1").select("row"), "repeated")
    if not repeated.isEmpty():
        once = rows.join(repeated, "row", "left_semi").dropDuplicates(["row"])
        rows = rows.join(repeated, "row", "left_anti").unionByName(once)
    return rows.select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.quotations(whole(docs, "text"), items).filter(F.size("quotes") == 0).select("document.*")


def balanced_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics gain weight.

    A document that should count more than once is repeated.
    """
    copies = mixing.copies(F.col("mix"), F.col("doc_id"))
    rows = mixing.mixed(whole(docs, "doc_id", "text", "source", "lang"))
    return rows.select("document", F.explode(F.array_repeat(F.lit(1), copies))).select("document.*")


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ``shard`` of every document, with nearly equal bytes in all shards."""
    return sharding.in_shards(docs, ["doc_id"], sharding.balanced_map(docs, ["doc_id"]))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("balanced_mix", balanced_mix),
    ("in_shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents`` in ``folder`` and return the table of the last."""
    out = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

"""Removes passages that repeat an earlier one of the corpus.

Lines are cut into sentences, and each window of three consecutive sentences or short
lines is hashed. A text with fewer of them is one window. Where a window's text occurs
more than once in the corpus, all occurrences but the first go. Windows overlap, so a
longer repeated passage is covered by several of them, and their parts are merged
before anything is removed. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNITS = 3
# A sentence of fewer than 40 characters goes on to the end of the next one, so that
# abbreviations and exclamations are no units of their own.
SENTENCE = r"""(?s).{40,}?(?:[.!?][)\]"'\u201d\u00bb]*\s+|[\u3002\uff01\uff1f])|.+"""


def sentences(line: Column) -> Column:
    """The parts of a line, which joined give the line again; an empty line has none."""
    return F.when(F.length(line) > 40, F.regexp_extract_all(line, F.lit(SENTENCE), F.lit(0))).when(line != "", F.array(line)).otherwise(F.array().cast("array<string>"))


def place_of(line: Column, part: Column) -> Column:
    """One number for a part of a line, rising through the text."""
    return F.shiftleft(line.cast("long"), 32) + part


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", units: int = UNITS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines``: how many
    lines went, in whole or in part.

    Blank lines and the spaces around a sentence or line don't count: windows span the
    lines between them, and a blank line stays. The first occurrence is the one with the
    least key, then the earliest in its text. A text of fewer than ``units`` sentences
    and lines is compared whole, with other such texts. Null and empty texts stay as they
    are. Rows equal in key and text are one document. Rows that lose everything keep an
    empty text.
    """
    row = F.xxhash64(key, text)
    parts = F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(
        sentences(line), lambda part, j: F.struct(place_of(i, j).alias("at"), F.trim(part).alias("part"))
    )))
    filled = docs.select(F.col(key).alias("_key"), row.alias("_row"), F.transform(
        F.filter(parts, lambda x: x["part"] != ""), lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["part"]).alias("h"))
    ).alias("_l")).filter(F.size("_l") > 0)
    near = lambda i: F.slice("_l", i, F.lit(units))
    windows = filled.select("_key", "_row", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_l") - (units - 1), F.lit(1))),
        lambda i: F.struct(F.xxhash64(near(i)["h"]).alias("hash"), near(i)["at"].alias("at")),
    )).alias("w")).select("_key", "_row", "w.hash", "w.at")
    place = F.struct("_key", "_row", F.element_at("at", 1).alias("at"))
    repeated = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(~F.col("first").eqNullSafe(F.col("last")))
    later = windows.join(repeated.select("hash", "first"), "hash").filter(~place.eqNullSafe(F.col("first")))
    cut = later.select("_row", F.explode("at").alias("at")).groupBy("_row").agg(F.collect_set("at").alias("_cut"))
    left = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        line.alias("line"), F.array_join(F.filter(sentences(line), lambda _, j: ~F.array_contains("_cut", place_of(i, j))), "").alias("left")
    ))
    kept = F.transform(F.filter(left, lambda x: (x["left"] != "") | (x["line"] == "")), lambda x: x["left"])
    lines = F.size(F.array_distinct(F.transform("_cut", lambda at: F.shiftright(at, 32))))
    return docs.withColumn("_of", row).join(cut, F.col("_of") == F.col("_row"), "left").select(
        *[F.when(F.col("_cut").isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(c) for c in docs.columns],
        F.coalesce(F.when(F.col("_cut").isNotNull(), lines), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)

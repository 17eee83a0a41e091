"""Counts against a plain version, the trees' constraints and their held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridplane.llm import quality_rules as R

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> list[int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)]


def test_counts_equal_a_plain_version(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n \n", "a a a a a a", "a b c d e\na b c d e", "A b c d e a b c d e", "x\n x\nx\n\n\nx", "é ß é $5 <b> 漢字", "one\r\ntwo\r\none\r\n", "a b c d"]
    texts += ["".join(rnd.choices(["a ", "b ", "c ", "é", "\n", "#", "\t"], k=n)) for n in range(1, 400, 7)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = R.ruled(R.with_statistics(rows, ["doc_id"]), None).collect()
    assert {r.doc_id: [r[c] for c in R.COUNTS] for r in found} == {i: plain(t) for i, t in enumerate(texts)}
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept != r.base_failed


def test_constrained_statistics_never_raise_the_score():
    rnd = np.random.default_rng(1)
    rows = rnd.random((3000, 4))
    # The label rises with the first column, against the constraint, and falls with the second.
    labels = (rows[:, 0] - rows[:, 1] + rows[:, 2] + rnd.normal(0, 0.3, 3000) > 0.5).astype(int)
    falling = np.array([True, True, False, False])
    trees = R.BoostedTrees(rows, labels, falling)
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.7
    for column in (0, 1):
        steps = np.repeat(rows[:200], 21, axis=0)
        steps[:, column] = np.tile(np.linspace(-0.1, 1.1, 21), 200)
        assert (np.diff(trees.score(steps).reshape(200, 21)) <= 1e-12).all()
    assert trees.score(rows[:0]).shape == (0,)


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    found = R.document_rules(spark, mid_dir).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0] >= 0.95


def test_no_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (1, "a b c d e f g h i j k")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, None)], "doc_id long, quality int")
    table = R.with_statistics(docs, ["doc_id"])
    assert R.fit(table, labels) is None
    assert {r.doc_id: r.kept for r in R.ruled(table, None).collect()} == {None: False, 1: True}
    assert R.ruled(R.with_statistics(docs.limit(0), ["doc_id"]), None).count() == 0

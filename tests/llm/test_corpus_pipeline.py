"""The stages on documents with repeated and null ids, and with columns named like their own."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "se", "ti") for b in ("dor", "fen", "gal", "hus", "jin", "kel", "mop", "nur")]


def text(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_a_run_decides_by_row(spark, tmp_path):
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (2, text(2)), (None, text(3)), (None, text(4)), (5, text(4) + " end"), (6, text(5)), (7, f"{text(6)} {text(5)}"), (8, None), (9, "")]
    docs = spark.createDataFrame([(k, t, "xx", "web", "m", "q", "d") for k, t in rows], "doc_id long, text string, lang string, source string, mix string, quotes string, document string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text(5))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    kept = {(1, text(1)), (2, text(2)), (None, text(3)), (None, text(4)), (6, text(5)), (7, f"{text(6)} {text(5)}"), (8, None), (9, "")}
    assert found.columns == docs.columns and sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(kept, key=repr)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard"]
    assert {(r.doc_id, r.text, r.mix, r.quotes, r.document) for r in out.collect()} <= {(*k, "m", "q", "d") for k in kept if k[0] not in (6, 7, 8, 9)}

"""File jobs: ordered single-file outputs, reruns and argument checks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from gridplane.operators import join
from gridplane.sources import lines as L
from gridplane.sources.sinks import write_lines


def _write_lines(spark, path, rows):
    spark.createDataFrame(rows, L.LINES_SCHEMA).write.mode("overwrite").parquet(path)


def _part(path):
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        return fh.read().splitlines()


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("".join(f"{i},{i % 7}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = L.read_text_lines(spark, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.line_no for r in rows) == list(range(1, 5001))
    assert all(r.line == f"{r.line_no},{r.line_no % 7}" for r in rows)


def test_long_results_are_written_in_ordered_parts(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_lines(spark.range(5000), F.col("id").cast("string"), str(tmp_path / "out"), [F.col("id")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(str(tmp_path / "out" / "part-*")))
    assert len(parts) > 1 and [int(x) for p in parts for x in open(p)] == list(range(5000))


def test_one_file_is_sorted_by_many_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        task = F.spark_partition_id().cast("string")
        write_lines(spark.range(5000), F.concat_ws(",", task, "id"), str(tmp_path / "out"), [-F.col("id")], one_file=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (part,) = (tmp_path / "out").glob("part-*")
    lines = [[int(v) for v in line.split(",")] for line in part.read_text().splitlines()]
    assert [i for _, i in lines] == list(range(4999, -1, -1))
    tasks = [t for t, _ in lines]
    assert tasks == sorted(tasks) and len(set(tasks)) > 1


def test_long_lines_with_a_common_start_stay_in_order(spark, tmp_path):
    lines = [f"{'7' * 80},{i:04d}" for i in range(300)] + [f"{i}" for i in range(300)] + ["\u00e9", "\U0001f600", "\uffee"]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").repartition(5)
    write_lines(rows, F.col("line"), str(tmp_path / "out"), [F.col("line")], one_file=True)
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_text("utf-8").splitlines() == sorted(lines, key=str.encode)

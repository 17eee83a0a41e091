"""Answers must not depend on partitions, far outliers or the way numbers are written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridplane.functions.numbers import parse_integral
from gridplane.functions.shapes import number_text
from gridplane.plans import queries


@pytest.fixture()
def scattered(spark):
    names = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "false")
    spark.conf.set(names[1], "64")
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("name", ["range_query_sightings", "range_query_closed", "range_query_time_slice", "approx_range_count"])
def test_window_reaches_the_scan(spark, small_dir, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = getattr(queries, name)(spark, small_dir, window=(10.0, 20.0, 300.0, 400.0))._jdf.queryExecution().toString()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "(x,10.0)" in pushed and "(y,400.0)" in pushed


def test_whole_numbers_by_their_digits(spark):
    cases = {"12": 12, "12.0": 12, "1.2e1": 12, "1e-20": None, "12.0000000000000000001": None, "120e-1": 12, "0.0": 0, "-5.": -5,
             "1e40": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "x": None, ".5e1": 5}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_integral(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_written_numbers_parse_back(spark):
    values = [0.1234567890123456, 1e-13, 1e300, 2.5, -0.25, 123456.0, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", number_text(F.col("v")).alias("t")).collect()
    assert [float(r.t) for r in rows] == [r.v for r in rows]
    assert {r.v: r.t for r in rows}[2.5] == "2.5"

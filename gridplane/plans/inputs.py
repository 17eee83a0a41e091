"""Loading the survey tables and raw line tables from one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.operators.range import range_query
from gridplane.sources import lines as L
from gridplane.sources import tables as TB

RAW_TABLES = ("xy_lines", "ixy_lines", "rect_lines", "irect_lines", "window_lines", "range_lines")
RAW_KIND = {
    "xy_lines": "xy",
    "ixy_lines": "ixy",
    "rect_lines": "rect",
    "irect_lines": "irect",
    "window_lines": "window",
    "range_lines": "rect",
}


def raw_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    return L.read_lines(spark, os.path.join(base, f"{name}.parquet"))


def parsed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Accepted rows of one raw line table."""
    return L.accepted(raw_lines(spark, base, name), RAW_KIND[name])


def sightings(spark: SparkSession, base: str) -> DataFrame:
    """Valid sightings (finite x and y)."""
    return TB.valid_sightings(TB.read_table(spark, base, "sightings"))


def sightings_in_window(spark: SparkSession, base: str, window, closed: bool = False) -> DataFrame:
    """Valid sightings inside a window. Its bounds reach the Parquet scan, because they
    apply to the stored columns, before -0.0 is cleared."""
    return TB.valid_sightings(range_query(TB.read_table(spark, base, "sightings"), window, closed))


def footprints(spark: SparkSession, base: str) -> DataFrame:
    """Valid footprints, normalized."""
    return TB.valid_footprints(TB.read_table(spark, base, "footprints"))


def boxes(spark: SparkSession, base: str) -> DataFrame:
    """Valid search boxes, normalized."""
    return TB.valid_boxes(TB.read_table(spark, base, "search_boxes"))


def distinct_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid boxes: one row per (window_id, xmin, ymin, xmax, ymax)."""
    return boxes(spark, base).select("window_id", "xmin", "ymin", "xmax", "ymax").distinct()


def default_window(spark: SparkSession, base: str) -> tuple[float, float, float, float]:
    """The window of the first range file (by name) that has a valid line."""
    windows = L.first_valid_window(raw_lines(spark, base, "range_lines"))
    row = windows.orderBy("file_name").first()
    if row is None:
        raise ValueError("no range window file has a valid line")
    return row["xmin"], row["ymin"], row["xmax"], row["ymax"]


def window_of_file(spark: SparkSession, base: str, file_name: str) -> tuple[float, float, float, float]:
    """The window of range file ``file_name``; an error when it has no valid line."""
    lines = raw_lines(spark, base, "range_lines").filter(F.col("file_name") == file_name)
    row = L.first_valid_window(lines).first()
    if row is None:
        raise ValueError(f"range window file {file_name!r} has no valid line")
    return row["xmin"], row["ymin"], row["xmax"], row["ymax"]

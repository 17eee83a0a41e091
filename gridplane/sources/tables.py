"""Readers, validity rules and cleaning jobs for the survey tables.

``sightings`` hold points, ``footprints`` hold recorded rectangles and
``search_boxes`` hold query rectangles. Readers apply explicit schemas; the
``valid_*`` helpers keep rows whose coordinates are non-null and finite and
normalize rectangles to ``xmin, ymin, xmax, ymax``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridplane.functions.numbers import is_finite, positive_zero
from gridplane.functions.shapes import normalized_bounds, valid_corners, valid_point

SIGHTINGS_SCHEMA = T.StructType(
    [
        T.StructField("pt_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("layer", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
FOOTPRINTS_SCHEMA = T.StructType(
    [
        T.StructField("rect_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("layer", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
SEARCH_BOXES_SCHEMA = T.StructType(
    [
        T.StructField("window_id", T.StringType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
SCHEMAS = {
    "sightings": SIGHTINGS_SCHEMA,
    "footprints": FOOTPRINTS_SCHEMA,
    "search_boxes": SEARCH_BOXES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one survey table from folder ``base`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Rows with finite x and y; -0.0 becomes 0.0. Other columns unchanged."""
    return sightings.filter(valid_point(F.col("x"), F.col("y"))).withColumns(
        {"x": positive_zero(F.col("x")), "y": positive_zero(F.col("y"))}
    )


def _valid_rects(df: DataFrame) -> DataFrame:
    c = [F.col(n) for n in ("x1", "y1", "x2", "y2")]
    rest = [n for n in df.columns if n not in ("x1", "y1", "x2", "y2")]
    return df.filter(valid_corners(*c)).select(*rest, *normalized_bounds(*c))


def valid_footprints(footprints: DataFrame) -> DataFrame:
    """Footprints with four finite corners, normalized to ordered bounds."""
    return _valid_rects(footprints)


def valid_boxes(boxes: DataFrame) -> DataFrame:
    """Search boxes with four finite corners, normalized to ordered bounds."""
    return _valid_rects(boxes)


def _reason(checks: list[tuple[str, str]]):
    reason = F.lit(None).cast("string")
    for col, name in reversed(checks):
        v = F.col(col)
        reason = (
            F.when(v.isNull(), F.lit(f"{name} is null"))
            .when(~is_finite(v), F.lit(f"{name} is not finite"))
            .otherwise(reason)
        )
    return reason


def clean_sightings(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows, left-out rows with a reason)."""
    clean = valid_sightings(sightings).distinct()
    bad = sightings.withColumn("reason", _reason([("x", "x"), ("y", "y")])).filter(
        F.col("reason").isNotNull()
    )
    return clean, bad


def clean_footprints(footprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct normalized valid rows with ``zero_area``, invalid rows with a reason)."""
    clean = (
        valid_footprints(footprints)
        .select("rect_id", "xmin", "ymin", "xmax", "ymax", "layer", "recorded_at")
        .distinct()
        .withColumn(
            "zero_area", (F.col("xmin") == F.col("xmax")) | (F.col("ymin") == F.col("ymax"))
        )
    )
    checks = [(c, c) for c in ("x1", "y1", "x2", "y2")]
    bad = footprints.withColumn("reason", _reason(checks)).filter(F.col("reason").isNotNull())
    return clean, bad


def clean_search_boxes(boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct normalized valid boxes, invalid rows with a reason)."""
    clean = (
        valid_boxes(boxes)
        .select("window_id", "xmin", "ymin", "xmax", "ymax", "requested_at")
        .distinct()
    )
    checks = [(c, c) for c in ("x1", "y1", "x2", "y2")]
    bad = boxes.withColumn("reason", _reason(checks)).filter(F.col("reason").isNotNull())
    return clean, bad

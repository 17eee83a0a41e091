"""Geometry expressions over flat coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.functions.numbers import is_finite, positive_zero

RECT = ["xmin", "ymin", "xmax", "ymax"]


def valid_point(x: Column, y: Column) -> Column:
    return is_finite(x) & is_finite(y)


def valid_corners(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return is_finite(x1) & is_finite(y1) & is_finite(x2) & is_finite(y2)


def normalized_bounds(x1: Column, y1: Column, x2: Column, y2: Column) -> list[Column]:
    """Order two opposite corners into xmin, ymin, xmax, ymax (-0.0 cleared)."""
    return [
        positive_zero(F.least(x1, x2)).alias("xmin"),
        positive_zero(F.least(y1, y2)).alias("ymin"),
        positive_zero(F.greatest(x1, x2)).alias("xmax"),
        positive_zero(F.greatest(y1, y2)).alias("ymax"),
    ]


def normalize_rectangles(df: DataFrame, corners=("x1", "y1", "x2", "y2")) -> DataFrame:
    """Replace two opposite corners with ordered bounds; other columns are kept."""
    x1, y1, x2, y2 = (F.col(c) for c in corners)
    rest = [c for c in df.columns if c not in corners]
    return df.select(*rest, *normalized_bounds(x1, y1, x2, y2))


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Squared Euclidean distance, the exact quantity used for comparisons."""
    dx = x2 - x1
    dy = y2 - y1
    return dx * dx + dy * dy


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add ``distance`` to a table of point pairs ``x1, y1, x2, y2``."""
    d2 = squared_distance(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return pairs.withColumn("distance", F.sqrt(d2))


def lex_less(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """(ax, ay) < (bx, by) in lexicographic order."""
    return (ax < bx) | ((ax == bx) & (ay < by))


def farthest_along(way: Column) -> Column:
    """Aggregate: the point ``x, y`` with the greatest ``way``.

    Both coordinates follow the same comparisons, so they come from one row even on ties.
    Two numbers, unlike a struct, let Spark aggregate without sorting.
    """
    return F.struct(F.max_by("x", way).alias("x"), F.max_by("y", way).alias("y"))


def rectangle_ring(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed counter-clockwise ring of five points starting at the lower left."""

    def pt(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    return F.array(
        pt(xmin, ymin), pt(xmax, ymin), pt(xmax, ymax), pt(xmin, ymax), pt(xmin, ymin)
    )


def number_text(value: Column) -> Column:
    """Text for a double that parses back to the same double, as written to result files.

    It has no exponent where 12 decimals are enough.
    """
    plain = F.regexp_replace(
        F.regexp_replace(value.try_cast("decimal(38,12)").cast("string"), r"0+$", ""),
        r"\.$",
        ".0",
    )
    return F.when(plain.try_cast("double") == value, plain).otherwise(value.cast("string"))


def point_line(x: Column, y: Column) -> Column:
    """One ``x,y`` output line."""
    return F.concat_ws(",", number_text(x), number_text(y))


def rings_wkt(rings: Column) -> Column:
    """Well-known text for a polygon given as an array of closed rings."""
    ring_text = F.transform(
        rings,
        lambda ring: F.concat(
            F.lit("("),
            F.array_join(
                F.transform(
                    ring, lambda p: F.concat_ws(" ", number_text(p["x"]), number_text(p["y"]))
                ),
                ", ",
            ),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("POLYGON ("), F.array_join(ring_text, ", "), F.lit(")"))

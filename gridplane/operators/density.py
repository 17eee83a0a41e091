"""Where points crowd: scored squares, and storage in tiles that adapt to crowding."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.session import stored

WHOLE = 2.0**53
"""From here on every double is a whole number."""

LEVELS = 20
"""Tiles have sides from 1 to 2^20."""


def _floor(v: Column) -> Column:
    """The greatest whole number up to ``v``, as a double, also beyond 64-bit integers."""
    return F.when(F.abs(v) < WHOLE, F.floor(v).cast("double")).otherwise(v)


# ---------------------------------------------------------------- hot spots


def hot_spots(points: DataFrame, side: float) -> DataFrame:
    """``xmin, ymin, n_rows, n_near, score`` for every square of length ``side`` with a point.

    ``n_near`` counts the points of the square and of its up to eight neighbors. ``score``
    (Getis-Ord Gi*) says by how many standard deviations that exceeds what the occupied squares
    have on average. It is null where all squares are alike or all are neighbors.
    """
    squares = points.groupBy(*[_floor(F.col(c) / side).alias(c) for c in ("x", "y")]).agg(F.count("*").alias("n"))
    squares = stored(squares, "squares")
    big = F.col("n").cast("decimal(38,0)")
    n, rows, squared = squares.agg(F.count("*"), F.sum(big), F.sum(big * big)).first()
    rows, squared = int(rows or 0), int(squared or 0)
    mean, deviation = rows / max(n, 1), math.sqrt(n * squared - rows * rows) / max(n, 1)
    # Far out, the next double may be the same number, which must not count twice.
    around = [F.explode(F.array_distinct(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1))).alias(f"near_{c}") for c in ("x", "y")]
    near = squares.select("*", around[0]).select("*", around[1])
    own = F.when((F.col("x") == F.col("near_x")) & (F.col("y") == F.col("near_y")), F.col("n"))
    sums = near.groupBy("near_x", "near_y").agg(F.max(own).alias("n_rows"), F.sum("n").alias("n_near"), F.count("*").alias("k"))
    k = F.col("k")
    spread = F.lit(deviation) * F.sqrt((n * k - k * k) / F.lit(max(n - 1, 1)))
    return sums.filter("n_rows IS NOT NULL").select(
        (F.col("near_x") * side + 0.0).alias("xmin"), (F.col("near_y") * side + 0.0).alias("ymin"), "n_rows", "n_near",
        F.when(spread > 0, (F.col("n_near") - F.lit(mean) * k) / spread).alias("score"))


# ---------------------------------------------------------------- adaptive tiles


def _parent(c: str, level: Column | int) -> Column:
    return _floor(F.col(c) / F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level))


def tiles(points: DataFrame, most: int) -> DataFrame:
    """``level, cx, cy, n_rows``: the largest aligned squares that hold at most ``most`` points.

    A tile has the side 2^level and its corner at (cx, cy) times that side. Tiles don't overlap
    and hold every point. Only those of side 1 can have more than ``most``.
    """
    units = points.groupBy(_floor(F.col("x")).alias("cx"), _floor(F.col("y")).alias("cy")).agg(F.count("*").alias("n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    squares = units.select("*", level).groupBy("level", *[_parent(c, F.col("level")).alias(c) for c in ("cx", "cy")]).agg(F.sum("n").alias("n"))
    # A tile is a square that fits, in a larger one that doesn't. Each larger one has four at most.
    outer = F.when(F.col("level") < LEVELS, F.struct(*[_parent(c, 1).alias(c) for c in ("cx", "cy")])).otherwise(F.struct("cx", "cy"))
    inner = squares.groupBy("level", outer.alias("outer")).agg(F.sum("n").alias("total"), F.collect_list(F.struct("cx", "cy", "n")).alias("squares"))
    found = inner.filter((F.col("total") > most) | (F.col("level") == LEVELS)).select("level", F.inline("squares"))
    return found.filter((F.col("n") <= most) | (F.col("level") == 0)).withColumnRenamed("n", "n_rows")


def tile_corner(level: Column) -> list[Column]:
    """``side, xmin, ymin`` of a tile."""
    side = F.pow(F.lit(2.0), level)
    return [side.cast("long").alias("side"), (F.col("cx") * side + 0.0).alias("xmin"), (F.col("cy") * side + 0.0).alias("ymin")]


def _place(level: Column) -> Column:
    """A text that sorts tiles along a Z-shaped curve, so that neighbors mostly lie together."""
    steps = F.sequence(F.lit(LEVELS), level, F.lit(-1))
    digit = lambda v: F.concat(*[F.pmod(_floor(F.col(c) * F.pow(F.lit(2.0), level - v)), F.lit(2.0)).cast("int").cast("string") for c in ("cx", "cy")])
    return F.array_join(F.transform(steps, digit), "")


def in_tiles(points: DataFrame, found: DataFrame) -> DataFrame:
    """``points`` with the struct ``tile`` (side, xmin, ymin) that holds each, ordered by tile.

    Rows are spread by range and sorted, so each Parquet file covers a small part of the plane
    and its statistics let range queries skip the rest. Rows of one tile may go to several tasks.
    """
    units = points.select(_floor(F.col("x")).alias("ux"), _floor(F.col("y")).alias("uy")).distinct()
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    placed = units.select("*", level).withColumns({c: _floor(F.col(u) / F.pow(F.lit(2.0), F.col("level"))) for c, u in (("cx", "ux"), ("cy", "uy"))})
    placed = placed.join(found, ["level", "cx", "cy"]).select(
        "ux", "uy", F.struct(*tile_corner(F.col("level"))).alias("tile"), _place(F.col("level")).alias("place"))
    rows = points.select(F.struct(*points.columns).alias("row"), _floor(F.col("x")).alias("ux"), _floor(F.col("y")).alias("uy"))
    rows = rows.join(placed, ["ux", "uy"]).withColumns({"x": F.col("row.x"), "y": F.col("row.y")})
    # The hash parts the rows of a single position, which may be many.
    order = [_floor(F.col(c) / 2.0**LEVELS) for c in ("x", "y")] + [F.col("place"), F.col("x"), F.col("y"), F.xxhash64("row")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*", "tile")

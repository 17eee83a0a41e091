"""The nearest rectangle of every point, however far away it is.

Points first look around in squares that grow in ``RINGS`` steps; most have a rectangle near
by and are done. In larger squares a lone point would find a large part of the table. So the
others go down a pyramid of cells instead, which knows the bounds of the rectangles in each
cell: on every level a point keeps only the cells that can still hold its nearest one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridplane.operators import grid
from gridplane.session import stored

RINGS = (1, 4, 16)
"""Reach of the first searches, in grid cells (the median side of the rectangles)."""

BOUNDS = ("bxmin", "bymin", "bxmax", "bymax")
CELL = ["cx", "cy"]


def _gap(axis: str) -> Column:
    low, high = F.col(f"b{axis}min"), F.col(f"b{axis}max")
    return F.greatest(low - F.col(axis), F.col(axis) - high, F.lit(0.0))


def _square(a: Column, b: Column) -> Column:
    return a * a + b * b


def _least() -> Column:
    """Squared distance from a point to a rectangle; those within bounds aren't nearer than these."""
    return _square(_gap("x"), _gap("y"))


def _most() -> Column:
    """Squared distance within which bounds surely have a rectangle: each of their sides touches one."""
    ends = {c: [F.abs(F.col(c) - F.col(f"b{c}{e}")) for e in ("min", "max")] for c in ("x", "y")}
    return F.least(_square(F.least(*ends["x"]), F.greatest(*ends["y"])), _square(F.greatest(*ends["x"]), F.least(*ends["y"])))


def _first(pairs: DataFrame) -> DataFrame:
    """The nearest rectangle of each point, and of equally near ones that of the least id."""
    return pairs.groupBy("x", "y").agg(F.min(F.struct(_least().alias("square"), "id")).alias("_r")).select("x", "y", "_r.square", "_r.id")


def _levels(rects: DataFrame) -> list[DataFrame]:
    """Tables of cells with the bounds of their rectangles, from the finest to the coarsest."""
    ends = [(F.min if c.endswith("min") else F.max)(c).alias(c) for c in BOUNDS]
    tables = [stored(rects.groupBy(*CELL).agg(*ends), "cells")]
    reach = tables[0].agg(F.max(F.greatest(F.abs("cx"), F.abs("cy")))).first()[0] or 0
    while reach > 1:
        tables.append(stored(tables[-1].groupBy(*[F.floor(F.col(c) / grid.BRANCH).alias(c) for c in CELL]).agg(*ends), "cells"))
        reach = -(-reach // grid.BRANCH)
    return tables


def _descended(points: DataFrame, rects: DataFrame, base: float) -> DataFrame:
    """Nearest rectangles by the pyramid. Its top has at most nine cells, the parents of which are one."""
    rects = stored(rects.withColumns({c: grid.cell_of(F.col(b), F.lit(base)) for c, b in zip(CELL, BOUNDS)}), "placed_rectangles")
    tables = _levels(rects)
    found = points.withColumns({"px": F.lit(0).cast("long"), "py": F.lit(0).cast("long")})
    for level, cells in reversed(list(enumerate(tables))):
        top = level == len(tables) - 1
        inner = cells.withColumns({p: F.lit(0).cast("long") if top else F.floor(F.col(c) / grid.BRANCH) for p, c in (("px", "cx"), ("py", "cy"))})
        near = found.join(inner, ["px", "py"]).select("x", "y", *CELL, _least().alias("least"), _most().alias("most"))
        near = near.withColumn("most", F.min("most").over(Window.partitionBy("x", "y"))).filter("least <= most")
        found = stored(near.select("x", "y", F.col("cx").alias("px"), F.col("cy").alias("py")), "near_cells")
    return _first(found.join(rects.withColumnsRenamed({"cx": "px", "cy": "py"}), ["px", "py"]))


def nearest_rectangle(points: DataFrame, rects: DataFrame, id_col: str = "rect_id") -> DataFrame:
    """``x, y, <id_col>, distance`` for every different position of ``points``.

    The distance to a rectangle is 0 inside it and on its edge. Of several nearest ones the
    least id is taken. Without any rectangle there is no row. Coordinates are finite.
    """
    rects = stored(rects.select(F.col(id_col).alias("id"), *[F.col(c).alias(b) for c, b in zip(grid.BOUNDS, BOUNDS)]).distinct(), "rectangles")
    base = grid.plan_grid((rects, BOUNDS)).base
    left, done = stored(points.select("x", "y").distinct(), "open_positions"), []
    for ring in RINGS:
        reach = ring * base
        # Rectangles are widened, not points, as there are fewer of them to place in cells.
        wide = rects.withColumns({c: F.col(b) + (reach if c.endswith("max") else -reach) for c, b in zip(grid.BOUNDS, BOUNDS)})
        # All rectangles within reach are found, so the nearest of them is the nearest of all.
        done.append(stored(_first(grid.point_rect_pairs(left, wide)).filter(F.col("square") <= (reach * (1 - 1e-9)) ** 2), "nearest"))
        left = stored(left.join(done[-1], ["x", "y"], "left_anti"), "open_positions")
    if not left.isEmpty():
        done.append(_descended(left, rects, base))
    return reduce(DataFrame.unionByName, done).select("x", "y", F.col("id").alias(id_col), F.sqrt("square").alias("distance"))

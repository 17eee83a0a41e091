"""Multi-level uniform grid that turns spatial predicates into equi-joins.

Spark has no spatial index and plans a theta join on coordinates as a
nested-loop join. Here every rectangle gets a *level*: the finest grid (cell
side ``size * BRANCH**level``) on which it covers at most ``SPAN`` cells per
axis. A rectangle is exploded into the cells of its own level. A point gets
one cell per level in use. A join on ``(level, cx, cy)`` then finds every
candidate pair and an exact test keeps the true ones.

Large rectangles therefore never explode into many cells, however large they
are, and the work per point is one hash probe per level. For rectangle pairs,
each rectangle also *visits* the coarser levels used by the other side (at
most 2x2 cells there), and a pair is reported only at the coarser of the two
levels and only in the cell holding the lower-left corner of the overlap
(the reference-point rule), so no pair is reported twice and no ``distinct``
is needed.

Large rectangles are mostly few, and many are long strips, which one side of a square cell
shares with half of the table. Where a whole table is joined, they are therefore placed apart,
with a level for each axis. The other side looks up their cells, which Spark can broadcast, so
that only the finest cells are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.session import stored

BRANCH = 8
SPAN = 8
# Cell numbers are clamped to stay inside 64 bits; clamping is monotone, so
# far-away coordinates share the outermost cells and the exact test decides.
CLAMP = 1.0e15
# Levels thin out towards the top, so that a few huge rectangles add few levels. On the
# last one a single cell holds every finite coordinate.
LEVELS = (*range(9), *(8 + 2**k for k in range(11)))

# Levels of large rectangles along one axis. There are fewer, as both axes are combined.
AXIS_LEVELS = (*LEVELS[:-1:2], LEVELS[-1])

LEVEL, CX, CY = "_lvl", "_cx", "_cy"
LX, LY = "_lx", "_ly"
BOUNDS = ("xmin", "ymin", "xmax", "ymax")


def cell_size(base: float, level: Column) -> Column:
    return F.lit(float(base)) * F.pow(F.lit(float(BRANCH)), level)


def cell_of(v: Column, size: Column) -> Column:
    return F.floor(F.least(F.greatest(v / size, F.lit(-CLAMP)), F.lit(CLAMP)))


def own_level(base: float, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return _level_of(base, F.greatest(xmax - xmin, ymax - ymin), LEVELS)


def _level_of(base: float, side: Column, levels: tuple[int, ...]) -> Column:
    fits = float(SPAN - 1) * float(base)
    raw = F.log(side / F.lit(fits)) / F.lit(math.log(BRANCH))
    level = F.when(side <= F.lit(fits), F.lit(0))
    for v in levels[1:-1]:
        level = level.when(raw <= F.lit(float(v)), F.lit(v))
    return level.otherwise(F.lit(levels[-1])).cast("int")


@dataclass(frozen=True)
class GridSpec:
    """Base cell side and the levels a join probes (0 up to the coarsest needed)."""

    base: float
    levels: tuple[int, ...]


def _level_for(side: float, base: float) -> int:
    fits = (SPAN - 1) * base
    if side <= fits:
        return 0
    raw = math.log(side / fits) / math.log(BRANCH)
    return next((v for v in LEVELS[1:] if raw <= v), LEVELS[-1])


def plan_grid(*sides: tuple[DataFrame, tuple[str, str, str, str]], quantile: float = 0.5) -> GridSpec:
    """Pick the grid for rectangles given as (frame, bounds) pairs, in one pass.

    The base cell side is an approximate quantile of the positive rectangle
    sides of the first frame (1.0 when there is none); levels run from 0 to
    the level of the largest rectangle of any frame.
    """
    parts = []
    for i, (df, bounds) in enumerate(sides):
        xmin, ymin, xmax, ymax = (F.col(c) for c in bounds)
        parts.append(df.select(F.lit(i).alias("_f"), F.greatest(xmax - xmin, ymax - ymin).alias("_s")))
    allsides = parts[0]
    for p in parts[1:]:
        allsides = allsides.unionByName(p)
    row = allsides.agg(
        F.percentile_approx(F.when((F.col("_f") == 0) & (F.col("_s") > 0), F.col("_s")), quantile, 1000).alias("q"),
        F.max("_s").alias("m"),
    ).first()
    q = row["q"] if row else None
    base = float(q) if q is not None and math.isfinite(q) and q > 0 else 1.0
    top = row["m"] if row and row["m"] is not None else 0.0
    highest = _level_for(float(top), base)
    return GridSpec(base, tuple(v for v in LEVELS if v <= highest))


def _with_level(df: DataFrame, base: float, bounds) -> DataFrame:
    return df.withColumn(LEVEL, own_level(base, *(F.col(c) for c in bounds)))


def _explode_at(df: DataFrame, base: float, bounds, level: Column, level_y: Column | None = None) -> DataFrame:
    xmin, ymin, xmax, ymax = (F.col(c) for c in bounds)
    width, height = cell_size(base, level), cell_size(base, level if level_y is None else level_y)
    return df.withColumn(CX, F.explode(F.sequence(cell_of(xmin, width), cell_of(xmax, width)))).withColumn(
        CY, F.explode(F.sequence(cell_of(ymin, height), cell_of(ymax, height)))
    )


def _parted(rects: DataFrame, base: float) -> tuple[DataFrame, DataFrame, Column]:
    """Small rectangles, large ones with a level for each axis, and an array of the levels in use.

    The large ones are stored, so that Spark knows how few they are.
    """
    x, y = (_level_of(base, F.col(high) - F.col(low), AXIS_LEVELS) for low, high in (("xmin", "xmax"), ("ymin", "ymax")))
    leveled = rects.withColumns({LX: x, LY: y})
    large = stored(leveled.filter((F.col(LX) > 0) | (F.col(LY) > 0)), "large_rectangles")
    used = [F.struct(F.lit(r[LX]).alias(LX), F.lit(r[LY]).alias(LY)) for r in large.select(LX, LY).distinct().collect()]
    shapes = F.array(*used) if used else F.array().cast(f"array<struct<{LX}:int,{LY}:int>>")
    return leveled.filter((F.col(LX) == 0) & (F.col(LY) == 0)).drop(LX, LY), large, shapes


def _looking_up(df: DataFrame, base: float, bounds, shapes: Column) -> DataFrame:
    """Small rectangles, or points as ``x, y, x, y``, in the cells of large ones of every shape."""
    return _explode_at(df.select("*", F.inline(shapes)), base, bounds, F.col(LX), F.col(LY))


def _visiting(df: DataFrame, base: float, bounds, levels) -> DataFrame:
    """Rectangles in the cells of all levels that are coarser than their own."""
    coarser = F.filter(_level_array(levels), lambda lv: lv > F.col(LEVEL))
    return _explode_at(df.withColumn(LEVEL, F.explode(coarser)), base, bounds, F.col(LEVEL))


def _level_array(levels) -> Column:
    return F.array(*[F.lit(int(v)) for v in sorted(levels)]).cast("array<int>")


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(LEVEL, CX, CY, LX, LY)


def _point_cells(points: DataFrame, spec: GridSpec) -> DataFrame:
    size = cell_size(spec.base, F.col(LEVEL))
    return (
        points.withColumn(LEVEL, F.explode(_level_array(spec.levels)))
        .withColumn(CX, cell_of(F.col("x"), size))
        .withColumn(CY, cell_of(F.col("y"), size))
    )


def covered_positions(points: DataFrame, rects: DataFrame) -> DataFrame:
    """``x, y`` of the points inside a rectangle or on its boundary; some may repeat.

    A semi join stops at the first rectangle of a cell that holds the point, so points under
    a pile of rectangles don't multiply.
    """
    inside = [F.col("x").between(F.col("xmin"), F.col("xmax")), F.col("y").between(F.col("ymin"), F.col("ymax"))]
    found = []
    for seen, cells, on in _point_joins(points.select("x", "y").distinct(), rects.select(*BOUNDS).distinct()):
        same = [F.col(f"p.{c}") == F.col(f"r.{c}") for c in on]
        found.append(seen.alias("p").join(cells.alias("r"), [*same, *inside], "left_semi").select("x", "y"))
    return found[0].unionByName(found[1])


def _point_joins(points: DataFrame, rects: DataFrame) -> list[tuple[DataFrame, DataFrame, list[str]]]:
    """Points and rectangles in cells, with the columns to join them on: for small rectangles, then for large ones."""
    base = plan_grid((rects, BOUNDS)).base
    small, large, shapes = _parted(rects, base)
    at = ("x", "y", "x", "y")
    placed = points.withColumns({c: cell_of(F.col(v), F.lit(base)) for c, v in ((CX, "x"), (CY, "y"))})
    return [
        (placed, _explode_at(small, base, BOUNDS, F.lit(0)), [CX, CY]),
        (_looking_up(points, base, at, shapes), _explode_at(large, base, BOUNDS, F.col(LX), F.col(LY)), [LX, LY, CX, CY]),
    ]


def point_rect_pairs(
    points: DataFrame,
    rects: DataFrame,
    keys: tuple[str, ...] = (),
    spec: GridSpec | None = None,
    closed: bool = True,
) -> DataFrame:
    """All (point, rectangle) rows with the point inside the rectangle.

    ``points`` needs ``x, y``; ``rects`` needs ``xmin, ymin, xmax, ymax``;
    any other columns are carried and must not clash, except ``keys``, which
    must also be equal (for example a layer). ``closed`` includes the boundary.
    Repeated rows on either side repeat the pair. The join is an equi-join on
    cells, so Spark picks the strategy: adaptive execution broadcasts the
    rectangle cells when their measured size is under the broadcast
    threshold and otherwise shuffles both sides by cell, splitting skewed
    cells. With a ``spec``, all rectangles take part in a single join, as suits a stream.
    """
    x, y = F.col("x"), F.col("y")
    if closed:
        inside = (x >= F.col("xmin")) & (x <= F.col("xmax")) & (y >= F.col("ymin")) & (y <= F.col("ymax"))
    else:
        inside = (x > F.col("xmin")) & (x < F.col("xmax")) & (y > F.col("ymin")) & (y < F.col("ymax"))
    if spec or points.isStreaming or rects.isStreaming:
        spec = spec or plan_grid((rects, BOUNDS))
        r_cells = _explode_at(_with_level(rects, spec.base, BOUNDS), spec.base, BOUNDS, F.col(LEVEL))
        return _drop_helpers(_point_cells(points, spec).join(r_cells, [LEVEL, CX, CY, *keys]).filter(inside))
    small, large = (_drop_helpers(p.join(r, [*on, *keys]).filter(inside)) for p, r, on in _point_joins(points, rects))
    return small.unionByName(large)


def rect_rect_pairs(
    a: DataFrame,
    b: DataFrame,
    b_bounds: tuple[str, str, str, str] = ("bxmin", "bymin", "bxmax", "bymax"),
    keys: tuple[str, ...] = (),
    spec: GridSpec | None = None,
    any_b_size: bool = False,
) -> DataFrame:
    """All (a, b) rows whose closed rectangles intersect (touching included).

    ``a`` has bounds ``xmin, ymin, xmax, ymax`` and ``b`` has ``b_bounds``;
    other columns are carried and must not clash, except ``keys``. Each
    matching pair of rows is returned exactly once. ``any_b_size`` places
    ``a`` on every level that ``b`` may have, for a stream, whose sizes can't be
    measured up front.
    """
    spec = spec or plan_grid((a, BOUNDS), (b, b_bounds))
    base = spec.base
    la = _with_level(a, base, BOUNDS)
    lb = _with_level(b, base, b_bounds)

    def own(df, bounds):
        return _explode_at(df, base, bounds, F.col(LEVEL))

    def visiting(df, bounds, levels=spec.levels):
        return _visiting(df, base, bounds, levels)

    a_own = own(la, BOUNDS)
    b_own = own(lb, b_bounds)
    b_all = b_own.unionByName(visiting(lb, b_bounds))
    a_visit = visiting(la, BOUNDS, LEVELS if any_b_size else spec.levels)
    on = [LEVEL, CX, CY, *keys]
    pairs = a_own.join(b_all, on=on).unionByName(a_visit.join(b_own, on=on))
    return _drop_helpers(pairs.filter(_meet_here(base, b_bounds, F.col(LEVEL), F.col(LEVEL))))


def _meet_here(base: float, b_bounds, level: Column, level_y: Column) -> Column:
    """Whether two closed rectangles intersect and this is the cell that reports them."""
    axmin, aymin, axmax, aymax = (F.col(c) for c in BOUNDS)
    bxmin, bymin, bxmax, bymax = (F.col(c) for c in b_bounds)
    meets = (axmin <= bxmax) & (bxmin <= axmax) & (aymin <= bymax) & (bymin <= aymax)
    at_reference = (cell_of(F.greatest(axmin, bxmin), cell_size(base, level)) == F.col(CX)) & (
        cell_of(F.greatest(aymin, bymin), cell_size(base, level_y)) == F.col(CY)
    )
    return meets & at_reference


def pairs_within(rects: DataFrame, id_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., src, dst`` and both bounds, for rows of one table whose closed rectangles intersect.

    ``src`` is the lesser id. Each pair of rows with different ids comes once. Only the cells of
    small rectangles, each placed once, are joined with themselves. Large ones are looked up by
    the small ones, and meet each other on square cells.
    """
    b_bounds = tuple(f"b{c}" for c in BOUNDS)
    # Nearly all rectangles fit into few cells of this size, as each cell is a row to shuffle.
    base = plan_grid((rects, BOUNDS), quantile=0.95).base
    small, large, shapes = _parted(rects.select(*keys, F.col(id_col).alias("_a"), *BOUNDS), base)

    def other(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"_a": "_b", **dict(zip(BOUNDS, b_bounds))})

    cells = _explode_at(small, base, BOUNDS, F.lit(0))
    near = cells.join(other(cells), [CX, CY, *keys]).filter((F.col("_a") < F.col("_b")) & _meet_here(base, b_bounds, F.lit(0), F.lit(0)))
    strips = other(_explode_at(large, base, BOUNDS, F.col(LX), F.col(LY)))
    under = _looking_up(small, base, BOUNDS, shapes).join(strips, [LX, LY, CX, CY, *keys]).filter(
        (F.col("_a") != F.col("_b")) & _meet_here(base, b_bounds, F.col(LX), F.col(LY)))
    large = large.drop(LX, LY)
    crossing = rect_rect_pairs(large, other(large), b_bounds, keys).filter("_a < _b")
    found = [*keys, F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst"), *BOUNDS, *b_bounds]
    return near.select(*found).unionByName(under.select(*found)).unionByName(crossing.select(*found))

"""Spatial joins between query windows and points or rectangles.

The pair forms (``point_join``, ``rectangle_join``) are the scalable output:
one row per matching (window, object). Match lists, counts and unmatched
windows are aggregates over those pairs, re-attached to the windows with
left or anti joins so windows without matches are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.operators import grid
from gridplane.session import stored

MODES = ("point", "rectangle")

TASK_IDS = 1_000_000
"""About the most ids that one task puts into lists, unless a single list has more."""


def check_mode(mode) -> str:
    """Normalize a join mode word; anything but point or rectangle is an error."""
    if not isinstance(mode, str) or mode.strip().lower() not in MODES:
        raise ValueError(f"join mode must be 'point' or 'rectangle', got {mode!r}")
    return mode.strip().lower()


def point_join(
    windows: DataFrame, points: DataFrame, keys: tuple[str, ...] = (), closed: bool = True
) -> DataFrame:
    """(window, point) rows with the point inside the window, boundary included.

    ``windows`` carry ``xmin, ymin, xmax, ymax``; ``points`` carry ``x, y``.
    """
    return grid.point_rect_pairs(points, windows, keys=keys, closed=closed)


def rectangle_join(
    windows: DataFrame, rects: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """(window, rectangle) rows whose closed rectangles intersect.

    Both sides carry ``xmin, ymin, xmax, ymax``; the rectangles' bounds come
    back renamed ``bxmin, bymin, bxmax, bymax``.
    """
    renamed = rects.withColumnsRenamed(
        {"xmin": "bxmin", "ymin": "bymin", "xmax": "bxmax", "ymax": "bymax"}
    )
    return grid.rect_rect_pairs(windows, renamed, keys=keys)


def join_pairs(windows: DataFrame, objects: DataFrame, mode: str) -> DataFrame:
    """Pairs for either mode; objects are points (``x, y``) or rectangles."""
    if check_mode(mode) == "point":
        return point_join(windows, objects)
    return rectangle_join(windows, objects)


def match_lists(
    windows: DataFrame, pairs: DataFrame, window_key: list[str], id_col: str
) -> DataFrame:
    """One row per window with ``object_ids``: matching ids ascending, repeats
    kept, empty when nothing matches. ``window_key`` must identify a window row.
    """
    rest = [c for c in windows.columns if c not in window_key]
    found = pairs.select(*window_key, F.col(id_col).alias("_id"))
    # Wide windows find more in a larger table, so the lists grow faster than the input. Tasks
    # grow in number instead of size, and the windows come along, as a join would sort the lists.
    tasks = found.count() // TASK_IDS + 1
    own = windows.select(*window_key, F.struct(F.lit(0), *rest).alias("_own"))
    rows = found.unionByName(own, allowMissingColumns=True)
    lists = (rows.repartition(tasks, *window_key) if tasks > 1 else rows).groupBy(*window_key).agg(
        F.max("_own").alias("_own"), F.sort_array(F.collect_list("_id")).alias("object_ids"))
    return lists.select(*[c if c in window_key else F.col(f"_own.{c}").alias(c) for c in windows.columns], "object_ids")


def match_counts(
    windows: DataFrame, pairs: DataFrame, window_key: list[str], id_col: str
) -> DataFrame:
    """One row per window with ``n_rows`` (matching rows) and ``n_ids``
    (distinct matching ids), both 0 when nothing matches."""
    counts = pairs.groupBy(*window_key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(id_col).alias("n_ids")
    )
    return windows.join(counts, on=window_key, how="left").fillna(
        0, subset=["n_rows", "n_ids"]
    )


def point_counts(windows: DataFrame, points: DataFrame, window_key: list[str], id_col: str) -> DataFrame:
    """``match_counts`` of the points inside each window, without gathering their ids.

    An id that stays in one place is counted as it is found. Only ids seen at several positions
    are told apart within a window, so memory and shuffles don't grow with the number of pairs.
    """
    rows = stored(points.groupBy(id_col, "x", "y").agg(F.count("*").alias("_n")), "places")
    moved = rows.groupBy(id_col).agg((F.count("*") > 1).alias("_moved")).filter("_moved")
    still = F.col("_moved").isNull()
    # Points on one spot are added up before the join, so that a crowd doesn't meet every window.
    places = rows.join(moved, id_col, "left").groupBy("x", "y", F.when(~still, F.col(id_col)).alias("_id")).agg(
        F.sum("_n").alias("_n"), F.count(F.when(still, F.col(id_col))).alias("_still"))
    # A single join reads the places once, which take two shuffles to make.
    boxes = windows.select(*dict.fromkeys([*window_key, *grid.BOUNDS]))
    pairs = grid.point_rect_pairs(places, boxes, spec=grid.plan_grid((boxes, grid.BOUNDS)))
    ids = pairs.groupBy(*window_key, "_id").agg(F.sum("_n").alias("_n"), F.sum("_still").alias("_still"))
    counts = ids.groupBy(*window_key).agg(F.sum("_n").alias("n_rows"), (F.sum("_still") + F.count("_id")).alias("n_ids"))
    return windows.join(counts, on=window_key, how="left").fillna(0, subset=["n_rows", "n_ids"])


def _occupied(objects: DataFrame, spec: grid.GridSpec, x: str, y: str) -> DataFrame:
    """Cells on every level of the grid that hold an object's position, each once."""
    cells = objects.select(*[grid.cell_of(F.col(c), F.lit(spec.base)).alias(t) for c, t in ((x, grid.CX), (y, grid.CY))]).distinct()
    level = F.explode(F.array(*[F.lit(v) for v in spec.levels])).alias(grid.LEVEL)
    return cells.select(level, grid.CX, grid.CY).select(grid.LEVEL, *[_coarser(F.col(c)).alias(c) for c in (grid.CX, grid.CY)]).distinct()


def _coarser(cell: Column) -> Column:
    """The cell on level ``LEVEL`` that holds a cell of level 0."""
    return F.floor(cell / F.pow(F.lit(float(grid.BRANCH)), F.col(grid.LEVEL)))


def unmatched_windows(windows: DataFrame, objects: DataFrame, window_key: list[str], mode: str) -> DataFrame:
    """Windows that match no object, for points or rectangles (see ``join_pairs``).

    A pyramid of occupied cells settles most windows without any pair: an object whose
    position, or lower-left corner, lies in a cell between the window's outer cells is
    inside the window. Only the other windows are joined with the objects.
    """
    x, y = ("x", "y") if check_mode(mode) == "point" else ("xmin", "ymin")
    spec = grid.plan_grid((windows, grid.BOUNDS))
    leveled = windows.select(*window_key, *grid.BOUNDS, grid.own_level(spec.base, *[F.col(c) for c in grid.BOUNDS]).alias(grid.LEVEL))

    def between(low: str, high: str) -> Column:
        # Cell numbers never fall as coordinates rise, so these cells are inside despite rounding.
        first, last = (_coarser(grid.cell_of(F.col(c), F.lit(spec.base))) for c in (low, high))
        return F.when(last - first > 1, F.sequence(first + 1, last - 1))

    inner = leveled.withColumn(grid.CX, F.explode(between("xmin", "xmax"))).withColumn(grid.CY, F.explode(between("ymin", "ymax")))
    settled = inner.join(_occupied(objects, spec, x, y), [grid.LEVEL, grid.CX, grid.CY], "left_semi").select(*window_key).distinct()
    rest = stored(windows.join(settled, window_key, "left_anti"), "open_windows")
    return rest.join(join_pairs(rest, objects, mode).select(*window_key), window_key, "left_anti")


def points_outside(points: DataFrame, rects: DataFrame) -> DataFrame:
    """Rows of ``points`` that lie in no rectangle; a boundary belongs to its rectangle."""
    return points.join(grid.covered_positions(points, rects), ["x", "y"], "left_anti").select(*points.columns)


def rectangles_without_points(rects: DataFrame, points: DataFrame) -> DataFrame:
    """Rows of ``rects`` that hold no point, not even on their boundary."""
    outlines = rects.select(*grid.BOUNDS, F.struct(*grid.BOUNDS).alias("outline")).distinct()
    empty = unmatched_windows(outlines, points.select("x", "y"), ["outline"], "point")
    return rects.join(empty.select(*grid.BOUNDS), list(grid.BOUNDS), "left_semi").select(*rects.columns)


def match_line(window_id_col: str = "window_id", ids_col: str = "object_ids"):
    """``window_id,id,id,...`` in plain decimal, or ``window_id,NULL`` when empty."""
    ids = F.col(ids_col)
    return F.when(
        F.size(ids) > 0,
        F.concat_ws(",", F.col(window_id_col), F.array_join(ids.cast("array<string>"), ",")),
    ).otherwise(F.concat(F.col(window_id_col), F.lit(",NULL")))

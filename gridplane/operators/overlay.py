"""Overlay of labelled rectangles: how much ground each set of labels covers together.

The plane is cut into tiles until few edges cross each one, as for outlines (see ``sweep``).
Within a tile, the edges form a small grid whose squares each lie under one set of labels.
Summed over all tiles, that answers questions about common, first or exclusive ground alike,
and comparing rectangles with each other isn't needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.operators import sweep
from gridplane.operators.union import positive_area
from gridplane.session import ship_package, stored

CROWD = 64
"""About the most edges, each at its own coordinate, in a tile that isn't cut further."""

SKETCH_ERROR = 0.2
"""Relative error in counting the edges of a tile. It decides what is cut, not the areas."""

TASK_ROWS = 2_000
"""Rectangles in the tiles that one call overlays, unless a single tile has more."""

TILE = ["depth", "tx", "ty"]
AXES = (("tx", "xmin", "xmax"), ("ty", "ymin", "ymax"))


def _tile_grounds(label: np.ndarray, bounds: np.ndarray) -> list[tuple[tuple[int, ...], float]]:
    """Sets of labels and the area under each, for the rectangles of one tile."""
    xs, x = np.unique(bounds[:, [0, 2]], return_inverse=True)
    ys, y = np.unique(bounds[:, [1, 3]], return_inverse=True)
    x, y = x.reshape(-1, 2), y.reshape(-1, 2)
    size = np.outer(np.diff(xs), np.diff(ys)).ravel()
    kind, sets = np.zeros(len(size), np.int64), [()]
    for one in sorted(set(label.tolist())):
        own = label == one
        change = np.zeros((len(xs), len(ys)), np.int64)
        for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
            np.add.at(change, (x[own, i], y[own, j]), 1 if i == j else -1)
        covered = change.cumsum(0).cumsum(1)[:-1, :-1].ravel() > 0
        used, kind = np.unique(2 * kind + covered, return_inverse=True)
        sets = [sets[k // 2] + (one,) * (k % 2) for k in used.tolist()]
    return list(zip(sets, np.bincount(kind, size, len(sets)).tolist()))


def _grounds(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sets of labels and the area under each, summed over the tiles of one call."""
    names, label = np.unique(pdf["label"].to_numpy(object), return_inverse=True)
    tile = pdf.groupby(TILE, sort=False).ngroup().to_numpy()
    order = np.argsort(tile, kind="stable")
    label, bounds = label[order], pdf[sweep.BOUNDS].to_numpy(float)[order]
    ends = np.cumsum(np.bincount(tile))
    starts = np.concatenate([[0], ends[:-1]])
    alone = starts[ends - starts == 1]
    areas = (bounds[alone, 2] - bounds[alone, 0]) * (bounds[alone, 3] - bounds[alone, 1])
    total = defaultdict(float, {(k,): area for k, area in enumerate(np.bincount(label[alone], areas).tolist()) if area})
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start > 1:
            for labels, area in _tile_grounds(label[start:end], bounds[start:end]):
                total[labels] += area
    total.pop((), None)
    return pd.DataFrame({"labels": [[names[k] for k in s] for s in total], "area": list(total.values())})


def _clipped(rows: DataFrame, depth: int, origin: tuple[float, float], side: float) -> DataFrame:
    """Cut rectangles off at the borders of their tile. The one tile of depth 0 has no borders."""
    if depth:
        for (tile, low, high), start in zip(AXES, origin):
            left, right = (sweep.border(start, side, F.col(tile) + k) for k in (0, 1))
            rows = rows.withColumns({low: F.greatest(low, left), high: F.least(high, right)})
    return positive_area(rows).select(F.lit(depth).alias("depth"), "tx", "ty", "label", *sweep.BOUNDS)


def ground_by_labels(rects: DataFrame, label: str) -> DataFrame:
    """``labels, area``: the ground that exactly these labels cover, for every set that has some.

    ``label`` is a text column without nulls that has few values, such as a layer or a month.
    Labels are in ascending order. Every spot counts in one row, however many rectangles cover it.
    """
    ship_package(rects.sparkSession)
    rects = stored(positive_area(rects).select(F.col(label).alias("label"), *sweep.BOUNDS).distinct(), "rectangles")
    ends = rects.agg(*[F.min(c).alias(c) for c in ("xmin", "ymin")], *[F.max(c).alias(c) for c in ("xmax", "ymax")]).first()
    if ends["xmin"] is None:
        return rects.select(F.array("label").alias("labels"), F.lit(0.0).alias("area"))
    origin = ends["xmin"], ends["ymin"]
    side, depths = sweep.first_side(max(ends["xmax"] - origin[0], ends["ymax"] - origin[1]))
    whole = reduce(lambda a, b: a & b, [F.col(c) == (-math.inf if c.endswith("min") else math.inf) for c in sweep.BOUNDS])
    rows = rects.select("label", F.lit(0).cast("long").alias("tx"), F.lit(0).cast("long").alias("ty"), *sweep.BOUNDS)
    leaves = []
    for depth in range(depths + 1):
        rows = stored(rows, "tiled") if depth else rows
        # Where a label covers a whole tile, its other rectangles there add nothing.
        full = rows.filter(whole)
        partial = rows.filter(~whole).join(full, ["label", "tx", "ty"], "left_anti") if depth else rows
        # Edges on one line count once. Where many corners meet, cutting couldn't part them.
        # A task may hold a sketch for each of many tiles, so these are small and rough.
        edges = reduce(Column.__add__, [F.approx_count_distinct(F.when(F.abs(c) < math.inf, F.col(c)), SKETCH_ERROR) for c in sweep.BOUNDS])
        crowded = partial.groupBy("tx", "ty").agg(edges.alias("edges")).filter((F.col("edges") > CROWD) & F.lit(depth < depths))
        crowded = stored(crowded.select("tx", "ty"), "crowded")
        rest = partial.unionByName(full) if depth else rows
        leaves.append(_clipped(rest.join(crowded, ["tx", "ty"], "left_anti"), depth, origin, side))
        if crowded.isEmpty():
            break
        side /= sweep.BRANCH
        rows = sweep.cut(rest.join(crowded, ["tx", "ty"], "left_semi"), ["label"], origin, side)
    leaves = stored(reduce(DataFrame.unionByName, leaves), "tiles")
    calls = leaves.count() // TASK_ROWS + 1
    found = leaves.groupBy(F.pmod(F.xxhash64(*TILE), F.lit(calls)).alias("call")).applyInPandas(_grounds, "labels array<string>, area double")
    return found.groupBy("labels").agg(F.sum("area").alias("area"))

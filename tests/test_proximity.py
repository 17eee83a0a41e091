"""Sites and nearest rectangles against brute force."""

from __future__ import annotations

import math
import random

import pytest

from gridplane.operators import kernels
from gridplane.operators.nearest import nearest_rectangle


def _area(points):
    hull = kernels.hull_of(*zip(*points)).tolist()
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(hull, hull[1:] + hull[:1]))) / 2 if len(hull) > 2 else 0


def test_nearest_rectangle_matches_brute_force(spark):
    rnd = random.Random(7)
    rects = [(i % 190, x := rnd.randint(-50, 50), y := rnd.randint(-50, 50), x + rnd.choice([0, 1, 2, 30]), y + rnd.choice([0, 1, 2])) for i in range(200)]
    rects += [(500, 4000, -700, 4001, -699), (501, -100_000, 90, -99_000, 95)]
    points = [(rnd.uniform(-60, 60), rnd.uniform(-60, 60)) for _ in range(100)] + [(float(rnd.randint(-50, 50)), float(rnd.randint(-50, 50))) for _ in range(60)]
    points += [(2000.0, 0.0), (-2000.0, -300.0), (1e6, 1e6), (-1e6, 5.0), (0.0, -1e9), (-45_000.0, 0.0), (1e15, 3.0)]

    def nearest(x, y):
        square = lambda r: max(r[1] - x, x - r[3], 0.0) ** 2 + max(r[2] - y, y - r[4], 0.0) ** 2
        least = min(map(square, rects))
        return min(r[0] for r in rects if square(r) == least), least**0.5

    table = spark.createDataFrame([(r[0], *map(float, r[1:])) for r in rects], "rect_id long, xmin double, ymin double, xmax double, ymax double")
    seen = spark.createDataFrame(points + points[:9], "x double, y double")
    got = {(r.x, r.y): (r.rect_id, r.distance) for r in nearest_rectangle(seen, table).collect()}
    assert got == {p: nearest(*p) for p in points}
    assert nearest_rectangle(seen, table.limit(0)).count() == 0

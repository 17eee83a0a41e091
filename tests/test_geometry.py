"""Hulls, pair searches and grid joins against brute force on small inputs
built here, including repeated points, collinear points and odd partitions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridplane.operators import grid, kernels

coord = st.integers(min_value=-6, max_value=6).map(lambda v: v / 2)
points_st = st.lists(st.tuples(coord, coord), min_size=1, max_size=40)


def brute_hull(pts):
    """Vertices: points not inside or on an edge of the hull of the others."""
    uniq = sorted(set(pts))
    if len(uniq) <= 2:
        return set(uniq)
    out = set()
    for p in uniq:
        others = [q for q in uniq if q != p]
        # p is a vertex when some direction makes it the unique maximum.
        for ang in np.linspace(0, 2 * np.pi, 721):
            d = (np.cos(ang), np.sin(ang))
            val = p[0] * d[0] + p[1] * d[1]
            if all(q[0] * d[0] + q[1] * d[1] < val - 1e-12 for q in others):
                out.add(p)
                break
    return out


@settings(max_examples=60, deadline=None)
@given(points_st)
def test_hull_kernel_matches_brute_force(pts):
    arr = np.array(pts, dtype=float)
    got = {tuple(v) for v in kernels.hull_of(arr[:, 0], arr[:, 1]).tolist()}
    assert got == brute_hull(pts)


def brute_far(pts):
    uniq = sorted(set(pts))
    best, pairs = -1.0, []
    for a, b in itertools.combinations(uniq, 2):
        d2 = (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
        if d2 > best:
            best, pairs = d2, [(a, b)]
        elif d2 == best:
            pairs.append((a, b))
    return best, pairs


@settings(max_examples=60, deadline=None)
@given(points_st)
def test_farthest_candidates_hold_every_farthest_pair(pts):
    arr = np.array(pts, dtype=float)
    hull = kernels.hull_of(arr[:, 0], arr[:, 1])
    best, pairs = brute_far(pts)
    idx = kernels.farthest_candidates(hull)
    found = {tuple(sorted((tuple(hull[i]), tuple(hull[j])))) for i, j in idx.tolist()}
    for a, b in pairs:
        assert tuple(sorted((a, b))) in found


def test_calipers_on_a_large_circle():
    ang = np.linspace(0, 2 * np.pi, 3001)[:-1]
    pts = np.round(np.column_stack([np.cos(ang), np.sin(ang)]) * 1000, 3)
    hull = kernels.hull_of(pts[:, 0], pts[:, 1])
    assert len(hull) > kernels.BRUTE_FORCE_VERTICES
    idx = kernels.farthest_candidates(hull)
    d = hull[idx[:, 0]] - hull[idx[:, 1]]
    diff = hull[:, None, :] - hull[None, :, :]
    assert np.max((d ** 2).sum(1)) == np.max((diff ** 2).sum(-1))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=2, max_size=40, unique=True))
def test_min_squared_distance_kernel(pts):
    arr = np.array(pts, dtype=float)
    best = min((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in itertools.combinations(pts, 2))
    assert kernels.min_squared_distance(arr[:, 0], arr[:, 1]) == best


def _points(spark, pts, parts=3, group=None):
    rows = [(group or "g", float(x), float(y)) for x, y in pts]
    return spark.createDataFrame(rows, "g string, x double, y double").repartition(parts)


def _rects(rnd, n, big=False):
    out = []
    for i in range(n):
        x, y = rnd.randint(-20, 20) / 2, rnd.randint(-20, 20) / 2
        w = rnd.choice([0, 0.5, 1, 2, 3]) if not big or i % 7 else rnd.randint(20, 200)
        h = rnd.choice([0, 0.5, 1, 2, 3]) if not big or i % 5 else rnd.randint(20, 200)
        out.append((i, x, y, x + w, y + h))
    return out


@pytest.mark.parametrize("big", [False, True])
def test_grid_joins_match_brute_force(spark, big):
    rnd = random.Random(11 + big)
    rects = _rects(rnd, 80, big)
    pts = [(j, rnd.randint(-30, 30) / 2, rnd.randint(-30, 30) / 2) for j in range(300)]
    rdf = spark.createDataFrame(rects, "rid long, xmin double, ymin double, xmax double, ymax double")
    pdf = spark.createDataFrame(pts, "pid long, x double, y double").repartition(5)
    got = sorted((r.pid, r.rid) for r in grid.point_rect_pairs(pdf, rdf).collect())
    want = sorted((p[0], r[0]) for p in pts for r in rects
                  if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4])
    assert got == want
    other = rdf.select("rid", *[rdf[c].alias("b" + c) for c in ("xmin", "ymin", "xmax", "ymax")]) \
        .withColumnRenamed("rid", "rid2")
    got2 = sorted((r.rid, r.rid2) for r in grid.rect_rect_pairs(rdf, other).collect())
    want2 = sorted((a[0], b[0]) for a in rects for b in rects
                   if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4])
    assert got2 == want2


def test_pairs_within_a_table_place_rectangles_once(spark):
    rects = [r for big in (False, True) for r in _rects(random.Random(5 + big), 80, big)] + [(7, 1e6, 1e6, 1e6 + 1, 1e6 + 1), (8, -1e9, -1e9, 1e9, 1e9)]
    table = spark.createDataFrame(rects, "rid long, xmin double, ymin double, xmax double, ymax double")
    found = grid.pairs_within(table, "rid")
    got = sorted((r.src, r.dst) for r in found.collect())
    meets = lambda a, b: a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    assert got == sorted((a[0], b[0]) for a in rects for b in rects if a[0] < b[0] and meets(a, b))


def test_long_strips_are_compared_with_what_lies_beside_them(spark):
    rnd = random.Random(3)
    small = [(x, y, x + 2.0, y + 2.0) for x, y in ((rnd.uniform(0, 1000), rnd.uniform(0, 1000)) for _ in range(200))]
    strips = [(0.0, i * 50.0, 1000.0, i * 50.0 + 1) for i in range(20)] + [(i * 50.0, 0.0, i * 50.0 + 1, 1000.0) for i in range(20)]
    rects = spark.createDataFrame([(i, *r) for i, r in enumerate(small + strips)], "id long, xmin double, ymin double, xmax double, ymax double")
    points = spark.createDataFrame([(rnd.randint(0, 1000) * 1.0, rnd.randint(0, 1000) * 1.0) for _ in range(2000)], "x double, y double")
    compared = sum(p.join(r, on).count() for p, r, on in grid._point_joins(points, rects))
    found = grid.point_rect_pairs(points, rects).count()
    assert found == sum(r[0] <= p.x <= r[2] and r[1] <= p.y <= r[3] for p in points.collect() for r in small + strips)
    assert compared < 4 * found
    assert grid.pairs_within(rects, "id").count() == sum(
        a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3] for i, a in enumerate(small + strips) for b in (small + strips)[:i])

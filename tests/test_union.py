"""Union outline, area, perimeter and components against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridplane.operators import union as U

SCHEMA = "rect_id long, xmin double, ymin double, xmax double, ymax double"


def _df(spark, rects, parts=3):
    rows = [(i, float(min(a, c)), float(min(b, d)), float(max(a, c)), float(max(b, d)))
            for i, (a, b, c, d) in enumerate(rects, start=1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


CASES = [
    ([(0, 0, 2, 2), (1, 1, 3, 3)], 8, 8, 1),
    ([(0, 0, 2, 1), (1, 0, 3, 1)], 8, 4, 1),
    ([(0, 0, 1, 1), (1, 1, 2, 2)], 7, 7, 2),
    ([(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3)], 16, 8, 1),
    ([(0, 0, 4, 4), (1, 1, 2, 2), (9, 9, 9, 12)], 4, 4, 1),
]


@pytest.mark.parametrize("rects,n_vertices,n_corners,n_polygons", CASES)
def test_outline_cases(spark, rects, n_vertices, n_corners, n_polygons):
    df = _df(spark, rects)
    v = U.union_vertices(df).collect()
    assert len(v) == n_vertices
    assert sum(r.is_corner for r in v) == n_corners
    comps = U.union_components(df).collect()
    assert len({r.polygon_id for r in comps}) == n_polygons


def brute_measures(rects):
    """Area and perimeter on the grid of all rectangle edges."""
    rects = [r for r in rects if r[0] < r[2] and r[1] < r[3]]
    xs = sorted({v for r in rects for v in (r[0], r[2])})
    ys = sorted({v for r in rects for v in (r[1], r[3])})

    def covered(i, j):
        if i < 0 or j < 0 or i >= len(xs) - 1 or j >= len(ys) - 1:
            return False
        cx, cy = (xs[i] + xs[i + 1]) / 2, (ys[j] + ys[j + 1]) / 2
        return any(r[0] < cx < r[2] and r[1] < cy < r[3] for r in rects)

    area = perim = 0.0
    for i in range(len(xs) - 1):
        for j in range(len(ys) - 1):
            if covered(i, j):
                w, h = xs[i + 1] - xs[i], ys[j + 1] - ys[j]
                area += w * h
                perim += h * (not covered(i - 1, j)) + h * (not covered(i + 1, j))
                perim += w * (not covered(i, j - 1)) + w * (not covered(i, j + 1))
    return area, perim


def test_area_and_perimeter_match_brute_force(spark):
    rnd = random.Random(3)
    rects = []
    for _ in range(60):
        x, y = rnd.randint(0, 30), rnd.randint(0, 30)
        rects.append((x, y, x + rnd.randint(0, 8), y + rnd.randint(0, 8)))
    rects += [(2, 2, 40, 3), (5, 5, 5, 9)]
    got = U.union_measures(_df(spark, rects, 4)).collect()[0]
    area, perim = brute_measures(rects)
    assert got.area == pytest.approx(area)
    assert got.perimeter == pytest.approx(perim)


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    rects = []
    for _ in range(120):
        x, y = rnd.randint(0, 60), rnd.randint(0, 60)
        rects.append((x, y, x + rnd.randint(0, 5), y + rnd.randint(0, 5)))
    # A long chain of overlapping squares: one component of large diameter.
    rects += [(100 + i, 0, 102 + i, 2) for i in range(40)]
    parent = list(range(len(rects) + 1))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    pos = [(i, r) for i, r in enumerate(rects, start=1) if r[0] < r[2] and r[1] < r[3]]
    for i, a in pos:
        for j, b in pos:
            if i < j and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]:
                if (a[0] < b[2] and b[0] < a[2]) or (a[1] < b[3] and b[1] < a[3]):
                    parent[find(i)] = find(j)
    groups = {}
    for i, _ in pos:
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    got = {r.rect_id: r.polygon_id for r in U.union_components(_df(spark, rects, 4)).collect()}
    assert got == want


def _ring_area(ring):
    return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:])) / 2


def test_area_far_from_the_origin(spark):
    x = 100_000_000.1
    df = spark.createDataFrame([(1, x, x, x + 1, x + 1)], SCHEMA)
    assert U.union_measures(df).first().area == pytest.approx(1, abs=1e-6)
    assert U.union_measures(df, ("rect_id",)).first().area == pytest.approx(1, abs=1e-6)


def test_join_with_a_rectangle_as_wide_as_numbers_go(spark):
    from gridplane.operators.join import rectangle_join

    near = [(1, 0.0, 0.0, 2.0, 2.0), (2, -1e308, -1e308, 1e308, 1e308), (3, 50.0, 50.0, 51.0, 51.0)]
    a = spark.createDataFrame(near, SCHEMA)
    pairs = rectangle_join(a, a.withColumnRenamed("rect_id", "other")).select("rect_id", "other").collect()
    assert sorted(map(tuple, pairs)) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3)]


def test_covered_area_of_boxes_matches_brute_force(spark):
    from gridplane.plans.queries import covered_areas

    rnd = random.Random(4)
    some = lambda n, side: [(x := rnd.randint(0, 20), y := rnd.randint(0, 20), x + rnd.randint(0, side), y + rnd.randint(0, side)) for _ in range(n)]
    rects, boxes = some(40, 5), [*some(12, 9), (0, 0, 30, 30), (90, 90, 99, 99), (3, 3, 3, 8)]
    named = spark.createDataFrame([(str(i), *map(float, b)) for i, b in enumerate(boxes)], SCHEMA.replace("rect_id long", "window_id string"))
    got = {int(r.window_id): r for r in covered_areas(named, _df(spark, rects).drop("rect_id")).collect()}
    for i, (a, b, c, d) in enumerate(boxes):
        cells = {(x, y) for x0, y0, x1, y1 in rects for x in range(max(a, x0), min(c, x1)) for y in range(max(b, y0), min(d, y1))}
        assert got[i].covered_area == pytest.approx(len(cells))
        size = (c - a) * (d - b)
        assert got[i].covered_share == (pytest.approx(len(cells) / size) if size else None)


def _frames(rnd, n):
    """Random overlapping rectangles, with gaps that become holes and corners that touch."""
    return [(x := rnd.randint(0, 40), y := rnd.randint(0, 40), x + rnd.randint(1, 9), y + rnd.randint(1, 9)) for _ in range(n)]


def brute_outline(rects):
    """Crossings of vertical and horizontal edges that have an uncovered quadrant."""
    out = set()
    for a in rects:
        for b in rects:
            for x in (a[0], a[2]):
                for y in (b[1], b[3]):
                    if a[1] <= y <= a[3] and b[0] <= x <= b[2]:
                        near = [r for r in rects if r[0] <= x <= r[2] and r[1] <= y <= r[3]]
                        sides = [any((r[2] > x if e else r[0] < x) and (r[3] > y if n else r[1] < y) for r in near) for e, n in ((1, 1), (0, 1), (1, 0), (0, 0))]
                        if not all(sides):
                            out.add((x, y, *sides))
    return out


def test_outline_of_rectangles_as_wide_as_numbers_go(spark):
    rects = [(-1e308, -1e308, 1e308, 0.0), (0.0, -5.0, 2.0, 3.0)]
    assert {tuple(r) for r in U.quadrant_flags(_df(spark, rects)).collect()} == brute_outline(rects)


def test_components_of_wide_ids_are_found_by_number(spark, monkeypatch):
    kinds, found = [], U.connected_components
    monkeypatch.setattr(U, "connected_components", lambda nodes, edges: kinds.append(nodes.schema["id"].dataType.typeName()) or found(nodes, edges))
    rects = spark.createDataFrame(
        [("a", 5, 0.0, 2.0), ("a", 3, 1.0, 4.0), ("a", 9, 8.0, 9.0), ("b", 5, 0.0, 2.0), (None, 4, 0.0, 2.0)],
        "layer string, rect_id long, xmin double, xmax double").selectExpr("*", "0D AS ymin", "1D AS ymax")
    labels = U.union_components(rects, "rect_id", ("layer",)).collect()
    assert {tuple(r) for r in labels} == {("a", 5, 3), ("a", 3, 3), ("a", 9, 9), ("b", 5, 5), (None, 4, 4)}
    pieces = U.polygon_members(rects.filter("layer = 'a'")).groupBy("polygon_id", "piece").count().collect()
    assert {(r.polygon_id, r["count"]) for r in pieces} == {(3, 2), (9, 1)}
    assert kinds == ["long", "long"]

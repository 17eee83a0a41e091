"""Survey reports on rows that are hard to place: piles, repeats, borders and far-out coordinates."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from gridplane.operators import density, overlay
from gridplane.operators import join as J
from gridplane.plans import surveys as V

BOUNDS = "xmin double, ymin double, xmax double, ymax double"


def _random_rects(seed, n, reach, label):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x, y = rng.randrange(reach), rng.randrange(reach)
        rows.append((label(rng), float(x), float(y), float(x + rng.randrange(reach)), float(y + rng.randrange(reach))))
    return rows


def _cells(rects):
    """Labels over every unit square, square by square."""
    found = {}
    for label, x0, y0, x1, y1 in rects:
        for x in range(int(x0), int(x1)):
            for y in range(int(y0), int(y1)):
                found.setdefault((x, y), set()).add(label)
    return Counter(tuple(sorted(s)) for s in found.values())


@pytest.mark.parametrize("crowd", [overlay.CROWD, 12])
def test_ground_by_labels_equals_counted_squares(spark, monkeypatch, crowd):
    monkeypatch.setattr(overlay, "CROWD", crowd)
    rects = _random_rects(crowd, 60, 12, lambda rng: rng.choice(["", "a", "b", "c d"]))
    found = overlay.ground_by_labels(spark.createDataFrame(rects, f"label string, {BOUNDS}"), "label").collect()
    assert {tuple(r.labels): r.area for r in found} == _cells(rects)


def test_tiles_count_their_edges_in_small_sketches(spark, monkeypatch):
    errors, count = [], overlay.F.approx_count_distinct
    monkeypatch.setattr(overlay.F, "approx_count_distinct", lambda c, rsd=0.05: errors.append(rsd) or count(c, rsd))
    rects = _random_rects(3, 150, 30, lambda rng: rng.choice("ab"))
    found = overlay.ground_by_labels(spark.createDataFrame(rects, f"label string, {BOUNDS}"), "label").collect()
    assert {tuple(r.labels): r.area for r in found} == _cells(rects)
    assert min(errors) >= 0.2


def test_ground_without_area(spark):
    lines = spark.createDataFrame([("a", 0.0, 0.0, 5.0, 0.0), ("b", 0.0, 0.0, 0.0, 0.0)], f"layer string, {BOUNDS}")
    assert V.shared_ground(lines).collect() == []
    touching = spark.createDataFrame([("a", 0.0, 0.0, 0.1, 1.0), ("b", 0.1, 0.0, 0.3, 1.0)], f"layer string, {BOUNDS}")
    assert V.shared_ground(touching).collect() == []


def test_new_ground_counts_once_and_keeps_empty_months(spark):
    jan, feb, mar = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3))
    rects = spark.createDataFrame(
        [(jan, 0.0, 0.0, 2.0, 2.0), (jan, 0.0, 0.0, 2.0, 2.0), (feb, 1.0, 1.0, 2.0, 2.0), (mar, 1.0, 0.0, 3.0, 2.0), (mar, 5.0, 5.0, 5.0, 9.0)],
        f"recorded_at timestamp, {BOUNDS}")
    rows = [tuple(r) for r in V.new_ground(rects).orderBy("month").collect()]
    assert rows == [(jan.date(), 4.0, 4.0), (feb.date(), 0.0, 4.0), (mar.date(), 2.0, 6.0)]


def test_strays_by_comparison_of_all(spark):
    rects = [r[1:] for r in _random_rects(5, 40, 12, lambda rng: "")] + [(50.0, 50.0, 50.0, 50.0), (60.0, 0.0, 70.0, 0.0)]
    rng = random.Random(6)
    points = [(rng.randrange(60) / 2, rng.randrange(60) / 2) for _ in range(60)] + [(50.0, 50.0), (50.0, 50.0), (1e300, -1e300)]
    holds = lambda r, p: r[0] <= p[0] <= r[2] and r[1] <= p[1] <= r[3]
    r, p = spark.createDataFrame(rects, BOUNDS), spark.createDataFrame(points, "x double, y double")
    assert Counter(map(tuple, J.points_outside(p, r).collect())) == Counter(q for q in points if not any(holds(s, q) for s in rects))
    assert Counter(map(tuple, J.rectangles_without_points(r, p).collect())) == Counter(s for s in rects if not any(holds(s, q) for q in points))


def test_cross_check_of_empty_tables(spark):
    points = spark.createDataFrame([("a", 1.0, 1.0)], "layer string, x double, y double")
    none = spark.createDataFrame([], f"layer string, {BOUNDS}")
    assert J.points_outside(points, none).count() == 1
    assert J.rectangles_without_points(none, points).count() == 0


def test_tiles_part_the_plane(spark, tmp_path):
    rng = random.Random(7)
    points = [(i, rng.gauss(0, 30), rng.gauss(-5, 30), "t") for i in range(400)]
    points += [(i, 7.5, 7.5, "t") for i in range(30)] + [(0, 1e300, -0.0, None), (0, 3e6, 3e6, "t")]
    df = spark.createDataFrame(points, "id long, x double, y double, place string")
    path = str(tmp_path / "tiled")
    found = V.store_by_tile(df, path, most=10)
    tiles = {(r.side, r.xmin, r.ymin): r.n_rows for r in found.collect()}
    stored = spark.read.parquet(path).collect()
    assert Counter(tuple(r)[:4] for r in stored) == Counter(points)
    assert Counter(tuple(r.tile) for r in stored) == tiles
    assert all(n <= 10 for (side, _, _), n in tiles.items() if side > 1) and tiles[(1, 7.0, 7.0)] >= 30
    for r in stored:
        assert r.x >= 1e300 or r.tile.xmin <= r.x < r.tile.xmin + r.tile.side and r.tile.ymin <= r.y < r.tile.ymin + r.tile.side
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        V.store_by_tile(df, path, most=10)
    assert V.store_by_tile(df.limit(1), path, most=10, mode="overwrite").count() == spark.read.parquet(path).count() == 1


def test_hot_spots_without_contrast(spark):
    even = spark.createDataFrame([(float(x), -0.0) for x in (0, 100, 1000)], "x double, y double")
    assert {(r.xmin, r.n_rows, r.n_near, r.score) for r in density.hot_spots(even, 64.0).collect()} == {
        (0.0, 1, 2, None), (64.0, 1, 2, None), (960.0, 1, 1, None)}
    far = spark.createDataFrame([(1e300, 1e300), (0.0, 0.0), (0.0, 0.0)], "x double, y double")
    assert {(r.n_rows, r.n_near) for r in density.hot_spots(far, 64.0).collect()} == {(1, 1), (2, 2)}
    assert density.hot_spots(even.limit(0), 64.0).count() == 0

"""Plans that leave out work early give the same results as brute force."""

from __future__ import annotations

import random

import pytest

from gridplane.operators import join

BOX = "xmin double, ymin double, xmax double, ymax double"


def _points(rnd, n):
    return [(rnd.choice("ab"), rnd.gauss(0, 20), rnd.gauss(0, 5)) for _ in range(n)] + [(None, 1.0, float(i)) for i in range(5)] + [("c", 7.0, 7.0)] * 3


@pytest.mark.parametrize("mode", ["point", "rectangle"])
def test_unmatched_windows(spark, mode):
    rnd = random.Random(4)
    boxes = [(i, x := rnd.uniform(-50, 50), y := rnd.uniform(-50, 50), x + rnd.choice([0, 0.5, 3, 30]), y + rnd.choice([0, 0.5, 3, 30])) for i in range(300)]
    size = 0 if mode == "point" else 2
    objects = [(x := rnd.uniform(-40, 10), y := rnd.uniform(-40, 10), x + size, y + size) for _ in range(400)] + [(20.0, 20.0, 20.0, 20.0)]
    boxes += [(300, 20.0, 20.0, 25.0, 25.0), (301, -1e9, -1e9, 1e9, 1e9)]
    free = {i for i, x0, y0, x1, y1 in boxes if not any(a <= x1 and c >= x0 and b <= y1 and d >= y0 for a, b, c, d in objects)}
    table = spark.createDataFrame(objects, BOX)
    table = table.selectExpr("xmin as x", "ymin as y") if mode == "point" else table
    found = join.unmatched_windows(spark.createDataFrame(boxes, f"window_id long, {BOX}"), table, ["window_id"], mode)
    assert {r.window_id for r in found.collect()} == free and 20 < len(free) < 280


def _scanned(plan) -> int:
    """Rows that the Parquet scans of an executed plan gave."""
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().get("numOutputRows").get().value()
    return sum(_scanned(plan.children().apply(i)) for i in range(plan.children().size()))


def test_match_lists_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(join, "TASK_IDS", 50)
    windows = spark.createDataFrame([(i, f"w{i % 7}") for i in range(40)], "no long, name string")
    pairs = spark.range(1000).selectExpr("id % 39 AS no", "999 - id DIV 2 AS id")
    lists = join.match_lists(windows, pairs, ["no"], "id")
    assert lists.rdd.getNumPartitions() > 20
    assert {(r.no, r.name): r.object_ids for r in lists.collect()} == {
        (i, f"w{i % 7}"): sorted(999 - n // 2 for n in range(1000) if n % 39 == i and i < 39) for i in range(40)}


def test_point_counts_tell_moved_ids_apart(spark):
    rnd = random.Random(3)
    points = [(rnd.randint(0, 150), float(rnd.randint(0, 9)), float(rnd.randint(0, 9))) for _ in range(250)] + [(1000 + i, i / 10, 5.0) for i in range(100)]
    points += points[200:300]
    windows = [(i, x := float(rnd.randint(0, 9)), y := float(rnd.randint(0, 9)), x + rnd.choice([0, 1, 8]), y + rnd.choice([0, 2, 8])) for i in range(50)] + [(99, 50.0, 50.0, 51.0, 51.0)]
    got = join.point_counts(
        spark.createDataFrame(windows, "w long, xmin double, ymin double, xmax double, ymax double"),
        spark.createDataFrame(points, "id long, x double, y double"), ["w"], "id")
    inside = lambda w: [p[0] for p in points if w[1] <= p[1] <= w[3] and w[2] <= p[2] <= w[4]]
    assert {r.w: (r.n_rows, r.n_ids) for r in got.collect()} == {w[0]: (len(inside(w)), len(set(inside(w)))) for w in windows}

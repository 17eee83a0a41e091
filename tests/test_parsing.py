"""Raw line parsing: every accepted and rejected form, on lines built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridplane.sources import lines as L


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f.csv", i + 1, r) for i, r in enumerate(rows)], L.LINES_SCHEMA
    )


def test_xy_accepts_number_forms_and_rejects_junk(spark):
    rows = [
        "x,y", "1,2", " 3.5 , -4 ", "+12.5,1e3\r", "-0.0,0", "1.25E+03,.5", "5.,7,extra,fields",
        "", "7", "NaN,1", "1,Infinity", "n/a,2", ",", "1,,", "# a comment, 1, 2", "1e999,2",
    ]
    good, bad = L.parse_lines(_lines(spark, rows), "xy")
    got = sorted((r.line_no, r.x, r.y) for r in good.collect())
    assert got == [(2, 1.0, 2.0), (3, 3.5, -4.0), (4, 12.5, 1000.0), (5, 0.0, 0.0),
                   (6, 1250.0, 0.5), (7, 5.0, 7.0)]
    assert all(math.copysign(1.0, r.x) > 0 for r in good.filter(F.col("line_no") == 5).collect())
    assert bad.count() == len(rows) - 6
    assert set(bad.columns) == {"file_name", "line_no", "line", "reason"}


def test_keyed_points_need_integral_ids(spark):
    rows = ["id,x,y", "12,1,2", "12.0,1,2", "-1,3,4", "12.5,1,2", "1e40,1,2", "1E3,5,6",
            "9223372036854775807,0,0", "9223372036854775808,0,0", "7,1"]
    good = L.accepted(_lines(spark, rows), "ixy")
    got = sorted((r.line_no, r.id) for r in good.collect())
    assert got == [(2, 12), (3, 12), (4, -1), (7, 1000), (8, 9223372036854775807)]


def test_rectangles_are_normalized(spark):
    rows = ["x1,y1,x2,y2", "4,4,0,0", "0,5,3,1,junk", "1,1,1,9", "1,2,3"]
    good = L.accepted(_lines(spark, rows), "rect")
    got = sorted((r.line_no, r.xmin, r.ymin, r.xmax, r.ymax) for r in good.collect())
    assert got == [(2, 0.0, 0.0, 4.0, 4.0), (3, 0.0, 1.0, 3.0, 5.0), (4, 1.0, 1.0, 1.0, 9.0)]


def test_window_ids_stay_text(spark):
    rows = ["id,x1,y1,x2,y2", "007,0,0,1,1", "7,0,0,1,1", " Q12-b ,2,2,0,0", ",0,0,1,1"]
    good = L.accepted(_lines(spark, rows), "window")
    assert sorted(r.window_id for r in good.collect()) == ["007", "7", "Q12-b"]


def test_first_valid_window_per_file(spark):
    rows = [("a.csv", 1, "x1,y1,x2,y2"), ("a.csv", 2, "4,4,0,0"), ("a.csv", 3, "9,9,8,8"),
            ("b.csv", 1, "junk"), ("c.csv", 5, "1,1,1,3")]
    df = spark.createDataFrame(rows, L.LINES_SCHEMA)
    got = sorted(tuple(r) for r in L.first_valid_window(df).collect())
    assert got == [("a.csv", 2, 0.0, 0.0, 4.0, 4.0), ("c.csv", 5, 1.0, 1.0, 1.0, 3.0)]


def test_line_counts(spark):
    rows = ["x,y", "1,2", "bad", "3,4"]
    counts = L.line_counts(_lines(spark, rows), "xy", "xy_lines").collect()
    assert [(r.source, r.lines, r.accepted, r.rejected) for r in counts] == [("xy_lines", 4, 2, 2)]


def test_text_files_round_trip(spark, tmp_path):
    path = tmp_path / "pts.csv"
    path.write_text("x,y\r\n1,2\r\n\r\n3,4\n")
    df = L.read_text_lines(spark, str(tmp_path))
    good = L.accepted(df, "xy")
    assert sorted((r.line_no, r.x, r.y) for r in good.collect()) == [(2, 1.0, 2.0), (4, 3.0, 4.0)]


def test_invalid_lines_are_found_without_parsing_twice(spark):
    lines = spark.createDataFrame([("a.csv", 1, "1,2,3"), ("a.csv", 2, "x,2,3")], L.LINES_SCHEMA).repartition(2)
    for rows, line_no in zip(L.parse_lines(lines, "ixy"), (1, 2)):
        assert [r.line_no for r in rows.collect()] == [line_no]
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("RLIKE" in line for line in filters)

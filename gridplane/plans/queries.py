"""Named analyses over a data folder of survey tables.

Each function takes ``(spark, base)`` where ``base`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Parameters that a
function needs beyond the data (a query window, a time interval) are keyword
arguments; when left out, the window comes from the data itself (the first
range window file).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.operators import join as J
from gridplane.operators import union as U
from gridplane.operators.grid import pairs_within
from gridplane.operators.nearest import nearest_rectangle
from gridplane.functions.shapes import rectangle_ring, rings_wkt
from gridplane.plans import inputs as I
from gridplane.sources import lines as L
from gridplane.sources import tables as TB
from gridplane.session import cut_lineage, stored, work_dir
from gridplane.sources.sinks import write_table

BOX = ["window_id", "xmin", "ymin", "xmax", "ymax"]
FOOTPRINT = ["rect_id", "xmin", "ymin", "xmax", "ymax"]


# ---------------------------------------------------------------- raw files


def _parse(spark, base, name, cols):
    """Accepted rows of a raw table; its other lines go to a quarantine table."""
    good, bad = L.parse_lines(I.raw_lines(spark, base, name), I.RAW_KIND[name])
    write_table(bad, os.path.join(work_dir(spark, name), "rejected"))
    return good.select(*cols)


def _ingest(spark, base, name, clean):
    """Write the cleaned table and the left-out rows with their reason; return the first."""
    good, bad = clean(TB.read_table(spark, base, name))
    out = work_dir(spark, name)
    write_table(bad, os.path.join(out, "rejected"))
    write_table(good, os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "clean"))


def parse_xy_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed points from raw ``x,y`` files; invalid lines are left out."""
    return _parse(spark, base, "xy_lines", ["file_name", "line_no", "x", "y"])


def parse_keyed_points(spark: SparkSession, base: str) -> DataFrame:
    """Keyed points from raw ``id,x,y`` files."""
    return _parse(spark, base, "ixy_lines", ["file_name", "line_no", "id", "x", "y"])


def parse_rect_lines(spark: SparkSession, base: str) -> DataFrame:
    """Normalized rectangles from raw ``x1,y1,x2,y2`` files."""
    return _parse(spark, base, "rect_lines", ["file_name", "line_no", "xmin", "ymin", "xmax", "ymax"])


def parse_keyed_rects(spark: SparkSession, base: str) -> DataFrame:
    """Keyed normalized rectangles from raw ``id,x1,y1,x2,y2`` files."""
    return _parse(
        spark, base, "irect_lines", ["file_name", "line_no", "id", "xmin", "ymin", "xmax", "ymax"]
    )


def parse_window_lines(spark: SparkSession, base: str) -> DataFrame:
    """Query windows with text ids from raw window files."""
    return _parse(
        spark, base, "window_lines",
        ["file_name", "line_no", "window_id", "xmin", "ymin", "xmax", "ymax"],
    )


def read_range_window(spark: SparkSession, base: str) -> DataFrame:
    """Each range file's first valid line as its query rectangle."""
    return L.first_valid_window(I.raw_lines(spark, base, "range_lines"))


def rejected_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines, accepted lines and rejected lines per (raw table, file).

    The rejected lines themselves go to a quarantine table, one folder per raw table.
    """
    out = work_dir(spark, "rejected_lines")
    for name in I.RAW_TABLES:
        write_table(L.parse_lines(I.raw_lines(spark, base, name), I.RAW_KIND[name])[1], os.path.join(out, name))
    parts = [
        L.line_counts(I.raw_lines(spark, base, name), I.RAW_KIND[name], name)
        for name in I.RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cleaning


def ingest_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sightings rows with finite coordinates (-0.0 cleared)."""
    return _ingest(spark, base, "sightings", TB.clean_sightings)


def ingest_footprints(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalized valid footprints with a ``zero_area`` flag."""
    return _ingest(spark, base, "footprints", TB.clean_footprints)


def ingest_search_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalized valid search boxes."""
    return _ingest(spark, base, "search_boxes", TB.clean_search_boxes)


def footprint_rings(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct footprint as a closed counter-clockwise five-point ring."""
    fp = I.footprints(spark, base).select(*FOOTPRINT).distinct()
    ring = rectangle_ring(*(F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")))
    return fp.select("rect_id", ring.alias("ring"))


def footprint_side_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of footprint widths and heights."""
    fp = I.footprints(spark, base)
    sides = fp.select(
        F.explode(F.array(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))).alias("side")
    )
    probs = [0.5, 0.9, 0.99]
    q = sides.agg(F.percentile_approx("side", probs, 10000).alias("q"))
    return q.filter(F.col("q").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("side"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.side").alias("side"))


# ---------------------------------------------------------------- ranges


def _window(spark, base, window):
    return window if window is not None else I.default_window(spark, base)


def range_query_sightings(spark: SparkSession, base: str, window=None) -> DataFrame:
    """Sightings strictly inside a window (boundary excluded)."""
    return I.sightings_in_window(spark, base, _window(spark, base, window)).select("pt_id", "x", "y")


def range_query_closed(spark: SparkSession, base: str, window=None) -> DataFrame:
    """Sightings inside a window, boundary included."""
    return I.sightings_in_window(spark, base, _window(spark, base, window), closed=True).select("pt_id", "x", "y")


DEFAULT_SLICE = (dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def range_query_time_slice(
    spark: SparkSession, base: str, window=None, t_from=None, t_to=None
) -> DataFrame:
    """Sightings strictly inside a window and observed in [t_from, t_to)."""
    t_from = t_from or DEFAULT_SLICE[0]
    t_to = t_to or DEFAULT_SLICE[1]
    hits = I.sightings_in_window(spark, base, _window(spark, base, window)).select("pt_id", "x", "y", "observed_at")
    return hits.filter((F.col("observed_at") >= F.lit(t_from)) & (F.col("observed_at") < F.lit(t_to)))


def approx_range_count(spark: SparkSession, base: str, window=None) -> DataFrame:
    """Count of sightings strictly inside a window.

    The pushed-down scan with a count is already the fast path, so the
    estimate is the exact count.
    """
    hits = I.sightings_in_window(spark, base, _window(spark, base, window))
    return hits.agg(F.count(F.lit(1)).cast("double").alias("n_est"))


def range_query_all_windows(spark: SparkSession, base: str) -> DataFrame:
    """For every range window file, the keyed points strictly inside its window."""
    windows = read_range_window(spark, base).select("file_name", "xmin", "ymin", "xmax", "ymax")
    pts = I.parsed(spark, base, "ixy_lines").select("id", "x", "y")
    return J.point_join(windows, pts, closed=False).select("file_name", "id")


def distinct_positions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid positions with row and distinct-id counts, by x then y."""
    return (
        I.sightings(spark, base)
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pt_id").alias("n_ids"))
        .orderBy("x", "y")
    )


# ---------------------------------------------------------------- boxes and points


def _box_point_pairs(spark, base, boxes: DataFrame) -> DataFrame:
    pts = I.sightings(spark, base).select("pt_id", "x", "y")
    return J.point_join(boxes, pts)


def sighting_box_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every (box row, sighting row) with the sighting inside the box."""
    boxes = I.boxes(spark, base).select(*BOX)
    return _box_point_pairs(spark, base, boxes).select("window_id", "pt_id")


def box_point_match_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct box, the ascending ids of the sightings inside it."""
    boxes = I.distinct_boxes(spark, base)
    return J.match_lists(boxes, _box_point_pairs(spark, base, boxes), BOX, "pt_id")


def boxes_without_points(spark: SparkSession, base: str) -> DataFrame:
    """Distinct boxes that contain no sighting."""
    boxes = I.distinct_boxes(spark, base)
    return J.unmatched_windows(boxes, I.sightings(spark, base).select("pt_id", "x", "y"), BOX, "point")


def points_per_box_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct box, sightings inside it and their distinct ids."""
    return J.point_counts(I.distinct_boxes(spark, base), I.sightings(spark, base), BOX, "pt_id")


def approx_distinct_sightings_per_box(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct box, an estimate of the distinct ids inside it.

    A HyperLogLog sketch can be one off for a handful of ids, which is more
    than a few percent, so the distinct count is computed exactly.
    """
    counts = points_per_box_counts(spark, base)
    return counts.select(*BOX, F.col("n_ids").cast("double").alias("n_ids_est"))


def sightings_per_footprint(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct footprint, sightings inside it and their distinct ids."""
    fps = I.footprints(spark, base).select(*FOOTPRINT).distinct()
    pts = I.sightings(spark, base).select("pt_id", "x", "y")
    return J.match_counts(fps, J.point_join(fps, pts), FOOTPRINT, "pt_id")


# ---------------------------------------------------------------- boxes and footprints


def _box_footprint_pairs(spark, base, boxes: DataFrame) -> DataFrame:
    fps = I.footprints(spark, base).select(*FOOTPRINT)
    return J.rectangle_join(boxes, fps)


def footprint_box_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every (box row, footprint row) whose closed rectangles intersect."""
    boxes = I.boxes(spark, base).select(*BOX)
    return _box_footprint_pairs(spark, base, boxes).select("window_id", "rect_id")


def box_footprint_match_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct box, the ascending ids of the footprints intersecting it."""
    boxes = I.distinct_boxes(spark, base)
    return J.match_lists(boxes, _box_footprint_pairs(spark, base, boxes), BOX, "rect_id")


def boxes_without_footprints(spark: SparkSession, base: str) -> DataFrame:
    """Distinct boxes that no footprint intersects or touches."""
    boxes = I.distinct_boxes(spark, base)
    return J.unmatched_windows(boxes, I.footprints(spark, base).select(*FOOTPRINT), BOX, "rectangle")


def footprints_per_box_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct box, intersecting footprint rows and distinct ids."""
    boxes = I.distinct_boxes(spark, base)
    return J.match_counts(boxes, _box_footprint_pairs(spark, base, boxes), BOX, "rect_id")


def footprint_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct footprint ids whose rectangles meet, and whether they
    share area (positive overlap on both axes)."""
    fps = stored(I.footprints(spark, base).select(*FOOTPRINT).distinct(), "footprints")
    pairs = pairs_within(fps, "rect_id").withColumnsRenamed({"src": "rect_id_a", "dst": "rect_id_b"})
    strict = (
        (F.col("xmin") < F.col("bxmax")) & (F.col("bxmin") < F.col("xmax"))
        & (F.col("ymin") < F.col("bymax")) & (F.col("bymin") < F.col("ymax"))
    )
    return pairs.groupBy("rect_id_a", "rect_id_b").agg(F.bool_or(strict).alias("shares_area"))


# ---------------------------------------------------------------- raw-file joins


def _file_windows(spark, base):
    return I.parsed(spark, base, "window_lines")


def _file_objects(spark, base, mode):
    if J.check_mode(mode) == "point":
        return I.parsed(spark, base, "ixy_lines").select(F.col("id").alias("object_id"), "x", "y")
    return I.parsed(spark, base, "irect_lines").select(
        F.col("id").alias("object_id"), "xmin", "ymin", "xmax", "ymax"
    )


def join_pairs_from_files(spark: SparkSession, base: str, mode: str) -> DataFrame:
    windows = _file_windows(spark, base)
    return J.join_pairs(windows, _file_objects(spark, base, mode), mode)


def point_join_pairs_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Flat (window id, point id) pairs, boundary included."""
    return join_pairs_from_files(spark, base, "point").select("window_id", "object_id")


def rectangle_join_pairs_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Flat (window id, rectangle id) pairs, touching included."""
    return join_pairs_from_files(spark, base, "rectangle").select("window_id", "object_id")


def match_lines_from_files(spark: SparkSession, base: str, mode: str) -> DataFrame:
    """One row per valid window line: its id, matching object ids and the text line."""
    mode = J.check_mode(mode)
    windows = _file_windows(spark, base)
    pairs = J.join_pairs(windows, _file_objects(spark, base, mode), mode)
    key = ["file_name", "line_no"]
    lists = J.match_lists(windows.select(*key, "window_id"), pairs, key, "object_id")
    return lists.select("window_id", "object_ids", J.match_line().alias("line"))


def point_join_lines(spark: SparkSession, base: str) -> DataFrame:
    return match_lines_from_files(spark, base, "point")


def rectangle_join_lines(spark: SparkSession, base: str) -> DataFrame:
    return match_lines_from_files(spark, base, "rectangle")


def unmatched_window_lines(spark: SparkSession, base: str, mode: str = "point") -> DataFrame:
    """Valid window lines that match no object in the given mode."""
    mode = J.check_mode(mode)
    windows = _file_windows(spark, base)
    out = J.unmatched_windows(windows, _file_objects(spark, base, mode), ["file_name", "line_no"], mode)
    return out.select("file_name", "line_no", "window_id", "xmin", "ymin", "xmax", "ymax")


# ---------------------------------------------------------------- hulls


def _xy_points(spark, base):
    return I.parsed(spark, base, "xy_lines")


def _layered(spark, base):
    return I.sightings(spark, base).filter(F.col("layer").isNotNull())


# ---------------------------------------------------------------- pairs


# ---------------------------------------------------------------- unions


def _positive_footprints(spark, base):
    return U.positive_area(I.footprints(spark, base))


def union_vertices_footprints(spark: SparkSession, base: str) -> DataFrame:
    """Outline vertices of the union of all footprints, holes included."""
    return U.union_vertices(I.footprints(spark, base))


def union_vertices_per_layer(spark: SparkSession, base: str) -> DataFrame:
    """Outline vertices of each layer's footprint union."""
    fps = I.footprints(spark, base).filter(F.col("layer").isNotNull())
    return U.union_vertices(fps, ("layer",)).select("layer", "x", "y", "is_corner")


def union_components_footprints(spark: SparkSession, base: str) -> DataFrame:
    """Each footprint id with the polygon (least member id) it belongs to."""
    return U.union_components(I.footprints(spark, base), "rect_id")


def union_components_per_layer(spark: SparkSession, base: str) -> DataFrame:
    """Polygon labels computed separately within each layer."""
    fps = I.footprints(spark, base).filter(F.col("layer").isNotNull())
    return U.union_components(fps, "rect_id", ("layer",)).select("layer", "rect_id", "polygon_id")


def _members(spark, base):
    """Positive-area footprint geometries with their polygon id."""
    fps = _positive_footprints(spark, base).select(*FOOTPRINT)
    labels = U.union_components(fps, "rect_id")
    return fps.join(labels, on="rect_id")


def union_component_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per polygon: member count and bounding box."""
    return _members(spark, base).groupBy("polygon_id").agg(
        F.count_distinct("rect_id").alias("n_rects"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def union_polygon_areas(spark: SparkSession, base: str) -> DataFrame:
    """Per polygon: covered area and boundary length (holes included)."""
    members = cut_lineage(_members(spark, base))
    return U.union_measures(members, ("polygon_id",)).select("polygon_id", "area", "perimeter")


def union_area_per_layer(spark: SparkSession, base: str) -> DataFrame:
    """Per layer: valid footprint rows and the area their union covers."""
    fps = I.footprints(spark, base).filter(F.col("layer").isNotNull())
    counts = fps.groupBy("layer").agg(F.count(F.lit(1)).alias("n_rects"))
    areas = U.union_measures(fps, ("layer",))
    return counts.join(areas, on="layer", how="left").select(
        "layer", "n_rects", F.coalesce(F.col("area"), F.lit(0.0)).alias("area")
    )


def box_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct search box: the area that footprints cover, overlaps counted once,
    and its share of the box (null for a box without area)."""
    boxes = I.distinct_boxes(spark, base)
    return covered_areas(boxes, I.footprints(spark, base).select("xmin", "ymin", "xmax", "ymax").distinct())


def covered_areas(boxes: DataFrame, rects: DataFrame) -> DataFrame:
    """Distinct ``boxes`` with ``covered_area`` and ``covered_share`` of the union of ``rects``."""
    parts = J.rectangle_join(boxes, rects).select(
        F.struct(*BOX).alias("box"),
        F.greatest("xmin", "bxmin").alias("xmin"), F.greatest("ymin", "bymin").alias("ymin"),
        F.least("xmax", "bxmax").alias("xmax"), F.least("ymax", "bymax").alias("ymax"),
    )
    covered = U.union_measures(cut_lineage(U.positive_area(parts).distinct()), ("box",)).select("box", "area")
    size = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    area = F.coalesce("area", F.lit(0.0))
    return boxes.withColumn("box", F.struct(*BOX)).join(covered, on="box", how="left").select(
        *BOX, area.alias("covered_area"), F.when(size > 0, area / size).alias("covered_share")
    )


def approx_union_area_per_layer(spark: SparkSession, base: str) -> DataFrame:
    """Per layer covered area, from outline vertices alone.

    Summing vertex terms avoids building any polygon, which is what makes a
    dissolve slow, so the exact value is also the quick estimate.
    """
    return union_area_per_layer(spark, base).select("layer", F.col("area").alias("area_est"))


def union_vertices_rect_lines(spark: SparkSession, base: str) -> DataFrame:
    """Outline vertices of the union of all accepted raw rectangles."""
    return U.union_vertices(I.parsed(spark, base, "rect_lines")).select("x", "y", "is_corner")


# ---------------------------------------------------------------- proximity

SITE_DISTANCE = 5.0


def nearest_footprint_per_sighting(spark: SparkSession, base: str) -> DataFrame:
    """Every different sighting with its nearest footprint and the distance to it."""
    seen = stored(I.sightings(spark, base).select("pt_id", "x", "y").distinct(), "sightings")
    return seen.join(nearest_rectangle(seen, I.footprints(spark, base)), ["x", "y"], "left").select("pt_id", "x", "y", "rect_id", "distance")

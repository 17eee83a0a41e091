"""Reports on the survey as a whole: its progress, its gaps and where sightings crowd.

As in ``queries``, each function takes a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridplane.operators import density
from gridplane.operators import join as J
from gridplane.operators.overlay import ground_by_labels
from gridplane.plans import inputs as I
from gridplane.session import stored, work_dir
from gridplane.sources.sinks import write_table

REQUEST = ["window_id", "xmin", "ymin", "xmax", "ymax", "requested_at"]
HOT_SPOT_SIDE = 64.0
TILE_ROWS = 1000


# ---------------------------------------------------------------- ground


def layer_shared_ground(spark: SparkSession, base: str) -> DataFrame:
    """Area that the footprints of two layers both cover, for every two layers that share some."""
    return shared_ground(I.footprints(spark, base).filter("layer IS NOT NULL"))


def shared_ground(rects: DataFrame) -> DataFrame:
    """``layer_a, layer_b, shared_area`` of rectangles with a ``layer``."""
    found = ground_by_labels(rects, "layer")
    pairs = found.select("labels", "area", F.explode("labels").alias("layer_a")).select("area", "layer_a", F.explode("labels").alias("layer_b"))
    return pairs.filter("layer_a < layer_b").groupBy("layer_a", "layer_b").agg(F.sum("area").alias("shared_area"))


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def new_ground_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Per month: the area covered for the first time, and all that was covered by then."""
    return new_ground(I.footprints(spark, base))


def new_ground(rects: DataFrame) -> DataFrame:
    """``month, new_area, covered_area`` of rectangles by the month of their ``recorded_at``."""
    rects = rects.filter("recorded_at IS NOT NULL").withColumn("month", utc_month(F.col("recorded_at")).cast("string"))
    first = ground_by_labels(rects, "month").select(F.array_min("labels").alias("month"), "area")
    areas = rects.select("month", F.lit(0.0).alias("area")).unionByName(first).groupBy("month").agg(F.sum("area").alias("new_area"))
    # One row per month is left, so a single task can add them up.
    so_far = F.sum("new_area").over(Window.orderBy("month"))
    return areas.select(F.col("month").cast("date").alias("month"), "new_area", so_far.alias("covered_area"))


# ---------------------------------------------------------------- gaps and requests


def survey_cross_check(spark: SparkSession, base: str) -> DataFrame:
    """Per layer: sightings, those outside every footprint, footprints, and those without a sighting.

    Both kinds of stray rows are also written to tables, for someone to look into.
    """
    seen, rects = I.sightings(spark, base), I.footprints(spark, base)
    out = work_dir(spark, "survey_cross_check")
    strays = {"outside": J.points_outside(seen, rects), "empty": J.rectangles_without_points(rects, seen)}
    for name, rows in strays.items():
        write_table(rows, os.path.join(out, name))
        strays[name] = spark.read.schema(rows.schema).parquet(os.path.join(out, name))
    return layer_counts({"n_sightings": seen, "n_outside": strays["outside"], "n_footprints": rects, "n_empty": strays["empty"]})


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per layer of several tables side by side, 0 where a table lacks the layer."""
    rows = None
    for name, table in tables.items():
        own = table.select("layer", F.lit(name).alias("name"))
        rows = own if rows is None else rows.unionByName(own)
    return rows.groupBy("layer").agg(*[F.count_if(F.col("name") == name).alias(name) for name in tables])


def box_request_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every request for a search box, with what it could find when it was made and what came since."""
    return replay(I.boxes(spark, base).select(*REQUEST).distinct(), I.sightings(spark, base))


def replay(requests: DataFrame, points: DataFrame) -> DataFrame:
    """``requests`` with ``n_then``, ``n_since`` and ``newest_then``; box boundaries are excluded."""
    found = J.point_join(requests, points.select("x", "y", "observed_at", "ingested_at"), closed=False)
    then = F.col("ingested_at") <= F.col("requested_at")
    found = found.select(*REQUEST, then.alias("then"), "observed_at")
    # Every request adds a row that counts for nothing, so that those without a find stay.
    rows = found.unionByName(requests.select(*REQUEST), allowMissingColumns=True)
    return rows.groupBy(*REQUEST).agg(
        F.count_if("then").alias("n_then"), F.count_if(~F.col("then")).alias("n_since"),
        F.max(F.when(F.col("then"), F.col("observed_at"))).alias("newest_then"))


# ---------------------------------------------------------------- crowding


def sighting_hot_spots(spark: SparkSession, base: str, side: float = HOT_SPOT_SIDE) -> DataFrame:
    """Squares with sightings, scored by how far they and their neighbors exceed the average."""
    return density.hot_spots(I.sightings(spark, base), side)


def sightings_by_tile(spark: SparkSession, base: str, most: int = TILE_ROWS) -> DataFrame:
    """Store the sightings by location and return the tiles: ``side, xmin, ymin, n_rows``."""
    return store_by_tile(I.sightings(spark, base), os.path.join(work_dir(spark, "sightings_by_tile"), "sightings"), most)


def store_by_tile(points: DataFrame, path: str, most: int = TILE_ROWS, mode: str = "error") -> DataFrame:
    """Write ``points`` with their ``tile``, ordered by it, and return the tiles.

    A table at ``path`` is an error unless ``mode`` is ``overwrite``, which replaces it.
    """
    found = stored(density.tiles(points, most), "tiles")
    write_table(density.in_tiles(points, found), path, mode)
    return found.select(*density.tile_corner(F.col("level")), "n_rows")

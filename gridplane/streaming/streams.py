"""Structured Streaming jobs over arriving sightings, footprints and point files.

Every job reads its source with an explicit schema, keeps progress in a
checkpoint folder (so a restarted job resumes where it stopped) and writes
through an exactly-once path:

* append-only results use the Parquet file sink, whose commit log makes
  each micro-batch's files visible exactly once;
* running counts are stateful aggregations in ``complete`` mode, each batch
  overwriting the output table (replaying a batch rewrites the same table);
* per-layer hulls keep the current hull of each layer as group state
  (``applyInPandasWithState``) and replace only the changed layers' output
  partitions;
* the closest pair keeps a log of positions keyed by batch id (a replayed
  batch overwrites its own slice) and recomputes the answer from the log.

The ``stream_*(spark, base)`` functions run a job over the tables of one data
folder until all available input is processed (``availableNow``) and return
the output table.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from gridplane.functions.shapes import valid_point
from gridplane.operators import grid, kernels
from gridplane.operators import join as J
from gridplane.operators.pairs import closest_pair
from gridplane.operators.range import inside_window, normalize_window
from gridplane.plans import inputs as I
from gridplane.session import ship_package, work_dir
from gridplane.sources import lines as L
from gridplane.sources import tables as TB

BOX = ["window_id", "xmin", "ymin", "xmax", "ymax"]


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # A file stream watches a folder or a pattern; a single file is
        # watched through a pattern that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _valid_points(stream: DataFrame) -> DataFrame:
    return TB.valid_sightings(stream)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


# ---------------------------------------------------------------- append jobs


def start_range_filter(stream: DataFrame, window, out: str, checkpoint: str, available_now=True):
    """Append sightings strictly inside ``window`` to a Parquet table."""
    normalize_window(*window)
    rows = _valid_points(stream).filter(inside_window(window, closed=False))
    rows = rows.select("pt_id", "x", "y", "observed_at", "ingested_at")
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_box_point_pairs(stream: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now=True):
    """Append (window_id, pt_id, observed_at) for arriving sightings inside fixed boxes."""
    pts = _valid_points(stream).select("pt_id", "x", "y", "observed_at")
    pairs = J.point_join(boxes.select(*BOX), pts).select("window_id", "pt_id", "observed_at")
    writer = pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_footprint_box_pairs(stream: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now=True):
    """Append (window_id, rect_id) for arriving footprints meeting fixed boxes."""
    fps = TB.valid_footprints(stream).select("rect_id", "xmin", "ymin", "xmax", "ymax")
    fixed = boxes.select(*BOX)
    spec = grid.plan_grid((fixed, grid.BOUNDS))
    renamed = fps.withColumnsRenamed({"xmin": "bxmin", "ymin": "bymin", "xmax": "bxmax", "ymax": "bymax"})
    pairs = grid.rect_rect_pairs(fixed, renamed, spec=spec, any_b_size=True).select("window_id", "rect_id")
    writer = pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- running counts


def _overwrite(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def start_box_counts(stream: DataFrame, boxes: DataFrame, out: str, checkpoint: str, hourly: bool = False,
                     available_now=True):
    """Running count of contained sightings per distinct box (and observed hour)."""
    pts = _valid_points(stream).select("x", "y", "observed_at")
    if hourly:
        pts = pts.filter(F.col("observed_at").isNotNull())
    pairs = J.point_join(boxes.select(*BOX).distinct(), pts)
    keys = BOX + ([utc_hour(F.col("observed_at")).alias("hour")] if hourly else [])
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- hulls


HULL_STATE = T.StructType([T.StructField("xs", T.ArrayType(T.DoubleType())), T.StructField("ys", T.ArrayType(T.DoubleType()))])
HULL_OUT = T.StructType(
    [T.StructField("layer", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)


def _batch_hulls(batches):
    """Per Arrow batch and layer, only the hull vertices go on to the state step."""
    for pdf in batches:
        frames = []
        for layer, g in pdf.groupby("layer", sort=False):
            h = kernels.hull_of(g["x"].to_numpy(), g["y"].to_numpy())
            frames.append(pd.DataFrame({"layer": layer, "x": h[:, 0], "y": h[:, 1]}))
        if frames:
            yield pd.concat(frames, ignore_index=True)


def _update_hull(key, batches, state):
    xs = [np.asarray(state.get[0], dtype=np.float64)] if state.exists else []
    ys = [np.asarray(state.get[1], dtype=np.float64)] if state.exists else []
    for pdf in batches:
        xs.append(pdf["x"].to_numpy(dtype=np.float64))
        ys.append(pdf["y"].to_numpy(dtype=np.float64))
    hull = kernels.hull_of(np.concatenate(xs), np.concatenate(ys))
    state.update((hull[:, 0].tolist(), hull[:, 1].tolist()))
    yield pd.DataFrame({"layer": key[0], "x": hull[:, 0], "y": hull[:, 1]})


def _replace_layers(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Folder names can't hold every text, such as an empty one, so a hash names them.
        (
            batch.withColumn("layer_hash", F.sha2("layer", 256))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("layer_hash").parquet(out)
        )

    return write


def start_hull_per_layer(stream: DataFrame, out: str, checkpoint: str, available_now=True):
    """Keep each layer's convex hull; a batch replaces the changed layers' rows."""
    ship_package(stream.sparkSession)
    pts = _valid_points(stream).filter(F.col("layer").isNotNull()).select("layer", "x", "y")
    partial = pts.mapInPandas(_batch_hulls, HULL_OUT)
    hulls = partial.groupBy("layer").applyInPandasWithState(
        _update_hull, HULL_OUT, HULL_STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = (
        hulls.writeStream.outputMode("update").foreachBatch(_replace_layers(out))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_layer_hulls(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(HULL_OUT).parquet(out).select("layer", "x", "y")


# ---------------------------------------------------------------- closest pair


def _closest_from_log(log: str, answer: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.select("x", "y").withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(log)
        )
        seen = spark.read.schema("x double, y double").parquet(log)
        closest_pair(seen).write.mode("overwrite").parquet(answer)

    return write


def start_closest_pair(stream: DataFrame, log: str, answer: str, checkpoint: str, available_now=True):
    """Keep the closest pairs of all sightings seen so far in ``answer``."""
    pts = _valid_points(stream).select("x", "y")
    writer = pts.writeStream.foreachBatch(_closest_from_log(log, answer)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- raw point files


def _ingest_xy(out: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = L.parse_lines(batch, "xy")
        tag = F.lit(batch_id).alias("batch_id")
        for df, path in ((good, out), (bad, quarantine)):
            (
                df.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(path)
            )

    return write


def start_xy_file_ingest(lines: DataFrame, out: str, quarantine: str, checkpoint: str, available_now=True):
    """Parse arriving point files (as line rows) into points and quarantined lines."""
    writer = lines.writeStream.foreachBatch(_ingest_xy(out, quarantine)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- runs over a data folder


def _sightings_stream(spark, base):
    return read_stream(spark, TB.table_path(base, "sightings"), TB.SIGHTINGS_SCHEMA)


def stream_range_filter(spark: SparkSession, base: str, window=None) -> DataFrame:
    window = window if window is not None else I.default_window(spark, base)
    out, ckpt = _folders(spark, "stream_range_filter")
    _run(start_range_filter(_sightings_stream(spark, base), window, out, ckpt))
    return spark.read.parquet(out)


def stream_box_point_pairs(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_box_point_pairs")
    _run(start_box_point_pairs(_sightings_stream(spark, base), I.boxes(spark, base), out, ckpt))
    return spark.read.parquet(out)


def stream_footprint_box_pairs(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_footprint_box_pairs")
    stream = read_stream(spark, TB.table_path(base, "footprints"), TB.FOOTPRINTS_SCHEMA)
    _run(start_footprint_box_pairs(stream, I.boxes(spark, base), out, ckpt))
    return spark.read.parquet(out)


def stream_points_per_box_counts(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_points_per_box_counts")
    _run(start_box_counts(_sightings_stream(spark, base), I.boxes(spark, base), out, ckpt))
    return spark.read.parquet(out)


def stream_hourly_box_counts(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_hourly_box_counts")
    _run(start_box_counts(_sightings_stream(spark, base), I.boxes(spark, base), out, ckpt, hourly=True))
    return spark.read.parquet(out).select(*BOX, "hour", "n_rows")


def stream_hull_per_layer(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_hull_per_layer")
    _run(start_hull_per_layer(_sightings_stream(spark, base), out, ckpt))
    return read_layer_hulls(spark, out)


def stream_closest_pair(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_closest_pair")
    log, answer = os.path.join(out, "positions"), os.path.join(out, "answer")
    _run(start_closest_pair(_sightings_stream(spark, base), log, answer, ckpt))
    return spark.read.parquet(answer)


def stream_xy_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_xy_file_ingest")
    lines = read_stream(spark, os.path.join(base, "xy_lines.parquet"), L.LINES_SCHEMA)
    points, rejected = os.path.join(out, "points"), os.path.join(out, "rejected")
    _run(start_xy_file_ingest(lines, points, rejected, ckpt))
    return spark.read.parquet(points).select("file_name", "line_no", "x", "y")

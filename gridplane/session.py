"""Session-level helpers: reliable checkpoint storage and per-run work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required. Only a
    local-mode session without the setting gets a fresh private folder, so that
    ad-hoc local runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="gridplane-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs, under the checkpoint root."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    root = root.removeprefix("file:")
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query begun here once its result is stored.

    Iterative jobs run hundreds of shuffles, whose files would otherwise stay on the
    executors' disks until the JVM next collects its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable checkpoint storage and return it."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of ``spark``.

    Pandas kernels are pickled by reference, so workers must be able to
    import ``gridplane``. When it is not installed on the executors, a zip of
    the package is added to the session once (Spark copies it to every node).
    """
    sc = spark.sparkContext
    if getattr(sc, "_gridplane_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="gridplane-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "gridplane"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    sc._gridplane_shipped = True


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of this run and read it back.

    Like a checkpoint this cuts the lineage and survives lost executors. Rows are
    computed once, columns are pruned on reading, and Spark knows the table's size.
    """
    path = work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

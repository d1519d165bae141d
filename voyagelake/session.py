"""Session settings the jobs rely on, and the lake's shared storage root."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Adaptive execution: runtime broadcast of small rollups (size measured after
# the aggregation stage), skew splitting for the voyage-to-notice join and
# partition coalescing for small stages.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Enable the adaptive-execution settings above on ``spark``."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep lake tables, stream checkpoints and models under it so that the
    state survives the loss of any executor. On a cluster it must be set;
    only a single-machine ``local`` session without one gets a fresh folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running lake jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="voyagelake-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A named folder for lake state (tables, models, stream progress) under the checkpoint root."""
    return f"{checkpoint_root(spark)}/voyagelake/{name}"


def _located(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its own file system, whichever that is."""
    folder, files = _located(spark, path)
    return files.exists(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist yet."""
    folder, files = _located(spark, source)
    if not files.rename(folder, _located(spark, target)[0]):
        raise OSError(f"could not move {source} to {target}")


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling process made itself."""
    folder, files = _located(spark, path)
    files.delete(folder, True)


def matches(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Paths that match a glob pattern, with the time of their last change in milliseconds."""
    path, files = _located(spark, pattern)
    return {f.getPath().toString(): f.getModificationTime() for f in files.globStatus(path) or []}

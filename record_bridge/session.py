"""Session helpers: the shared work folder and code that Python workers need."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``, which also becomes the
    context's checkpoint folder if that was not set. Only a local session that
    names none gets a fresh private folder; on a cluster its executors could
    not see it, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="record-bridge-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under :func:`work_dir` that no earlier run used; nothing is created yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on the file system that ``path`` names, if it isn't there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI or a plain path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def pickle_by_value(module) -> None:
    """Serialize the module's functions and classes by value for Python workers.

    The Python process that plans a stream source on the driver does not see
    files added with ``addPyFile``; a self-contained module (one importing
    only pyspark, pyarrow and the standard library) travels with the pickled
    objects instead.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)

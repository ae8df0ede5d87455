"""Where jobs keep checkpoints and the tables they write on the way."""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder for its checkpoints; a
    cluster session must name one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinestat-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder, not yet made, under the shared folder for one run of one job.

    What is written there lasts as long as the session: Spark's process deletes
    it when it ends. Tables that are to outlive the session need a folder of the
    caller's own.
    """
    folder = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/data"


def unnamed_collection(spark: SparkSession, collection: str) -> str:
    """The path of a new folder for a collection without a configured target; it lasts as long as the session.

    On a cluster that may be an oversight, so there it comes with a warning.
    """
    if not spark.sparkContext.master.startswith("local"):
        warnings.warn(f"the {collection} collection has no target and lasts only as long as the session", stacklevel=3)
    return fresh_dir(spark, f"collection-{collection}")


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists, on any file system, and holds anything."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and len(files.listStatus(path)) > 0


def finished_folders(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The numbers ``n`` of the subfolders ``<key>=<n>`` that Spark finished writing, in order."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = new_path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    done = [n for n in names if n.startswith(f"{key}=") and files.exists(new_path(f"{folder}/{n}/_SUCCESS"))]
    return sorted(int(n.removeprefix(f"{key}=")) for n in done)


def checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)

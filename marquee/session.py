"""Session-level helpers: where jobs may write, and how input tables are located."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Jobs that persist intermediate or final tables write below this folder unless the caller
    passes an explicit location. It is read from the running SparkContext first and from the
    ``spark.checkpoint.dir`` setting second. Only a local-mode session without either gets a
    new temporary folder; on a cluster the job refuses to guess a machine-local folder.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # In local mode the driver and every executor thread share one machine, so a new
        # folder under the system temp directory is reachable by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder is configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach, "
        "or pass an explicit output location."
    )


def fresh_dir(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """A new, unused folder path for one run of a job (``<parent>/<name>-<uuid>``)."""
    base = (parent or shared_dir(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored input table ``name`` below ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, on any storage that the session can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def folder_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]] | None:
    """Name, size and change time of what lies in folder ``path``, or None when it is no folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(location) or not store.getFileStatus(location).isDirectory():
        return None
    found = store.listStatus(location)
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found)

"""Session helpers: where jobs put their output and how folders are handled.

Job output goes under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never a machine-local temporary folder.  When the
session names none, a `_checkpoints` folder under the SQL warehouse directory
is used and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillwright/{kind}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Folders right under `path`, sorted by name; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which other processes see at once and whole."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that does not exist yet, in the same file system."""
    (old, fs), (new, _) = _fs_path(spark, source), _fs_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created itself."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")

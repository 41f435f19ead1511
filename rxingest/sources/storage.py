"""Shared working storage for a run.

Intermediate data (staged parses, XSD side files, stream checkpoints) goes below
the folder the cluster names in ``spark.checkpoint.dir``, so every executor can
read it and nothing depends on one machine's local disk.  Only a session that
runs in local mode and has no such setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for staging"
        )
    # Local mode only: a fresh folder, registered as the context's checkpoint folder
    # (getCheckpointDir then answers for the rest of the session).
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxingest-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path unique to this run, below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def modification_time(spark: SparkSession, path: str) -> int:
    """Modification time (ms) of a file or folder, 0 if it does not exist."""
    fs, jpath = _fs_path(spark, path)
    return int(fs.getFileStatus(jpath).getModificationTime()) if fs.exists(jpath) else 0


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself (staging, scratch output)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small UTF-8 file, read through the file system (no Spark job)."""
    fs, jpath = _fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (stores that keep none of their own ignore it)."""
    fs, jpath = _fs_path(spark, path)
    fs.setTimes(jpath, millis, -1)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically enough for a commit marker (write, then rename)."""
    fs, jpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not commit marker {path}")

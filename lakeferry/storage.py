"""Folders and moves on the cluster file system (any Hadoop-compatible URI).

Scratch and lake folders of the bundled jobs live under the shared folder the
cluster names in ``spark.checkpoint.dir``; a local folder is chosen only when
the session has none (local runs and tests).  Renames go through the Hadoop
FileSystem API so they work on HDFS, object stores and local disks alike.
Renames are not atomic on object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created (callers guarantee that)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


_written: set[str] = set()


def remember(path: str) -> None:
    """Note a folder that this process has written, so that ``delete_own`` may remove it."""
    _written.add(path)


def delete_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder only if this process has written it; False when it was not."""
    if path not in _written:
        return False
    _written.discard(path)
    delete(spark, path)
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all: it gets its name when it is complete."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_{name}-{uuid.uuid4().hex[:8]}"
    fs, p = _fs(spark, draft)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def holds_batches(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds incremental batch folders (``_batch=<n>``)."""
    return any(name.startswith("_batch=") for name in list_dirs(spark, path))


def holds_snapshot(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds snapshot data files at its top level."""
    return any(not name.startswith(("_", ".")) for name in list_files(spark, path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a metadata call; no data is read)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0

"""Where jobs write their tables.

Jobs write to a folder below the shared checkpoint directory that the cluster
names in ``spark.checkpoint.dir``.  That folder is visible to every executor, so
written tables and checkpoints survive the loss of any one machine.  Only a
local session with no checkpoint directory gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Fully qualified run folders that this process created; deletions are allowed
# only below them, so a job never removes data it did not make itself.
_RUN_DIRS: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for written tables"
            )
        root = tempfile.mkdtemp(prefix="tideline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused folder for one run of the job ``name``."""
    run = f"{shared_root(spark)}/tideline-runs/{name}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, run)
    _RUN_DIRS.add(qualified(spark, run).rstrip("/"))
    return run


def made_in_this_run(spark: SparkSession, path: str) -> bool:
    """True when ``path`` lies inside a run folder created by this process."""
    q = qualified(spark, path).rstrip("/")
    return any(q == r or q.startswith(r + "/") for r in _RUN_DIRS)


def table_path(run_dir: str, table: str) -> str:
    """Path of the table ``table`` inside a run folder."""
    return f"{run_dir}/{table}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path``, as Spark reports file paths."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def delete_file(spark: SparkSession, path: str) -> bool:
    """Delete one file (never a folder) inside a run folder of this process;
    True when it was removed.  Any other path raises ``ValueError``."""
    if not made_in_this_run(spark, path):
        raise ValueError(f"refusing to delete {path}: not inside a run folder made by this process")
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return bool(fs.delete(p, False))
    return False


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder inside a run folder of this process; any other raises ``ValueError``."""
    if not made_in_this_run(spark, path):
        raise ValueError(f"refusing to delete {path}: not inside a run folder made by this process")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def _files_below(fs, path):
    """Yield the status of every file below ``path``.

    Folders are listed one by one: ``listFiles`` also asks for each file's owner, and
    on a local disk that can start a process per file.
    """
    for st in fs.listStatus(path):
        if st.isDirectory():
            yield from _files_below(fs, st.getPath())
        else:
            yield st


def list_tree(spark: SparkSession, root: str):
    """Yield (relative path, length, modification millis) of every file below ``root``.

    This is a listing of file metadata, as Spark's own file index makes; it
    includes empty files, which file sources skip.
    """
    fs, p = _fs_path(spark, root)
    base = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    for st in _files_below(fs, p):
        full = str(st.getPath().toString())
        yield full[len(base):] if full.startswith(base) else full, int(st.getLen()), int(st.getModificationTime())


def empty_files(spark: SparkSession, root: str):
    """Yield (relative path, modification millis) of the files below ``root`` without a
    byte, hidden ones left out."""
    fs, p = _fs_path(spark, root)
    base = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    for st in _files_below(fs, p):
        if st.getLen() == 0:
            name = str(st.getPath().toString()).removeprefix(base)
            if not any(part.startswith(("_", ".")) for part in name.split("/")):
                yield name, int(st.getModificationTime())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (a folder move is atomic on HDFS and local disks)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    return bool(fs.rename(s, d))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)

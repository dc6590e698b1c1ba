"""File-system helpers over Hadoop's FileSystem API, so that every path scheme
Spark can read (local, HDFS, object stores) works the same way.

Nothing is ever deleted. ``replace_output`` writes the new output beside the
target, moves the old one into an archive folder and takes its place, so any
reader of the target sees the newest rows only. Jobs that keep several states of
a table write snapshots instead: complete folders, of which readers take the
newest one that Spark committed (its ``_SUCCESS`` marker). Interrupted writes
leave uncommitted folders that readers ignore.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
SNAPSHOT_PREFIX = "snapshot="
WORK_DIR_CONF = "spark.checkpoint.dir"
# Spark's own pattern for JSON output cuts instants to milliseconds.
JSON_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of paths with their sizes and modification times.

    Staged results are keyed by it, so changed inputs never reuse old stages.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        digest.update(f"{fs.makeQualified(jpath).toString()}|{summary.getLength()}|{status.getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Staged tables, streaming progress and snapshot tables of the jobs live
    here. The location comes from the session (``spark.checkpoint.dir``), so
    on a cluster it is shared storage that survives the loss of an executor.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {WORK_DIR_CONF} to a shared folder before running staged or streaming jobs")
    from consultflow import __version__

    # Versioned, so a newer release never resumes from files an older one wrote.
    return "/".join([root.rstrip("/"), "consultflow", __version__, *parts])


def new_snapshot_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, target: str, fmt: str = "parquet", single_file: bool = False, rows_per_file: int = 0) -> str:
    """Write ``df`` as a new complete snapshot under ``target``; return its path.

    This is how outputs are replaced: the previous snapshots stay untouched
    and readers move to the new one once its commit marker exists.
    ``single_file`` produces one part file (one writer task); the plan above
    the final exchange still runs in parallel. ``rows_per_file`` splits what a
    task writes into files of at most that many rows (0: no limit).
    """
    path = f"{target.rstrip('/')}/{new_snapshot_name()}"
    _write(df, path, fmt, single_file, rows_per_file)
    return path


def _write(df: DataFrame, path: str, fmt: str, single_file: bool, rows_per_file: int) -> None:
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").format(fmt).option("maxRecordsPerFile", rows_per_file)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_INSTANT)
    writer.save(path)


def archive_of(target: str) -> str:
    """Folder beside ``target`` that keeps its earlier outputs."""
    return f"{target.rstrip('/')}.replaced"


def _is_output(spark: SparkSession, path: str) -> bool:
    """True for a finished Spark output, an empty folder, or a folder of snapshots only."""
    fs, jpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    return is_committed(spark, path) or all(n.startswith(SNAPSHOT_PREFIX) for n in names)


def replace_output(
    df: DataFrame, target: str, fmt: str = "parquet", single_file: bool = False, rows_per_file: int = 0
) -> str:
    """Write ``df`` in place of what ``target`` holds; return ``target``.

    ``df`` may read ``target`` itself, as it is written in full before anything is
    moved. What was there goes to ``archive_of(target)``. A folder that holds
    anything but an output of Spark is refused and left as it is. If a run stops
    between the two moves, the target is missing until the job runs again, and
    both outputs are in the archive.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    if exists(spark, target) and not _is_output(spark, target):
        raise FileExistsError(f"{target} holds other files than a finished output; nothing was replaced")
    name = new_snapshot_name()
    new = f"{archive_of(target)}/next-{name}"
    _write(df, new, fmt, single_file, rows_per_file)
    fs, place = _fs(spark, target)
    _, written = _fs(spark, new)
    _, old = _fs(spark, f"{archive_of(target)}/{name}")
    if fs.exists(place) and not fs.rename(place, old):
        raise OSError(f"could not move {target} to its archive")
    if not fs.rename(written, place):
        raise OSError(f"could not move {new} to {target}")
    return target


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed snapshot under ``target``, if any."""
    names = [n for n in child_dirs(spark, target) if n.startswith(SNAPSHOT_PREFIX)]
    for name in sorted(names, reverse=True):
        path = f"{target.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def read_snapshot(spark: SparkSession, target: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = current_snapshot(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)

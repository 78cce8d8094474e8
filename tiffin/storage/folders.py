"""Helpers for any Spark-supported file system, and scratch space in the checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tiffin.session import run_concurrently

# With zstd, JSON and string ids take just over half the space they do with Snappy.
COMPACT_CODEC = "zstd"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _listing_to_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return a listing's paths, fetched as a single string to avoid a JVM call per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def list_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's non-hidden entries, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        entries = _listing_to_paths(spark, fs.listStatus(hadoop_path))
        names = (entry.rpartition("/")[2] for entry in entries)
        yield from (name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths under ``root`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(root.rstrip('/'))}/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """The path of an unused folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tiffin-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Provide a temporary directory for ``materialize`` output and delete it on exit."""
    scratch_dir = new_checkpoint_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path, cleaned up with the active ``scratch_space``, if any."""
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_checkpoint_path(spark, "rows")
    )


def materialize(
    rows: DataFrame, path: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Compute ``rows`` once, write them to a new directory on shared storage and read them back.

    Unlike a cache, the copy survives executor loss and rewrites of its source tables, and gives
    the planner an accurate size for broadcast decisions. With ``compact``, it uses the same
    compression codec as the stored tables, regardless of the session setting.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.parquet(path, compression=COMPACT_CODEC if compact else None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )

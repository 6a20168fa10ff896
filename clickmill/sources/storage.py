"""Scratch storage and atomic writes on the cluster's shared file system.

Output is written under ``_staging`` and renamed into place, so a path either holds a complete result or does not
exist. Output that a rerun replaces is archived under ``_replaced``; only a run's own intermediate data is deleted.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Scratch folders created in the innermost ``temporary_scratch`` block; None outside such a block.
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)

# Parquet options for multi-megabyte rows. By default, the writer buffers 100 rows before its first size check,
# and readers then have to hold all of those rows in memory too.
LARGE_ROWS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="clickmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path for intermediate data under ``spark.checkpoint.dir``. It is removed when the application ends."""
    path = f"{_checkpoint_root(spark)}/clickmill-scratch/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (folders := _temporary_folders.get()) is not None:
        folders.append(path)
    return f"{path}/data"


def _remove_scratch(spark: SparkSession, folders: Sequence[str]) -> None:
    for folder in folders:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def _track_scratch_folders() -> Iterator[list[str]]:
    folders = []
    token = _temporary_folders.set(folders)
    try:
        yield folders
    finally:
        _temporary_folders.reset(token)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Results needed afterwards must be written out inside the block."""
    with _track_scratch_folders() as folders:
        try:
            yield
        finally:
            _remove_scratch(spark, folders)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """``output_dir``, or else a new folder under ``spark.checkpoint.dir`` that outlives the application."""
    return (
        output_dir or f"{_checkpoint_root(spark)}/clickmill-output/{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint. Best for narrow tables that are read in full."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize the rows as a scratch Parquet table, which allows column pruning and row group skipping."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_once(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Inside ``temporary_scratch``, use a scratch table instead so that it can be deleted."""
    return (
        checkpoint(rows)
        if _temporary_folders.get() is None
        else materialize(rows, "summary")
    )


class RollingCheckpoint:
    """Checkpoint for an iterative job that retains only the latest state to limit disk usage."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def advance(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize the rows as the new state, invalidating the DataFrame returned by the previous call."""
        with _track_scratch_folders() as folders:
            state_df = materialize(rows, "state", options)
        self.close()
        self._folders = folders
        return state_df

    def close(self) -> None:
        """Delete the latest state."""
        _remove_scratch(self._spark, self._folders)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_depth(spark: SparkSession, path: str) -> int:
    """How far below its file system's root lies the folder that holds whatever a folder, file or glob path names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not (fs.isDirectory(hadoop_path) or hadoop_path.isRoot()):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.depth()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def _unique_sibling_path(path: str, subfolder: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(
        parent, subfolder, f"{uuid.uuid4().hex}-{name.replace('=', '-')}"
    )


def staging_path(path: str) -> str:
    """Return a unique staging path for ``path``, on the same file system and hidden from Spark's readers."""
    return _unique_sibling_path(path, "_staging")


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file or folder to ``path``, archiving any existing output under ``_replaced``."""
    if exists(spark, path):
        _move(spark, path, _unique_sibling_path(path, "_replaced"))
    _move(spark, staged, path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path, and publish it as ``path`` if the block exits without an error."""
    staged = staging_path(path)
    yield staged
    publish(spark, staged, path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish the rows as a Parquet table, replacing any existing one, and return the stored table."""
    spark = rows.sparkSession
    with publishing(spark, path) as staged:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(staged, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_output(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish the rows as the table ``name`` in ``output_dir``, which defaults to a new folder."""
    return write_table(
        rows,
        f"{resolve_output_dir(rows.sparkSession, output_dir)}/{name}",
        partition_by,
    )


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Publish a small JSON document, such as a run report."""
    with publishing(spark, path) as staged:
        fs, hadoop_path = _get_fs_and_path(spark, staged)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()

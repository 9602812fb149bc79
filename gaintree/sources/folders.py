"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from gaintree.cluster import new_staging_path

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder on shared storage; it is deleted on application exit."""
    path = new_staging_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, for long-running applications.

    Results computed inside the context must be written elsewhere before it exits.
    """
    scratch_folders: list[tuple[JavaObject, JavaObject]] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in scratch_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def check_no_input_overwrite(spark: SparkSession, source: str, output: str) -> None:
    """Raise if overwriting ``output`` would delete ``source``, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    target = _canonicalize_path(spark, output)
    if any(
        _canonicalize_path(spark, path).startswith(target)
        for path in [source, *matches]
    ):
        raise ValueError(f"the output {output!r} is or contains the input {source!r}")


def check_no_output_overlap(spark: SparkSession, first: str, second: str) -> None:
    """Raise if the two output paths are the same or one is nested inside the other."""
    shorter, longer = sorted(
        (_canonicalize_path(spark, path) for path in (first, second)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"the outputs {first!r} and {second!r} overlap")


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    resolved = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{resolved.rstrip('/')}/"

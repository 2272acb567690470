"""Path utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import os
import re
from contextlib import closing
from fnmatch import fnmatchcase

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is not on a locally mounted file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().getPath()
        if fs.getUri().getScheme() == "file"
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively find the paths under ``folder`` whose basename matches the glob ``pattern``."""
    if local_path := get_mounted_path(spark, folder):
        # A single walk avoids several listings per level. Exclude checksum files, as Hadoop's listings do.
        return [
            os.path.join(parent, name)
            for parent, folders, files in os.walk(local_path, followlinks=True)
            for name in folders + files
            if fnmatchcase(name, pattern) and not fnmatchcase(name, ".*.crc")
        ]
    level_glob, matches = _escape_glob(folder), []
    while len(_glob_status(spark, f"{level_glob}/*")):
        matches += (
            status.getPath().toString()
            for status in _glob_status(spark, f"{level_glob}/{pattern}")
        )
        level_glob += "/*"
    return matches


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Find the non-empty files whose path relative to ``folder`` matches the glob ``pattern``."""
    statuses = _glob_status(spark, f"{_escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString()
        for status in statuses
        if status.isFile() and status.getLen()
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` from the root, or the depth of its parent directory if it is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().depth() - status.isFile()


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def append_bytes(spark: SparkSession, path: str, content: bytes) -> bool:
    """Append a few bytes to a file that the caller has just written. Return False if append is unsupported."""
    fs, hadoop_path = _resolve_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # Delete the sidecar checksum file, since appending would invalidate it.
        checksum_path = fs.getChecksumFile(hadoop_path)
        fs = fs.getRawFileSystem()
        fs.delete(checksum_path, False)
    if not fs.hasPathCapability(hadoop_path, "fs.capability.paths.append"):
        return False
    with closing(fs.append(hadoop_path)) as stream:
        stream.write(content)
    return True


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary file or directory. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def _escape_glob(folder: str) -> str:
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

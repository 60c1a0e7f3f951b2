"""File utilities built on the Hadoop FileSystem API, for any path Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_OBJECT_STORE_SCHEMES = ("cos", "gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs")

# Marker file for directories written by this package. Spark's readers skip underscore-prefixed files.
_OWNER_MARK = "_TRIPDEMAND"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has any matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, pattern: str, what: str) -> str:
    """Return ``pattern`` if it exists, or raise ``FileNotFoundError`` describing the missing data as ``what``."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"No {what} found at {pattern}")
    return pattern


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def root_folder(spark: SparkSession, pattern: str) -> str:
    """Return the deepest directory that contains every possible match of a path or glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    hadoop_path = fs.makeQualified(hadoop_path)
    while _GLOB_CHARACTER.search(hadoop_path.toString()) or fs.isFile(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString()


def uri_without_scheme(spark: SparkSession, folder: str) -> str:
    """Return a directory's encoded authority and path as they appear in its files' URIs, with a trailing slash."""
    uri = _get_filesystem_and_path(spark, folder)[1].toUri()
    return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def is_object_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is in an object store, where a directory rename is a non-atomic file-by-file copy."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of all paths that match a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """List the integer values of the ``column=n`` partition directories in ascending order."""
    return sorted(
        int(name.partition("=")[2]) for name in names(spark, f"{folder}/{column}=*")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory; the target must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent``, hidden from Spark's readers, and delete it on exit."""
    path = make_folder(spark, f"{parent}/_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def own_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Guard a directory overwrite so that a wrong path cannot delete raw data or unrelated files.

    The directory must be new or empty, have this package's marker file, or contain only an uncommitted write.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    marker, temp_dir = (
        _get_filesystem_and_path(spark, f"{path}/{name}")[1]
        for name in (_OWNER_MARK, "_temporary")
    )
    if fs.exists(hadoop_path) and not fs.exists(marker):
        if len(fs.listStatus(hadoop_path)) > int(fs.exists(temp_dir)):
            raise FileExistsError(
                f"{path} holds files that tripdemand did not write; choose a new or empty folder"
            )
    try:
        yield path
    finally:
        if fs.exists(hadoop_path):
            fs.createNewFile(marker)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, such as settings or metadata."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=indent).encode() + b"\n"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()

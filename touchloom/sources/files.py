"""File and directory utilities for Hadoop-compatible file systems."""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlparse
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from touchloom.functions.payloads import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS

_COUNTS = "_counts.json"

# Cached by session, scheme and host, since resolving a file system copies the whole session config.
_FILE_SYSTEMS = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    cache = _FILE_SYSTEMS.setdefault(spark, {})
    key = urlparse(location)[:2]
    if key not in cache:
        cache[key] = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
    return cache[key], path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List names matching a glob pattern in descending order; empty if ``folder`` does not exist.

    Names are fetched lazily because each one requires a JVM call.
    """
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(path) or ())
    )


def validate_label(label: str) -> str:
    """Check that a label, such as a run id, is safe to use in a directory name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label) or not label.strip("."):
        raise ValueError(
            f"A label takes only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    file_system, path = _resolve_hadoop_path(spark, target)
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_counts(spark: SparkSession, folder: str, counts: dict[str, int]) -> None:
    """Save a write's row counts to a sidecar file that Spark readers ignore."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{_COUNTS}")
    stream = file_system.create(path, False)
    stream.write(json.dumps(counts).encode())
    stream.close()


def read_counts(spark: SparkSession, folder: str) -> dict[str, int]:
    """Read the row counts saved by :func:`write_counts`."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{_COUNTS}")
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system and path for Python workers, which cannot use the Hadoop API."""
    if not urlparse(location).scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_atomically(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    check: Callable[[str], None] | None = None,
) -> None:
    """Write a new directory atomically.

    Files are written to a staging directory that Spark readers ignore, which is then renamed.
    Before the rename, ``check`` is called with the staging path and may raise to abort the write.
    """
    file_system, target = _resolve_hadoop_path(spark, folder)
    if file_system.exists(target):
        raise FileExistsError(f"{folder} exists already")
    staging_dir = f"{folder.rstrip('/').removesuffix(target.getName())}_staging-{uuid.uuid4().hex}"
    writer.save(staging_dir)
    if check:
        check(staging_dir)
    move(spark, staging_dir, folder)


def write_temporary(spark: SparkSession, writer: DataFrameWriter, parent: str) -> str:
    """Write Parquet to a new directory under ``parent``, to be deleted on application exit."""
    folder = f"{parent}/spill-{uuid.uuid4().hex}"
    writer.mode("error").parquet(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def write_json(rows: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new directory, including null fields."""
    writer = rows.write.format("json").options(**JSON_WRITE_OPTIONS)
    write_atomically(rows.sparkSession, writer, folder)


def read_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines with a declared schema, failing fast on malformed records."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **JSON_READ_OPTIONS)
        .json(folder)
    )


def watch(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream a directory or a single file, reading up to ``max_files`` per micro-batch."""
    # By default, Spark skips new files with timestamps more than a week older than the latest file.
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if file_format == "json":
        reader = reader.options(mode="FAILFAST", **JSON_READ_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.isFile(path):
        # Spark only streams directories and globs, so convert the file name to a matching glob.
        location = re.sub(r"[^/]+\Z", r"{\g<0>}", location)
    return reader.load(location)

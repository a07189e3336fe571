"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark would resolve it."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of entries in ``folder``, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def subfolder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def _read_bytes(fs, hadoop_path) -> bytes:
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return _read_bytes(*resolve_path(spark, path)).decode()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``, or return None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return json.loads(_read_bytes(fs, hadoop_path)) if fs.exists(hadoop_path) else None


def read_all_json(spark: SparkSession, folder: str) -> list[dict]:
    """Read all JSON records in ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [json.loads(_read_bytes(fs, entry.getPath())) for entry in entries]


def create_json(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a new JSON record, raising ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}_drafts/{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path.getParent()):
        fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")

"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches `pattern`, which may be a literal path or a glob."""
    return len(_glob(spark, pattern)) > 0


def list_matching_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths under `root` that match a glob pattern, relative to `root`.

    Each path requires a JVM call, so use this for directories rather than data files.
    """
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in _glob(spark, f"{root}/{pattern}")
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. A missing file reads as empty, the same as an interrupted write."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Return a small file's contents, initializing it with `text` if it is missing or empty."""
    if not (existing_text := read_text(spark, path)):
        write_text(spark, path, text)
    return existing_text or text


def _glob(spark: SparkSession, pattern: str):
    filesystem, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(hadoop_pattern) or []

"""Helpers for small metadata files on any Hadoop-compatible file system. Paths are URIs or local paths."""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def infer_format(path: str) -> str:
    """Return 'parquet' if the file or directory name ends in ``.parquet``, otherwise 'json'."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "json"


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.pending-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


class CommitLog:
    """A directory of sequentially versioned JSON entries, for a single writer and multiple readers.

    Data is first written to its own directory and becomes visible once a log entry references it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def latest(self) -> tuple[int, dict]:
        """Return the latest version (1-based) and its entry, or ``(0, {})`` if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest without listing the directory.
        last_seen, step = self._seen, 1
        while not self._is_free(last_seen + step):
            step *= 2
        candidates = range(last_seen + step // 2 + 1, last_seen + step)
        version = self._seen = (
            candidates.start - 1 + bisect_left(candidates, True, key=self._is_free)
        )
        return version, self.entry(version) if version else {}

    def entry(self, version: int) -> dict:
        return read_json(self._spark, self._path(version))

    def append(self, version: int, entry: dict) -> None:
        """Commit ``entry`` as ``version``, which must directly follow ``latest``. Fails on a write conflict."""
        create_json(self._spark, self._path(version), entry)

    def _is_free(self, version: int) -> bool:
        return not exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

"""Helpers for locating and reading tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

from tastemap.sources import files

# Limit the file size because vocabularies are broadcast to executors.
MAX_FILE_BYTES = 64 << 20


def default_path(filename: str) -> str:
    """Return the URI of ``filename`` in the ``$TOKENIZER_DIR`` directory on the submitting machine."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()

"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tastemap.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    path = f"{_shared_root(spark)}/tastemap-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope := _scope.get():
        scope.callback(fs.cancelDeleteOnExit, hadoop_path)
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete scratch directories created in this context on exit, so long-running jobs don't accumulate them.

    To defer cleanup, take ownership by calling ``pop_all()`` on the yielded stack.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def adopt_scratch_folders(cleanup_stack: ExitStack) -> None:
    """Transfer cleanup of scratch directories to the current scope, or defer it to application exit if there is none."""
    (_scope.get() or ExitStack()).enter_context(cleanup_stack.pop_all())


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, by default in the same session.

    This truncates lineage and tolerates executor loss. Unlike ``checkpoint()``, the copy
    is columnar and gives the optimizer accurate size statistics.
    """
    spark = session or df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemap-"))
    return sc.getCheckpointDir()

"""Helpers for starting streaming queries and awaiting their termination.

Every ``start_*`` function takes ``every``: a trigger interval such as "10 seconds" to run continuously,
or None to process the available data and stop.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemap.sources import files
from tastemap.sources.scratch import materialize, scratch_scope
from tastemap.sources.versioned import Delivery, VersionedTable

# Use RocksDB to keep unbounded per-purchase and per-user state on disk rather than on the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The number of state partitions is fixed once a checkpoint exists, so size it for the job's expected state growth.
STATE_PARTITIONS = "spark.tastemap.statePartitions"


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Delivery], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` with the new or updated rows of each micro-batch, checkpointing under ``folder``.

    After a restart, the last batch may be replayed with the same ``Delivery``. Tables that already applied it skip it.
    """
    spark = stream.sparkSession
    checkpoint = f"{folder}/checkpoint"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        delivery = Delivery(
            files.read_json(spark, f"{checkpoint}/metadata")["id"], batch_id
        )
        with scratch_scope():
            # A stateful batch must be fully evaluated exactly once, however many times ``handler`` reads it.
            # Read the materialized copy in the caller's session, since AQE is unavailable in the streaming session.
            if not (materialized_batch := materialize(batch, session=spark)).isEmpty():
                handler(materialized_batch, delivery)

    return start(
        _with_isolated_session(stream)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        checkpoint,
        every,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    try:
        while not all([query.awaitTermination(0.1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _with_isolated_session(stream: DataFrame) -> DataFrame:
    """Rebind the stream to a cloned session so that its state store settings don't affect other jobs."""
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createTempView(view_name)
    try:
        isolated_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        isolated_stream = isolated_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)
    for key, value in _STATE_DEFAULTS.items():
        isolated_session.conf.set(key, spark.conf.get(key, None) or value)
    if num_partitions := spark.conf.get(STATE_PARTITIONS, None):
        isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return isolated_stream

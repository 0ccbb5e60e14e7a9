"""Recovery drills: stop a job at its worst moment, run it again, and report what readers saw.

They run in scratch space on the cluster's own storage, whose behaviour is what recovery depends on.
"""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.functions.vectors import vector_to_columns
from tastemap.model import UserTable
from tastemap.operators.histories import chunk_histories
from tastemap.operators.messages import decode
from tastemap.operators.pooling import compute_user_vectors
from tastemap.plans.maintenance import split_deliveries
from tastemap.sources.landed import read_landed
from tastemap.sources.models import ModelStore
from tastemap.sources.scratch import scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.topics import MessageLog
from tastemap.streaming.ingest import start_ingest
from tastemap.streaming.runner import start


class PlannedStop(RuntimeError):
    """The failure that a drill causes on purpose."""


class _FailingModelStore(ModelStore):
    def _save_users(self, users: UserTable, path: str) -> None:
        raise PlannedStop("The model is written, the user table is not")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transaction backlog in three scheduled runs, and count what is visible after each.

    Each of the first two runs gets one delivery. The second dies after writing its data and is started
    again; the third finds nothing new.
    """
    root = scratch_folder(spark, "drill")
    topic = MessageLog(scratch_folder(spark, "topic"))
    folder = f"{root}/landed"
    checkpoint = f"{root}/checkpoint"
    first, second = split_deliveries(Shop(spark, data_dir).messages(TRANSACTIONS))

    def run(number: int) -> DataFrame:
        start_ingest(spark, TRANSACTIONS, topic, folder, checkpoint).awaitTermination()
        # Opening the table fixes its list of files, so these counts don't move with later runs.
        return read_landed(spark, folder, TRANSACTIONS.schema).selectExpr(
            f"{number} AS run",
            "count(*) AS landed_rows",
            f"count({', '.join(TRANSACTIONS.schema.names)}) AS complete_rows",
            f"count(DISTINCT {', '.join(PURCHASE_COLUMNS)}) AS purchases",
        )

    topic.deliver(first)
    after_first = run(1)
    topic.deliver(second)
    _simulate_crash_before_commit(
        decode(topic.stream(spark), TRANSACTIONS), folder, checkpoint
    )
    return after_first.unionByName(run(2)).unionByName(run(3))


def republish_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users that a reader sees after a publication broke off halfway, and after its retry.

    Run 1 is the stored pair. Run 2 keeps its model and rebuilds the user table from the landed purchases.
    """
    shop = Shop(spark, data_dir)
    root = scratch_folder(spark, "drill")
    store = ModelStore(spark, root)
    rebuilt = UserTable(
        compute_user_vectors(shop.purchases, shop.model),
        chunk_histories(shop.purchases),
    )

    def served(stage: str) -> DataFrame:
        release = store.release()
        return release.users.vectors.select(
            F.lit(stage).alias("stage"),
            "user_id",
            F.lit(release.run).alias("run"),
            F.col("purchases").alias("history_length"),
            *vector_to_columns("vector", release.model.settings.size),
        )

    store.publish(shop.model, shop.users)
    with suppress(PlannedStop):
        _FailingModelStore(spark, root).publish(shop.model, rebuilt)
    after_failure = served("after_failure")
    store.publish(shop.model, rebuilt)
    return after_failure.unionByName(served("after_retry"))


def _simulate_crash_before_commit(
    records: DataFrame, folder: str, checkpoint: str
) -> None:
    """Leave what a crash in mid-batch leaves: a batch begun in the checkpoint, and its files but no commit."""

    def write_and_die(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").json(folder)
        raise PlannedStop("The data is written, the progress is not recorded")

    try:
        start(
            records.writeStream.foreachBatch(write_and_die), checkpoint, every=None
        ).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise

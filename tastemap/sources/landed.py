"""Landed tables: append-only directories with one row per message, stored as JSON Lines unless named ``*.parquet``.

Once a stream writes to a directory, Spark reads only the files in the file sink's commit log. This hides
uncommitted batches, but would also hide any pre-existing files. Those files are therefore recorded in a
manifest before the first stream starts, and read along with the committed ones.
"""

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemap.entities import Entity
from tastemap.sources import files

_STREAM_LOG = "_spark_metadata"
_PREEXISTING_FILES = "_earlier_files"


@dataclass(frozen=True)
class LandingZone:
    """The landed tables of all entities under one ``root``, each with its own checkpoint."""

    spark: SparkSession
    root: str

    def folder(self, entity: Entity) -> str:
        return f"{self.root}/landed/{entity.name}"

    def checkpoint(self, entity: Entity) -> str:
        return f"{self.root}/checkpoints/{entity.name}"

    def read(self, entity: Entity) -> DataFrame:
        return read_landed(self.spark, self.folder(entity), entity.schema)


def read_landed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all committed rows, selecting only the columns in ``schema``."""
    reader = spark.read.schema(schema).format(files.infer_format(folder))
    df = reader.load(folder).select(*schema.names)
    if files.exists(spark, f"{folder}/{_STREAM_LOG}") and files.exists(
        spark, f"{folder}/{_PREEXISTING_FILES}"
    ):
        preexisting_paths = [
            f"{folder}/{name}"
            for name in files.read_json(spark, f"{folder}/{_PREEXISTING_FILES}")
        ]
        df = df.unionByName(
            reader.load(preexisting_paths, basePath=folder).select(*schema.names)
        )
    return df


def load_history(records: DataFrame, folder: str) -> None:
    """Backfill historical records into a landed table that no stream has written to yet."""
    if any(
        files.exists(records.sparkSession, f"{folder}/{name}")
        for name in (_STREAM_LOG, _PREEXISTING_FILES)
    ):
        raise FileExistsError(
            f"A stream already writes to {folder}; publish the records to its topic instead"
        )
    records.write.save(
        folder, files.infer_format(folder), mode="append", ignoreNullFields=True
    )


def prepare_for_stream(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Validate ``checkpoint`` against ``folder`` and record any pre-existing files in a manifest."""
    data_uri, checkpoint_uri = (
        files.qualify_path(spark, path) for path in (folder, checkpoint)
    )
    if f"{checkpoint_uri}/".startswith(f"{data_uri}/"):
        raise ValueError(
            f"The checkpoint {checkpoint} must lie outside the landed folder {folder}"
        )
    if files.exists(spark, f"{folder}/{_STREAM_LOG}"):
        # With a new checkpoint, the sink would silently skip every batch ID it has already committed.
        if not files.exists(spark, f"{checkpoint}/offsets") and any(
            files.list_names(spark, f"{folder}/{_STREAM_LOG}")
        ):
            raise ValueError(
                f"{folder} was landed under another checkpoint than {checkpoint}"
            )
    elif files.exists(spark, folder) and not files.exists(
        spark, f"{folder}/{_PREEXISTING_FILES}"
    ):
        prefix = files.resolve_hadoop_path(spark, data_uri)[1].toUri().getPath() + "/"
        if names := [
            unquote(urlsplit(uri).path).removeprefix(prefix)
            for uri in spark.read.text(folder).inputFiles()
        ]:
            files.create_json(spark, f"{folder}/{_PREEXISTING_FILES}", sorted(names))

"""Save and load product vectors and the user table, and publish them together as a release."""

import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastemap.functions.vectors import get_vector_size
from tastemap.model import Model, Release, SkipGram, TrainingMetadata, UserTable
from tastemap.operators.histories import PART_LENGTH
from tastemap.sources import files

# Maps SkipGram fields to MLlib parameter names.
_MLLIB_PARAM_NAMES = {
    "size": "vectorSize",
    "window": "windowSize",
    "min_count": "minCount",
    "rate": "stepSize",
    "passes": "maxIter",
    "sentence_length": "maxSentenceLength",
    "seed": "seed",
}

_USER_LINES_SCHEMA = "user_id bigint, part bigint, products array<bigint>, purchases bigint, vector array<double>, kind string"

# One row per user, as produced by MLlib's Word2VecModel.transform.
_SINGLE_ROW_FIELDS = "buyed_products array<string>, product_embeddings struct<type: int, values: array<double>>"


class ModelNotFound(FileNotFoundError):
    """Raised when no readable model exists at a path."""


def save_model(model: Model, path: str) -> None:
    """Save the model to a new directory in a format compatible with MLlib's ``Word2VecModel.load``.

    Writes the vectors (with ``purchases`` counts if present), the settings and the training metadata.
    """
    spark = model.vectors.sparkSession
    settings = asdict(model.settings)
    columns = (
        "CAST(product_id AS STRING) AS word",
        "CAST(vector AS ARRAY<FLOAT>) AS vector",
    )
    model.vectors.selectExpr(
        *columns, *_count_column_names(model.vectors)
    ).write.parquet(f"{path}/data")
    metadata = {
        "class": "org.apache.spark.ml.feature.Word2VecModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"Word2Vec_{uuid.uuid4().hex[:12]}",
        "paramMap": {"inputCol": "products", "outputCol": "vector"}
        | {
            mllib_name: settings[field]
            for field, mllib_name in _MLLIB_PARAM_NAMES.items()
        },
        "defaultParamMap": {},
        "settings": settings,
        "training": model.training and asdict(model.training),
    }
    files.create_json(spark, f"{path}/metadata/part-00000", metadata)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved by ``save_model`` or MLlib, or from a Parquet table of ``product_id`` and ``vector``."""
    try:
        if not files.exists(spark, f"{path}/metadata"):
            vectors = _select_vectors(spark.read.parquet(path), "product_id")
            return Model(vectors, SkipGram(size=get_vector_size(vectors)))
        metadata = _metadata(spark, path)
        params = metadata.get("defaultParamMap", {}) | metadata["paramMap"]
        params = {
            field: params[mllib_name]
            for field, mllib_name in _MLLIB_PARAM_NAMES.items()
            if mllib_name in params
        }
        training = metadata.get("training") and TrainingMetadata(**metadata["training"])
        vectors = _select_vectors(spark.read.parquet(f"{path}/data"), "word")
        return Model(vectors, SkipGram(**metadata.get("settings", params)), training)
    except AnalysisException as error:
        raise ModelNotFound(
            f"Cannot load a model from {path}: {error.getMessage()}"
        ) from error


def save_users(users: UserTable, path: str) -> None:
    """Write the user table to a new directory as JSON Lines.

    Each user has one record for the vector and one per history chunk. The table is partitioned by record
    ``kind``, so vectors can be read without parsing histories.
    """
    users.vectors.select("user_id", "purchases", "vector").write.json(
        f"{path}/kind=vector"
    )
    users.histories.select("user_id", "part", "products").write.json(
        f"{path}/kind=history"
    )


def load_users(spark: SparkSession, path: str) -> UserTable:
    """Read all files of a user table as JSON Lines, or as Parquet if ``path`` ends in ``.parquet``.

    Supports both the ``save_users`` layout and one row per user with ``buyed_products`` and the dense
    vector ``product_embeddings``.
    """
    if files.infer_format(path) == "parquet":
        return _parse_single_row_users(
            spark.read.schema(f"user_id bigint, {_SINGLE_ROW_FIELDS}").parquet(path)
        )
    df = spark.read.schema(f"{_USER_LINES_SCHEMA}, {_SINGLE_ROW_FIELDS}").json(
        path, mode="FAILFAST"
    )
    sample = df.select("product_embeddings").first()
    return (
        _parse_single_row_users(df)
        if sample and sample.product_embeddings
        else _parse_user_lines(df)
    )


class ModelStore:
    """Versioned store of model releases under ``root``.

    Each release is written to its own directory and replaces the previous one atomically. Readers
    therefore never get vectors and users from different runs, and a failed run is never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._log = files.CommitLog(spark, f"{root}/published")
        self._written: dict[int, str] = {}
        self._readers = Counter()
        self._lock = threading.Lock()

    def publish(self, model: Model, users: UserTable) -> Release:
        """Publish ``model`` and ``users`` as the current release, and return it reloaded from storage."""
        run_name = uuid.uuid4().hex
        model_path, users_path = self._paths_of(run_name)
        save_model(model, model_path)
        self._save_users(users, users_path)
        run = self.latest_run() + 1
        self._log.append(run, {"name": run_name})
        self._written[run] = run_name
        return self.release(run)

    @contextmanager
    def hold(self, run: int | None = None) -> Iterator[Release]:
        """Yield ``release(run)``, pinning the run so that ``retire`` skips it until the context exits."""
        with self._lock:
            run = run or self.latest_run()
            self._readers[run] += 1
        try:
            yield self.release(run)
        finally:
            with self._lock:
                self._readers[run] -= 1

    def retire(self, keep: int) -> None:
        """Delete runs published by this instance, except the store's latest ``keep`` and those pinned by ``hold``.

        Runs published by other applications are never deleted, and their readers are protected only by ``keep``.
        Each run is tombstoned before deletion, so an interrupted cleanup exposes no partial run and is safe to retry.
        """
        if keep < 1:
            raise ValueError("The run in service must be kept")
        with self._lock:
            latest = self.latest_run()
            for run in [
                run
                for run in self._written
                if run <= latest - keep and not self._readers[run]
            ]:
                if not files.exists(self._spark, self._retirement(run)):
                    files.create_json(self._spark, self._retirement(run), {})
                fs, run_path = files.resolve_hadoop_path(
                    self._spark, f"{self._root}/runs/{self._written[run]}"
                )
                if fs.delete(run_path, True) or not fs.exists(run_path):
                    del self._written[run]

    def runs(self) -> list[int]:
        """Return the published runs that have not been retired."""
        return [
            run
            for run in range(1, self.latest_run() + 1)
            if not files.exists(self._spark, self._retirement(run))
        ]

    def latest_run(self) -> int:
        """Return the current run number, or 0 if nothing has been published."""
        return self._log.latest()[0]

    def paths(self, run: int | None = None) -> tuple[str, str]:
        """Return the model and user table paths for ``run``, defaulting to the latest run."""
        if not (run := run or self.latest_run()):
            raise ModelNotFound(f"Nothing has been published under {self._root}")
        if files.exists(self._spark, self._retirement(run)):
            raise ModelNotFound(f"Run {run} under {self._root} was retired")
        return self._paths_of(self._log.entry(run)["name"])

    def release(self, run: int | None = None) -> Release:
        """Load the model and user table for ``run``, defaulting to the latest run."""
        run = run or self.latest_run()
        model_path, users_path = self.paths(run)
        user_records = self._spark.read.schema(_USER_LINES_SCHEMA).json(
            users_path, mode="FAILFAST"
        )
        return Release(
            run, load_model(self._spark, model_path), _parse_user_lines(user_records)
        )

    def _save_users(self, users: UserTable, path: str) -> None:
        save_users(users, path)

    def _retirement(self, run: int) -> str:
        return f"{self._root}/retired/{run}.json"

    def _paths_of(self, run_name: str) -> tuple[str, str]:
        return (
            f"{self._root}/runs/{run_name}/model",
            f"{self._root}/runs/{run_name}/users",
        )


def _metadata(spark: SparkSession, path: str) -> dict:
    part_files = [
        name
        for name in files.list_names(spark, f"{path}/metadata")
        if name.startswith("part-")
    ]
    if not part_files:
        raise ModelNotFound(
            f"Cannot load a model from {path}: its parameters are missing"
        )
    return files.read_json(spark, f"{path}/metadata/{min(part_files)}")


def _count_column_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "purchases"]


def _select_vectors(df: DataFrame, id_column: str) -> DataFrame:
    id_expr = f"CAST({id_column} AS BIGINT) AS product_id"
    vector_expr = "CAST(vector AS ARRAY<DOUBLE>) AS vector"
    return df.selectExpr(id_expr, *_count_column_names(df), vector_expr)


def _parse_user_lines(df: DataFrame) -> UserTable:
    """Split records into vectors and histories. Without ``kind``, the first history chunk also holds the vector."""
    vectors = df.where("kind IS DISTINCT FROM 'history' AND purchases IS NOT NULL")
    histories = df.where("kind IS DISTINCT FROM 'vector'")
    return UserTable(
        vectors.select("user_id", "purchases", "vector"),
        histories.select("user_id", "part", "products"),
    )


def _parse_single_row_users(df: DataFrame) -> UserTable:
    vectors = df.selectExpr(
        "user_id",
        "CAST(size(buyed_products) AS BIGINT) AS purchases",
        "product_embeddings.values AS vector",
    )
    starts = f"sequence(1, greatest(size(buyed_products), 1), {PART_LENGTH})"
    chunks = f"posexplode(transform({starts}, start -> slice(buyed_products, start, {PART_LENGTH}))) AS (part, products)"
    histories = df.selectExpr("user_id", chunks).selectExpr(
        "user_id", "CAST(part AS BIGINT)", "CAST(products AS ARRAY<BIGINT>)"
    )
    # Repartition to avoid skew: otherwise a very long history is processed entirely by the task that read its row.
    return UserTable(vectors, histories.repartition("user_id", "part"))

"""The command line: ``python -m tastemap COMMAND``, or ``spark-submit tastemap/__main__.py COMMAND``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tastemap import plans, streaming
from tastemap.entities import ENTITIES
from tastemap.learning import hierarchical, skipgram
from tastemap.model import SkipGram
from tastemap.operators.recommend import DEFAULT_TOP_K
from tastemap.plans.maintenance import compact_purchases, publish_records
from tastemap.plans.recommendations import recommend_stored
from tastemap.plans.refresh import refresh
from tastemap.plans.releases import adopt, checked_users
from tastemap.plans.training import train_and_publish
from tastemap.sources.files import infer_format
from tastemap.sources.landed import LandingZone, read_landed
from tastemap.sources.models import ModelStore, load_model
from tastemap.sources.shop import REQUEST_SCHEMA
from tastemap.sources.topics import Topic, stream_files, open_topic
from tastemap.streaming import monitoring, online, users, validation, visits
from tastemap.streaming.ingest import start_ingest
from tastemap.streaming.service import REFRESH_EVERY, Service

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_TRAINERS = {skipgram.TRAINER: skipgram.fit, hierarchical.TRAINER: hierarchical.fit}
_STREAMING_JOBS = {
    "profiles": users.start_profiles,
    "purchases": validation.start_cleaning,
    "vectors": users.start_vectors,
    "lists": users.start_lists,
    "trends": monitoring.start_trends,
    "vocabulary": monitoring.start_vocabulary_watch,
    "buyers": monitoring.start_buyer_summary,
    "sessions": visits.start_sessions,
    "online-scores": online.start_online_training,
}
_TOPIC_HELP = (
    "kafka://servers/name, a message log ending in .parquet, or a folder of JSON lines"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Cluster address, connectors, credentials and ``spark.checkpoint.dir`` come from Spark's own configuration."""
    arguments = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tastemap {arguments.command}").config(
        "spark.ui.enabled", "false"
    )
    arguments.handler(
        SparkSession.getActiveSession() or builder.getOrCreate(), arguments
    )


def get_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs that need nothing but a shop folder, by name."""
    found = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return {
        name: job
        for modules in found
        for module in modules
        for name, job in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land one topic as a JSON table."""
    entity = _ENTITIES[arguments.entity]
    topic = open_topic(arguments.topic, arguments.batch_size)
    start_ingest(
        spark, entity, topic, arguments.folder, arguments.checkpoint, arguments.every
    ).awaitTermination()


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Send a landed table to a topic."""
    records = read_landed(spark, arguments.records, _ENTITIES[arguments.entity].schema)
    publish_records(records, open_topic(arguments.topic))


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train on landed transactions and publish the model with its user table."""
    store = ModelStore(spark, arguments.models)
    trainer = _TRAINERS[arguments.trainer]
    release = train_and_publish(
        spark, arguments.transactions, store, _build_training_config(arguments), trainer
    )
    print(f"Published run {release.run}")


def _recommend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recommend from a stored model, for all users or for some."""
    paths = arguments.pair or ModelStore(spark, arguments.models).paths()
    only = (
        spark.createDataFrame([(user,) for user in arguments.user], "user_id bigint")
        if arguments.user
        else None
    )
    _write_or_show(recommend_stored(spark, *paths, arguments.k, only), arguments)


def _adopt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a model and user table that MLlib saved, and report which users' vectors agree with the model."""
    release = adopt(
        spark, arguments.model, arguments.users, ModelStore(spark, arguments.models)
    )
    _write_or_show(checked_users(release), arguments)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land all three topics, retrain, publish and recommend; then end."""
    zone = LandingZone(spark, arguments.landing)
    store = ModelStore(spark, arguments.models)
    _write_or_show(
        refresh(
            zone, _resolve_topics(arguments), store, _build_training_config(arguments)
        ),
        arguments,
    )


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest continuously, retrain at intervals and answer a folder of requests."""
    zone = LandingZone(spark, arguments.landing)
    store = ModelStore(spark, arguments.models)
    requests = stream_files(
        spark, arguments.requests, infer_format(arguments.requests), REQUEST_SCHEMA
    )
    options = {
        "settings": _build_training_config(arguments),
        "keep_runs": arguments.keep_runs,
    }
    with Service(
        zone,
        _resolve_topics(arguments),
        store,
        requests,
        arguments.responses,
        **options,
    ) as service:
        service.run(arguments.refreshes, timedelta(minutes=arguments.minutes))
        service.finish()


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep a table current from the user topic (profiles) or the transaction topic (all others)."""
    start = _STREAMING_JOBS[arguments.table]
    options = {"folder": arguments.folder, "every": arguments.every}
    if "model" in inspect.signature(start).parameters:
        if not arguments.model:
            raise SystemExit(f"follow {arguments.table} needs --model")
        options["model"] = load_model(spark, arguments.model)
    _write_or_show(
        start(
            open_topic(arguments.topic, arguments.batch_size).stream(spark), **options
        ).finish(),
        arguments,
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite landed transactions as clean Parquet by day."""
    compact_purchases(spark, arguments.transactions, arguments.target)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run any job on a shop folder."""
    _write_or_show(get_batch_jobs()[arguments.job](spark, arguments.data), arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _build_training_config(arguments: argparse.Namespace) -> SkipGram:
    return SkipGram(
        **{field.name: getattr(arguments, field.name) for field in fields(SkipGram)}
    )


def _resolve_topics(arguments: argparse.Namespace) -> dict[str, Topic]:
    return {
        name: open_topic(getattr(arguments, name), arguments.batch_size)
        for name in _ENTITIES
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemap", description="Product recommendations from purchase events."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        handler: Callable, *parents: argparse.ArgumentParser, **required: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__, parents=parents
        )
        added.set_defaults(handler=handler)
        for name, description in required.items():
            added.add_argument(f"--{name}", required=True, help=description)
        return added

    entity, batches, training, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    batches.add_argument(
        "--batch-size", type=int, help="most messages (Kafka) or files per batch"
    )
    pace = argparse.ArgumentParser(add_help=False, parents=[batches])
    entity.add_argument("entity", choices=_ENTITIES)
    pace.add_argument(
        "--every", help="keep running with this trigger interval, such as '10 seconds'"
    )
    for field in fields(SkipGram):
        training.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    output.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    models = "root of the published models"
    transactions = "landed transactions"
    everything = dict.fromkeys(_ENTITIES, _TOPIC_HELP) | {
        "landing": "root of the landed tables",
        "models": models,
    }

    command(
        _ingest,
        entity,
        pace,
        topic=_TOPIC_HELP,
        folder="the landed table",
        checkpoint="a folder outside it",
    )
    command(_publish, entity, topic=_TOPIC_HELP, records="the landed table")
    command(_compact, transactions=transactions, target="the compacted table")

    train = command(_train, training, transactions=transactions, models=models)
    train.add_argument("--trainer", choices=_TRAINERS, default=skipgram.TRAINER)

    recommend = command(_recommend, output)
    source = recommend.add_mutually_exclusive_group(required=True)
    source.add_argument("--models", help=models)
    source.add_argument(
        "--pair", nargs=2, metavar=("MODEL", "USERS"), help="a model and a user table"
    )
    recommend.add_argument(
        "-k", type=int, default=DEFAULT_TOP_K, help="products per user"
    )
    recommend.add_argument(
        "--user", type=int, action="append", help="only this user; may be repeated"
    )

    command(
        _adopt, output, model="the saved model", users="its user table", models=models
    )
    command(_refresh, batches, training, output, **everything)

    calls = {"requests": f"files of {REQUEST_SCHEMA}", "responses": "where to answer"}
    serve = command(_serve, batches, training, **everything, **calls)
    serve.add_argument(
        "--keep-runs",
        type=int,
        help="delete the runs it published, except this many of the newest",
    )
    serve.add_argument(
        "--minutes",
        type=float,
        default=REFRESH_EVERY / timedelta(minutes=1),
        help="between refreshes",
    )
    serve.add_argument("--refreshes", type=int, help="end after this many")

    follow = command(
        _follow,
        pace,
        output,
        topic=_TOPIC_HELP,
        folder="for the table and its checkpoint",
    )
    follow.add_argument("table", choices=_STREAMING_JOBS)
    follow.add_argument(
        "--model", help="a saved model; give the same one whenever the job is resumed"
    )

    run = command(_run, output, data="the shop folder")
    run.add_argument(
        "job",
        choices=sorted(get_batch_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    return parser

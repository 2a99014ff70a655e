"""Score, store, monitor and evaluate the sentiment of product reviews."""

import argparse
import inspect
import logging
import os
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.models.locations import open_model
from starsift.models.services import HttpService
from starsift.operators.inference import Scorer, with_predictions
from starsift.operators.remote import with_remote_predictions
from starsift.plans import catalog, learning, preparation
from starsift.plans.evaluation_run import STAGES, EvaluationConfig, EvaluationRun
from starsift.session import build_session
from starsift.sources.csv_files import read_review_files
from starsift.sources.databases import MongoDatabase, SqlDatabase
from starsift.sources.scans import spread
from starsift.sources.tables import save_table
from starsift.sources.topics import open_topic
from starsift.streaming import archive, monitors
from starsift.streaming.mirrors import mirror_to_mongo, mirror_to_sql
from starsift.streaming.redeliveries import start_deduplication
from starsift.streaming.scoring import Mirror, ScoringOutput, start_scoring


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


_FLAGS = {
    "--data-dir": dict(help="folder with the tables as <name>.parquet"),
    "--source": dict(help="review CSV file, or a folder of them"),
    "--reviews": dict(help="Parquet table of reviews"),
    "--texts": dict(help="Parquet table with a unique numeric id and a text"),
    "--word-forms": dict(help="Parquet table of stop words and lemmas"),
    "--topic": dict(help="kafka://<servers>/<name>, or a folder"),
    "--stream-output": dict(help="output folder of the scoring stream"),
    "--model": dict(
        help="table of word weights, onnx:<folder> or stage:<folder>/<name>/<stage>"
    ),
    "--scorer": dict(help="URL of a scoring service, or a model as for `run --model`"),
    "--output": dict(help="folder to write to"),
    "--save": dict(
        help="folder to save the result to as Parquet, instead of showing it"
    ),
    "--rows": dict(help="how many rows to show", type=int, default=50),
    "--limit": dict(help="how many events to publish, or rows to list", type=int),
    "--start": dict(
        help="start of the time range, in ISO form and by default UTC", type=_instant
    ),
    "--end": dict(
        help="end of the time range; by default the latest time", type=_instant
    ),
    "--checkpoint": dict(help="folder in which the stream records its progress"),
    "--follow": dict(help="keep running once caught up", action="store_true"),
    "--starting-offsets": dict(
        help="where a new Kafka stream starts", default="earliest"
    ),
    "--tasks": dict(
        help="spread each batch over this many tasks, for a slow model", type=int
    ),
    "--reload": dict(help="open the model again for each batch", action="store_true"),
    "--schema": dict(help="columns such as 'user_id string, label double'"),
    "--config": dict(help="TOML file with the fields of EvaluationConfig"),
    "--run-id": dict(help="name under which the run's records are saved"),
    "--stages": dict(help="run only these", nargs="+", choices=STAGES, default=STAGES),
}
_LIVE_MONITORS = {
    "sentiment": monitors.sentiment_per_minute,
    "accuracy": monitors.accuracy_windows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    arguments.command(
        SparkSession.getActiveSession() or build_session("starsift"), arguments
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job or report, and show or save its result."""
    job = catalog.jobs()[args.job]
    names = "output", "model", "start", "end", "limit"
    options = {
        name: value for name in names if (value := getattr(args, name)) is not None
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{unknown.pop()}")
    if args.model:
        options["model"] = open_model(spark, args.model)
    _save_or_show(job(spark, args.data_dir, **options), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish review CSV files to a topic as JSON events."""
    records = read_review_files(spark, args.source, numbered=True)
    preparation.publish(records, open_topic(args.topic), args.limit)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict the sentiment of each text of a table."""
    save_table(
        _load_scorer(spark, args.scorer)(spread(spark.read.parquet(args.reviews))),
        args.output,
    )


def _score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's events into the history, dead letters, live table and metrics."""
    messages = open_topic(args.topic, args.starting_offsets).stream(spark)
    if args.tasks:
        messages = messages.repartition(args.tasks)
    scorer = _load_scorer(spark, args.scorer)
    output = ScoringOutput(spark, args.output)
    if args.reload:
        scorer = partial(_score_with_fresh_model, spark, args.scorer)
    query = start_scoring(
        messages, scorer, output, args.checkpoint, args.follow, _mirrors_from_env()
    )
    query.awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the closed days of a stopped scoring stream, and list the folders no longer needed."""
    output = ScoringOutput(spark, args.stream_output)
    output.compact()
    for owner in (
        output.live_log,
        output.metrics_log,
        output.history,
        output.dead_letters,
    ):
        for folder in owner.table.unused_folders():
            print(folder)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic: its JSON objects as they are, or every message under a schema."""
    messages = open_topic(args.topic, args.starting_offsets).stream(spark)
    where = args.output, args.checkpoint, args.follow
    if args.schema:
        schema = StructType.fromDDL(args.schema)
        archive.start_typed_archive(messages, schema, *where).awaitTermination()
    else:
        archive.await_raw_archive(archive.start_raw_archive(messages, *where))


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Pass each review of a topic on once."""
    messages = open_topic(args.topic, args.starting_offsets).stream(spark)
    start_deduplication(
        messages, args.output, args.checkpoint, args.follow
    ).awaitTermination()


def _watch_products(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of each product's sentiment mix and newest verdict."""
    messages = open_topic(args.topic, args.starting_offsets).stream(spark)
    monitor = monitors.product_sentiment(messages, open_model(spark, args.model))
    _run_monitor(monitor, args)


def _watch_live(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the live table's sentiment per minute, or of its sliding accuracy."""
    monitor = _LIVE_MONITORS[args.what](
        ScoringOutput(spark, args.stream_output).live_stream()
    )
    _run_monitor(monitor, args)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate both scorers on review CSV files, and promote the model if it passes."""
    with open(args.config, "rb") as file:
        run = EvaluationRun(
            spark, EvaluationConfig(**tomllib.load(file), run_id=args.run_id)
        )
    run.run(args.stages)
    if STAGES[-1] in args.stages:
        run.summary().show()


def _submit(spark: SparkSession, args: Namespace) -> None:
    """Train both forests, label other texts and export numbered submissions."""
    reviews, texts = (
        spread(spark.read.parquet(path)) for path in (args.reviews, args.texts)
    )
    labels = learning.submit(
        reviews, texts, spark.read.parquet(args.word_forms), args.output
    )
    labels.select("feature_set", "positives").distinct().show()


def _run_monitor(monitor: monitors.Monitor, args: Namespace) -> None:
    monitor.start(args.output, args.checkpoint, args.follow).awaitTermination()
    _save_or_show(monitor.table(args.output).read(), args)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        save_table(result, args.save)
    else:
        result.show(args.rows, truncate=60)


def _load_scorer(spark: SparkSession, location: str) -> Scorer:
    if location.startswith(("http://", "https://")):
        return partial(with_remote_predictions, service=HttpService(location))
    return partial(with_predictions, model=open_model(spark, location))


def _score_with_fresh_model(
    spark: SparkSession, location: str, reviews: DataFrame
) -> DataFrame:
    return _load_scorer(spark, location)(reviews)


def _mirrors_from_env() -> list[Mirror]:
    """Database addresses hold passwords, so they come from the environment and not from flags."""
    mirrors = []
    if url := os.environ.get("STARSIFT_JDBC_URL"):
        mirrors.append(partial(mirror_to_sql, SqlDatabase(url)))
    if uri := os.environ.get("STARSIFT_MONGO_URI"):
        mirrors.append(partial(mirror_to_mongo, MongoDatabase(uri)))
    return mirrors


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for flag in required.split():
            sub.add_argument(flag, required=True, **_FLAGS[flag])
        for flag in optional.split():
            sub.add_argument(flag, **_FLAGS[flag])
        return sub

    result = "--save --rows"
    stream = "--output --checkpoint"
    from_topic = "--starting-offsets"
    run = add(_run, "--data-dir", f"--output --model --start --end --limit {result}")
    add(_publish, "--source --topic", "--limit")
    add(_score, "--reviews --scorer --output")
    add(
        _score_stream,
        f"--topic --scorer {stream}",
        f"--follow {from_topic} --tasks --reload",
    )
    add(_compact, "--stream-output")
    add(_archive, f"--topic {stream}", f"--follow {from_topic} --schema")
    add(_deduplicate, f"--topic {stream}", f"--follow {from_topic}")
    add(_watch_products, f"--topic --model {stream}", f"--follow {from_topic} {result}")
    watch_live = add(_watch_live, f"--stream-output {stream}", f"--follow {result}")
    add(_evaluate, "--config --run-id", "--stages")
    add(_submit, "--reviews --texts --word-forms --output")

    jobs = catalog.jobs()
    run.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    run.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    watch_live.add_argument("what", choices=_LIVE_MONITORS)
    return parser

"""Run a job of the movie rating service on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.files import MissingTableError
from reelwise.jobs import loading, promotion, publishing, training
from reelwise.jobs.dashboard import build_dashboard
from reelwise.jobs.reports import run_reports_from_files
from reelwise.operators.least_squares import refit, with_new_users
from reelwise.operators.merged import register_views
from reelwise.operators.training import AlsSettings
from reelwise.plans.registry import QUERIES
from reelwise.session import build_session
from reelwise.sources import text_files
from reelwise.sources.key_value import (
    ClientFactory,
    export_lists,
    recording_connector,
    redis_connector,
)
from reelwise.sources.keyed_tables import (
    open_current_ratings,
    open_recommendation_store,
)
from reelwise.sources.logs import AppendTable, quarantine, rating_log
from reelwise.sources.models import load_model, save_model
from reelwise.sources.topics import TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from reelwise.streaming import ingest, lists, monitors
from reelwise.streaming.model_error import daily_model_error, track_model_error

_MONITORS = {
    "health": monitors.INGEST_HEALTH,
    "values": monitors.RATING_VALUES,
    "movies": monitors.RATED_MOVIES,
    "activity": monitors.ACTIVITY,
}


def open_client(location: str) -> ClientFactory:
    """Return a Redis client factory for a Redis URL, or a recording one for a directory path."""
    is_redis = urlsplit(location).scheme in ("redis", "rediss", "unix")
    return redis_connector(location) if is_redis else recording_connector(location)


# Argument definitions shared by all commands. Arguments without a default are required.
_ARGUMENTS: dict[str, dict] = {
    "--movies": {"help": "the catalog: Parquet, or '::' text if the name ends in .dat"},
    "--ratings": {"help": "ratings: Parquet, or '::' text if the name ends in .dat"},
    "--movie-file": {"help": "the catalog as '::' text, a file or a folder of files"},
    "--rating-file": {"help": "the ratings as '::' text, a file or a folder of files"},
    "--submissions": {"help": "form submissions, as Parquet"},
    "--requests": {"help": "lookup requests, as Parquet"},
    "--posters": {"help": "cached replies of the poster service, as Parquet"},
    "--records": {"help": "store keys and payloads, as Parquet"},
    "--tables": {"help": "a folder that holds each table as <name>.parquet"},
    "--topic": {"help": "a folder, or kafka://host:port[,host:port][/topic]"},
    "--log": {"help": "the rating log's folder"},
    "--quarantine": {"help": "the folder for rejected messages"},
    "--current": {"help": "the folder of the table of current ratings"},
    "--model": {"help": "the model's folder"},
    "--store": {"help": "the list store's folder"},
    "--output": {"help": "the folder to write to"},
    "--checkpoint": {"help": "the folder in which the stream keeps its position"},
    "--redis-url": {"help": "such as redis://host:6379/0"},
    "--format": {"default": "parquet", "choices": ("parquet", "orc", "delta")},
    "--interval": {
        "default": None,
        "help": "such as '10 seconds'; without it, catch up and end",
    },
    "--name": {
        "default": None,
        "help": "makes the backfill happen once, however often it is run",
    },
    "--save": {
        "default": None,
        "help": "a new Parquet folder for the result; else it is shown",
    },
    "--rank": {
        "default": AlsSettings.rank,
        "type": int,
        "help": "the length of the vectors",
    },
    "--iterations": {
        "default": AlsSettings.iterations,
        "type": int,
        "help": "of least squares",
    },
    "--reg-param": {
        "default": AlsSettings.reg_param,
        "type": float,
        "help": "the regularisation",
    },
    "--seed": {
        "default": AlsSettings.seed,
        "type": int,
        "help": "for the split and the start",
    },
    "--ranks": {"default": training.RANKS, "type": int, "nargs": "+", "help": "to try"},
    "--reg-params": {
        "default": training.REG_PARAMS,
        "type": float,
        "nargs": "+",
        "help": "to try",
    },
    "--top": {"default": 10, "type": int, "help": "the length of a list"},
    "--recall": {
        "default": 1.0,
        "type": float,
        "help": "below 1, trade exact lists for speed",
    },
    "--send-to": {
        "default": None,
        "type": open_client,
        "help": "also send changed lists to redis://host:port/db, or record them in a folder",
    },
    "--genre": {"default": None, "help": "instead of Action, where a genre applies"},
    "--n": {
        "default": None,
        "type": int,
        "help": "the length of a top list, where there is one",
    },
    "--user": {"default": None, "type": int, "help": "the user, for a query about one"},
    "user": {"type": int, "help": "the user's id"},
    "figures": {"choices": _MONITORS},
    "statement": {"help": "a query over the views movies, ratings and merged"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "see 'reelwise queries'",
    },
}

_TRAINING_OPTIONS = "--rank --iterations --reg-param --seed"

_Job = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[_Job, list[str]]] = {}


def _register_command(usage: str) -> Callable[[_Job], _Job]:
    """Register a job as a subcommand. ``usage`` is the command name followed by its arguments."""

    def register(job: _Job) -> _Job:
        name, *arguments = usage.split()
        _COMMANDS[name] = job, arguments
        return job

    return register


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return AppendTable(spark, path, schema).read()


def _movies(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.movies.endswith(".dat"):
        return text_files.read_movies(spark, args.movies)
    return _read_parquet(spark, args.movies, schemas.MOVIES)


def _read_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.ratings.endswith(".dat"):
        return text_files.read_ratings(spark, args.ratings)
    return _read_parquet(spark, args.ratings, schemas.RATINGS)


def _open_rating_log(spark: SparkSession, args: Namespace) -> AppendTable:
    return rating_log(spark, args.log, args.format)


def _settings(args: Namespace) -> AlsSettings:
    return AlsSettings(args.rank, args.iterations, args.reg_param, args.seed)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for a ``kafka://`` URL, or a file-based topic for a directory path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/") or TOPIC_NAME)
    return FolderTopic(spark, location)


def _get_provided_args(args: Namespace, *names: str) -> dict[str, object]:
    return {name: vars(args)[name] for name in names if vars(args)[name] is not None}


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


@_register_command("reports --movie-file --rating-file --output")
def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the nine batch reports as JSON files."""
    print(
        "\n".join(
            run_reports_from_files(
                spark, args.movie_file, args.rating_file, args.output
            )
        )
    )


@_register_command("dashboard --movies --ratings --output")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute and store the data of the nine dashboard views."""
    row_counts = build_dashboard(
        _movies(spark, args), _read_ratings(spark, args), args.output
    )
    row_counts.orderBy("view", "dataset").show(truncate=False)


@_register_command("sql statement --movies --ratings --save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run your own SQL over the catalog, the ratings and their join."""
    register_views(_movies(spark, args), _read_ratings(spark, args))
    _save_or_show(spark.sql(args.statement), args)


@_register_command("query query --tables --genre --n --user --save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = QUERIES[args.query]
    query_kwargs = _get_provided_args(args, "genre", "n", "user")
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        sys.exit(f"reelwise query: {args.query} takes no --{min(unsupported_args)}")
    _save_or_show(query(spark, args.tables, **query_kwargs), args)


@_register_command("submit --submissions --movies --topic")
def _submit(spark: SparkSession, args: Namespace) -> None:
    """Check a batch of form submissions and publish the valid ones to the topic."""
    submissions = _read_parquet(spark, args.submissions, schemas.SUBMISSIONS)
    loading.submit_ratings(
        submissions, _movies(spark, args), open_topic(spark, args.topic)
    )


@_register_command("forward --submissions --movies --topic --checkpoint --interval")
def _forward(spark: SparkSession, args: Namespace) -> None:
    """Publish valid form submissions to the topic as their files arrive."""
    submissions = AppendTable(
        spark, args.submissions, schemas.SUBMISSIONS
    ).read_stream()
    movies = _movies(spark, args)
    topic = open_topic(spark, args.topic)
    query = ingest.forward_submissions(
        submissions, movies, topic, args.checkpoint, args.interval
    )
    query.awaitTermination()


@_register_command("replay --ratings --topic")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish earlier ratings to the topic."""
    loading.replay_ratings(_read_ratings(spark, args), open_topic(spark, args.topic))


@_register_command("ingest --topic --log --quarantine --checkpoint --interval --format")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's valid messages to the log and set the others aside."""
    quarantine_table = quarantine(spark, args.quarantine, args.format)
    ingest.ingest_ratings(
        open_topic(spark, args.topic),
        _open_rating_log(spark, args),
        quarantine_table,
        args.checkpoint,
        args.interval,
    ).awaitTermination()


@_register_command("backfill --ratings --log --name --format")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Append earlier ratings straight to the log."""
    loading.backfill_log(
        _read_ratings(spark, args), _open_rating_log(spark, args), args.name
    )


@_register_command("merge --ratings --current")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge ratings into the table of current ratings, and count what changed."""
    merged = loading.merge_ratings(
        _read_ratings(spark, args), open_current_ratings(spark, args.current)
    )
    merged.groupBy("outcome").count().show()


@_register_command("track --topic --current --checkpoint --interval")
def _track(spark: SparkSession, args: Namespace) -> None:
    """Keep the table of current ratings up to date from the topic."""
    topic = open_topic(spark, args.topic)
    table = open_current_ratings(spark, args.current)
    ingest.track_current_ratings(
        topic, table, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command("monitor figures --topic --output --checkpoint --interval")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of running figures over the topic, and show its totals or last rows."""
    monitor = _MONITORS[args.figures]
    topic = open_topic(spark, args.topic)
    monitor.start(topic, args.output, args.checkpoint, args.interval).awaitTermination()
    if monitor.summarize:
        monitors.read_summary(spark, args.output).show()
    else:
        monitor.table(spark, args.output).read().orderBy(
            *monitor.keys, ascending=False
        ).show()


@_register_command(
    "monitor-top --topic --movies --output --checkpoint --interval --genre --n"
)
def _monitor_top(spark: SparkSession, args: Namespace) -> None:
    """Keep a live list of a genre's best-rated titles, and show it."""
    monitor = monitors.build_top_rated_monitor(
        _movies(spark, args), **_get_provided_args(args, "genre", "n")
    )
    topic = open_topic(spark, args.topic)
    monitor.start(topic, args.output, args.checkpoint, args.interval).awaitTermination()
    monitors.read_summary(spark, args.output).orderBy("place").show(
        args.n or 10, truncate=60
    )


@_register_command("monitor-model --topic --model --output --checkpoint --interval")
def _monitor_model(spark: SparkSession, args: Namespace) -> None:
    """Track a saved model's daily error on incoming ratings, and show the latest days."""
    topic = open_topic(spark, args.topic)
    model = load_model(spark, args.model)
    track_model_error(
        topic, model, args.output, args.checkpoint, args.interval
    ).awaitTermination()
    daily_model_error(spark, args.output).orderBy("day_start", ascending=False).show()


@_register_command(
    f"train --log --model --store {_TRAINING_OPTIONS} --top --send-to --format"
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train on the log, print the held-out error, save the model and publish its lists."""
    log = _open_rating_log(spark, args)
    store = open_recommendation_store(spark, args.store)
    metrics = training.train_and_publish(
        log, args.model, store, _settings(args), args.top, args.send_to
    )
    print(json.dumps(metrics))


@_register_command(f"promote --log --model {_TRAINING_OPTIONS} --format")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain, and replace the saved model only if that predicts the newest ratings better."""
    outcome = promotion.retrain_and_promote(
        _open_rating_log(spark, args).read(), args.model, _settings(args)
    )
    print(json.dumps(outcome.first().asDict()))


@_register_command("tune --log --model --ranks --reg-params --format")
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Compare ranks and regularisations on held-out ratings, and save the best model."""
    training.tune(
        _open_rating_log(spark, args).read(), args.model, args.ranks, args.reg_params
    ).show(1000)


@_register_command("refit --log --model --iterations --reg-param --format")
def _refit(spark: SparkSession, args: Namespace) -> None:
    """Retrain a saved model on the whole log, starting from its own movie vectors."""
    cleaned = training.materialize_cleaned_ratings(_open_rating_log(spark, args).read())
    model = load_model(spark, args.model)
    save_model(
        refit(cleaned, model.movies, args.iterations, args.reg_param), args.model
    )


@_register_command("fold-in --log --model --reg-param --format")
def _fold_in(spark: SparkSession, args: Namespace) -> None:
    """Add the log's new users to a saved model, without retraining."""
    ratings = _open_rating_log(spark, args).read()
    model = load_model(spark, args.model)
    save_model(with_new_users(ratings, model, args.reg_param), args.model)


@_register_command("publish --log --model --store --top --recall --send-to --format")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish fresh lists from a saved model, without training."""
    model = load_model(spark, args.model)
    store = open_recommendation_store(spark, args.store)
    ratings = _open_rating_log(spark, args).read()
    publishing.publish_recommendations(
        model, ratings, store, args.top, args.recall, args.send_to
    )


@_register_command("drop-rated --topic --store --checkpoint --interval --send-to")
def _drop_rated(spark: SparkSession, args: Namespace) -> None:
    """Take movies off users' stored lists as they rate them."""
    topic = open_topic(spark, args.topic)
    store = open_recommendation_store(spark, args.store)
    query = lists.drop_rated_from_lists(
        topic, store, args.checkpoint, args.interval, args.send_to
    )
    query.awaitTermination()


@_register_command(
    "sync --log --model --topic --store --checkpoint --interval --top --recall --send-to --format"
)
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Publish fresh lists, and then take movies off them as users rate those."""
    _publish(spark, args)
    _drop_rated(spark, args)


@_register_command(
    "refresh --topic --log --model --store --checkpoint --interval --top --send-to --format"
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute users' lists from a saved model as they rate."""
    lists.refresh_lists(
        open_topic(spark, args.topic),
        load_model(spark, args.model),
        _open_rating_log(spark, args).read(),
        open_recommendation_store(spark, args.store),
        args.checkpoint,
        args.interval,
        args.top,
        args.send_to,
    ).awaitTermination()


@_register_command("import-lists --records --store")
def _import_lists(spark: SparkSession, args: Namespace) -> None:
    """Put existing records into the list store."""
    open_recommendation_store(spark, args.store).upsert(
        _read_parquet(spark, args.records, schemas.STORED_LISTS)
    )


@_register_command("repair --store --log --top --format")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Cut overgrown lists down to their best distinct unrated movies."""
    publishing.repair_store(
        open_recommendation_store(spark, args.store),
        _open_rating_log(spark, args).read(),
        args.top,
    )


@_register_command("export --store --redis-url")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy the list store to Redis."""
    export_lists(
        open_recommendation_store(spark, args.store).read(),
        redis_connector(args.redis_url),
    )


@_register_command("lookup user --store --save")
def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Show one user's stored list."""
    _save_or_show(
        publishing.lookup_user(open_recommendation_store(spark, args.store), args.user),
        args,
    )


@_register_command("serve --requests --store --movies --posters --save")
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Answer lookup requests with recommended titles and their posters."""
    responses = publishing.serve(
        _read_parquet(spark, args.requests, schemas.LOOKUP_REQUESTS),
        open_recommendation_store(spark, args.store),
        _movies(spark, args),
        _read_parquet(spark, args.posters, schemas.POSTER_RESPONSES),
    )
    _save_or_show(responses, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="reelwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "queries", help="List the ready-made queries and what they give."
    )
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            kwargs = _ARGUMENTS[argument]
            if argument.startswith("--"):
                kwargs = {"required": "default" not in kwargs, **kwargs}
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return 0
    try:
        args.job(build_session(f"reelwise {args.command}"), args)
    except MissingTableError as error:
        print(f"reelwise {args.command}: {error}", file=sys.stderr)
        return 1
    return 0

"""CLI commands for rating model training, scoring and reporting, and for film graph queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clickreel.cli.parser import (
    Commands,
    open_existing_store,
    listed,
    create_request_df,
    out_option,
    store_option,
)
from clickreel.graph.costars import answer_name_requests
from clickreel.jobs import films, graph_load
from clickreel.jobs.film_batch import FilmInputs, run_film_batch
from clickreel.jobs.graph_questions import QUESTIONS
from clickreel.plans import inputs
from clickreel.recommender.model import DEFAULT_SETTINGS, AlsSettings, RatingModel
from clickreel.sinks.exports import ExportFormat
from clickreel.sources.dataset import read_table
from clickreel.sources.text_files import read_lines
from clickreel.storage.files import fingerprint
from clickreel.storage.store import Store

log = logging.getLogger(__name__)

FILM_FILES = ("catalog", "canonical", "ratings", "pairs")
NAME_REQUESTS = "request_id bigint, actor_name string, excluded_name string"


def film_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the full film batch pipeline."""
    patterns = [f"{args.input}/{name}*" for name in FILM_FILES]
    tables = ("movies", "rated_edges")
    source_id = fingerprint(
        spark, *patterns, *[f"{args.graph}/{name}.parquet" for name in tables]
    )
    text_dfs = [read_lines(spark, pattern) for pattern in patterns]
    graph_dfs = [read_table(spark, args.graph, name) for name in tables]
    store = Store(spark, args.store, source_id)
    return run_film_batch(store, FilmInputs(*text_dfs, *graph_dfs), _settings(args))


def train(spark: SparkSession, args: Namespace) -> None:
    """Load a ratings file idempotently, retrain on all training ratings and publish the model."""
    store = Store(spark, args.store, fingerprint(spark, args.ratings))
    store.apply(
        f"ratings from {args.ratings}",
        films.add_ratings,
        read_lines(spark, args.ratings),
    )
    store.refresh(films.train_model, settings=_settings(args))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a file of user-item pairs with the saved model and export the predictions."""
    store = open_existing_store(spark, args)
    lines = read_lines(spark, args.pairs)
    model = RatingModel.load(store)
    store.refresh(films.score_pairs, model, lines, not args.item_first, args.format)
    export_path = store.note(films.PREDICTION_EXPORT)
    unscored_count = store.note("unscored_pairs")
    log.info(
        "predictions are in %s; %d pairs have an unknown id",
        export_path,
        unscored_count,
    )


def user_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the saved model's top ten films and a sample of ratings for each given user."""
    users = listed(spark, "user_id", args.user, args.users)
    report_store = Store(spark, f"{args.store}/{films.USER_REPORTS}")
    report_store.refresh(films.report_on_users, open_existing_store(spark, args), users)
    paths = [
        report_store.note(key)
        for key in (films.RECOMMENDATION_EXPORT, films.RATING_SAMPLE_EXPORT)
    ]
    log.info("the lists are in %s and the samples in %s", *paths)
    return films.user_reports(report_store).orderBy("user_id", "section", "place")


def import_films(spark: SparkSession, args: Namespace) -> None:
    """Import a graph's films, people and credits alongside the edges loaded by film-batch."""
    Store(spark, args.store).refresh(
        graph_load.import_films, inputs.graph(spark, args.graph)
    )


def ask_graph(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the stored graph, including any loaded predictions."""
    query_fn = QUESTIONS[args.question]
    graph = graph_load.read_stored_graph(open_existing_store(spark, args))
    if args.person is None:
        return query_fn(graph)
    if "name" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"clickreel: {args.question} does not take --person")
    return query_fn(graph, name=args.person)


def films_without(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the films that feature one named actor but not another."""
    if args.actors:
        requests = create_request_df(
            spark, actor_name=args.actors[0], excluded_name=args.actors[1]
        )
    else:
        requests = spark.read.csv(
            args.requests, NAME_REQUESTS, escape='"', mode="FAILFAST"
        )
    return answer_name_requests(inputs.graph(spark, args.graph), requests)


def register(commands: Commands) -> None:
    """Register the film subcommands."""
    subparser = commands.add(film_batch, store_option, _graph, _model, out_option)
    subparser.add_argument(
        "--input", required=True, help=f"folder of {'*, '.join(FILM_FILES)}*"
    )
    commands.add(train, store_option, _model).add_argument("--ratings", required=True)

    subparser = commands.add(score, store_option)
    subparser.add_argument("--pairs", required=True)
    subparser.add_argument(
        "--item-first", action="store_true", help="lines are item,user"
    )
    subparser.add_argument("--format", choices=get_args(ExportFormat), default="text")

    subparser = commands.add(user_report, store_option, out_option)
    user_group = subparser.add_mutually_exclusive_group(required=True)
    user_group.add_argument("--user", type=int, nargs="+", help="user ids")
    user_group.add_argument("--users", help="Parquet table with a user_id column")

    commands.add(import_films, store_option, _graph)
    subparser = commands.add(ask_graph, store_option, out_option)
    subparser.add_argument(
        "question", choices=QUESTIONS, metavar="question", help="%(choices)s"
    )
    subparser.add_argument(
        "--person", help="limit the answer to the people of this name"
    )

    subparser = commands.add(films_without, _graph, out_option)
    request_group = subparser.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--actors", nargs=2, metavar=("ACTOR", "EXCLUDED"))
    request_group.add_argument(
        "--requests", help="CSV file of request id, actor and excluded actor"
    )


def _graph(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--graph", required=True, help="folder of the graph's Parquet tables"
    )


def _model(parser: ArgumentParser) -> None:
    parser.add_argument("--rank", type=int, default=DEFAULT_SETTINGS.rank)
    parser.add_argument("--iterations", type=int, default=DEFAULT_SETTINGS.iterations)
    parser.add_argument(
        "--regularisation", type=float, default=DEFAULT_SETTINGS.regularisation
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)


def _settings(args: Namespace) -> AlsSettings:
    return AlsSettings(args.rank, args.iterations, args.regularisation, args.seed)

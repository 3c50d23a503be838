"""Clickstream and film-recommendation jobs on Spark."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickreel.cli import films, pages
from clickreel.cli.parser import Commands, out_option
from clickreel.plans.registry import all_queries


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and write its result to ``--out`` or show the first rows."""
    commands = Commands("clickreel", __doc__)
    pages.register(commands)
    films.register(commands)
    subparser = commands.add(query, out_option)
    subparser.add_argument(
        "query", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    subparser.add_argument(
        "--store", help="folder for the tables that the query writes"
    )
    subparser.add_argument(
        "--person", help="limit a graph query to the people of this name"
    )
    subparser.add_argument(
        "--centre", type=int, help="the actor from whom separation is measured"
    )
    commands.run(argv, spark)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a registered query against a dataset directory."""
    query_fn = all_queries()[args.query]
    cli_options = {"out": args.store, "name": args.person, "centre": args.centre}
    query_kwargs = {
        key: value for key, value in cli_options.items() if value is not None
    }
    if not query_kwargs.keys() <= inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"clickreel: {args.query} does not take all of these options")
    return query_fn(spark, args.data, **query_kwargs)

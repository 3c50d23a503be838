"""Subcommand registry for ``(spark, args)`` handlers, and shared CLI options."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from clickreel.session import build_session
from clickreel.storage.store import ChangedLoadError, Store

Command = Callable[[SparkSession, Namespace], DataFrame | None]

PREVIEW_ROWS = 50


class Commands:
    """Registry of subcommands, each taking its name and help text from its handler function."""

    def __init__(self, program: str, description: str) -> None:
        self._parser = ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="command")

    def add(
        self, handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        """Register a subcommand with shared options and return its parser for adding more."""
        name = handler.__name__.replace("_", "-")
        subparser = self._commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, out=None)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    def run(self, argv: Sequence[str] | None, spark: SparkSession | None) -> None:
        """Run the chosen command, and write its result to ``--out`` or show the first rows."""
        args = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("clickreel").setLevel(logging.INFO)
        try:
            result = args.run(spark or build_session(), args)
        except ChangedLoadError as error:
            raise SystemExit(f"clickreel: {error}") from error
        if result is not None and args.out:
            result.write.parquet(args.out)
        elif result is not None:
            result.show(PREVIEW_ROWS, truncate=False)


def store_option(parser: ArgumentParser) -> None:
    """Add the ``--store`` option."""
    parser.add_argument("--store", required=True, help="folder of the stored tables")


def out_option(parser: ArgumentParser) -> None:
    """Add the ``--out`` option."""
    parser.add_argument("--out", help="new folder for the whole result as Parquet")


def open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store at ``--store``, exiting with an error if it has no commits."""
    store = Store(spark, args.store)
    if store.snapshot().number == 0:
        raise SystemExit(f"clickreel: nothing has been stored in {args.store}")
    return store


def create_request_df(spark: SparkSession, **fields: object) -> DataFrame:
    """Create a single-row DataFrame with a ``request_id`` and the given fields."""
    columns = [lit(value).alias(name) for name, value in fields.items()]
    return spark.range(1).select(col("id").alias("request_id"), *columns)


def listed(
    spark: SparkSession, column: str, values: list | None, path: str | None
) -> DataFrame:
    """Return a single-column DataFrame from ``values``, falling back to a Parquet table."""
    if values:
        return spark.range(1).select(explode(lit(values)).alias(column))
    return spark.read.parquet(path).select(column)

"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickreel.session import is_local
from clickreel.storage.files import TemporaryFolder

log = logging.getLogger(__name__)

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickreel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for output that persists after the application exits."""
    path = f"{get_shared_folder(spark)}/clickreel/{name}-{uuid4().hex}"
    log.info("no output folder was given, so results go to %s", path)
    return path


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing scope or the application exits."""
    parent = _scoped_folder.get() or _application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent.path}/{uuid4().hex}"


@cache
def _application_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{shared}/clickreel")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit to limit storage use in long-running jobs."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/clickreel")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Like ``checkpoint()``, this truncates lineage. It also gives downstream plans accurate size
    statistics and column pruning. Pass ``spark`` to read the result in a different session.
    """
    spark = spark or df.sparkSession
    path = new_temporary_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and compute the given aggregates in the same pass."""
    observation = Observation()
    metrics = {f"value_{n}": aggregate for n, aggregate in enumerate(aggregates)}
    table = materialize(
        df.observe(observation, *[a.alias(name) for name, a in metrics.items()]), spark
    )
    return table, [observation.get[name] for name in metrics]


def materialize_with_count(
    df: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    table, (count,) = materialize_with_metrics(df, F.count("*"), spark=spark)
    return table, count

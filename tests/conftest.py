"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickreel.plans.registry import all_queries
from clickreel.storage.store import Store
from tests import datasets
from tests.support import QueryRun


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""

    def create_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Map dataset names to directories: two provided scale factors and two generated datasets."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(data_root / "sf0.001"),
        "sf0.01": str(data_root / "sf0.01"),
        "awkward": datasets.write(
            tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
        ),
        "empty": datasets.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def module_runs(request, spark, data_dirs, tmp_path_factory):
    """Submit the queries marked on the module's selected tests to a thread pool.

    Spark scheduling overhead dominates on small data, so running them concurrently saves minutes.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    selected_runs = dict.fromkeys(
        mark.args for item in tests for mark in item.iter_markers("query")
    )
    queries = all_queries()
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(
            QueryRun.of,
            spark,
            queries[name],
            data_dirs[dataset],
            str(tmp_path_factory.mktemp(name)),
        )
        for name, dataset in selected_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, module_runs):
    """Return the completed run for the test's ``query(name, dataset)`` marker."""
    return module_runs[request.node.get_closest_marker("query").args].result()

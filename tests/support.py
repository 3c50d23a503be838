"""Test helpers for running queries and comparing their results."""

import inspect
import json
import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa

from clickreel.sources.dataset import SCHEMAS
from clickreel.storage.store import Store

START = datetime(2024, 2, 29, 23, 0, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def timestamp_string_at(seconds):
    return timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%S")


def epoch_ms_at(seconds):
    return START_MS + seconds * 1000


def make_view_record(client_id, seconds, page, topic="news"):
    url = {"topic": topic, "page": page}
    return {
        "client_id": client_id,
        "timestamp": timestamp_string_at(seconds),
        "url": url,
    }


def payload(client_id, seconds, page, topic="news"):
    return json.dumps(make_view_record(client_id, seconds, page, topic))


def rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def table_rows(table):
    return sort_rows(zip(*table.to_pydict().values(), strict=True))


def assert_same_rows(actual, expected):
    """Assert that rows match in order, allowing for floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_values_match, got, wanted)) and len(got) == len(wanted), (
            got,
            wanted,
        )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@dataclass
class QueryRun:
    """A query's collected result, executed plan, input dataset and output store."""

    table: pa.Table
    plan: str
    data_dir: str
    store: Store

    @classmethod
    def of(cls, spark, query, data_dir, output_dir):
        options = (
            {"out": output_dir} if "out" in inspect.signature(query).parameters else {}
        )
        result_df = query(spark, data_dir, **options)
        table = result_df.toArrow()
        return cls(table, executed_plan(result_df), data_dir, Store(spark, output_dir))

    def sql(self, statement):
        """Run DuckDB SQL on the dataset's tables, exposing the query result as ``result``."""
        with duckdb.connect() as connection:
            connection.register("result", self.table)
            for name in SCHEMAS:
                connection.read_parquet(f"{self.data_dir}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(statement).to_arrow_table()

    def value(self, statement):
        return self.sql(statement)[0][0].as_py()

    def assert_equals(self, expected_sql, actual_sql="FROM result"):
        """Assert that the result, or a query on it, has the schema and rows of ``expected_sql``."""
        actual, expected = (
            self.sql(f"FROM ({s}) ORDER BY ALL") for s in (actual_sql, expected_sql)
        )
        assert actual.schema == expected.schema
        assert_same_rows(
            *(
                list(zip(*t.to_pydict().values(), strict=True))
                for t in (actual, expected)
            )
        )


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

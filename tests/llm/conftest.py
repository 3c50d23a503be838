"""Fixtures for small synthetic corpora and the provided test corpus."""

import pyarrow.parquet as pq
import pytest

from clickreel.llm import frames
from clickreel.session import overridden

# Names the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "key KEY_ size row unit part rank place fingerprint first group found spans cell tokens rate "
    "draw copy calibrated cut line line_no digest turn id vector partition capture sha1 payload "
    "label_rows toxic score"
).split()


@pytest.fixture
def docs(frame):
    """Return a factory that builds documents from (doc_id, text) rows or texts numbered from 0."""

    def create_docs(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return frame(rows_with_ids, "doc_id bigint, text string")

    return create_docs


@pytest.fixture
def with_clashes():
    """Return a function that adds columns colliding with the operators' intermediate columns."""
    return lambda df: df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS]
    )


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test with both broadcast joins (small corpus) and shuffle joins (large corpus)."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_dirs):
    return data_dirs["sf0.01"]


@pytest.fixture(scope="session")
def supplied(corpus_dir):
    """Return a function that reads a corpus table column into a dict keyed by the first column."""

    def read_column(table, column):
        arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet")
        return dict(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )

    return read_column

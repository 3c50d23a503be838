"""Test that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from clickreel.operators import sketches
from clickreel.plans import graph_sql, reports_sql, streams_sql
from tests.support import rows, table_rows

DATASETS = ("awkward", "sf0.01")


def make_query_params(name, *values):
    return [
        pytest.param(
            *values, id=f"{name}-{dataset}", marks=pytest.mark.query(name, dataset)
        )
        for dataset in DATASETS
    ]


@pytest.mark.parametrize(
    ("exact", "estimated"),
    make_query_params("approx_unique_visitors", streams_sql.EXACT_ARRIVAL_VISITORS, 1)
    + make_query_params("approx_topic_reach", reports_sql.EXACT_TOPIC_REACH, 2)
    + make_query_params("approx_actor_audience", graph_sql.EXACT_ACTOR_AUDIENCE, 1),
)
def test_distinct_counts(run, exact, estimated):
    for actual, expected in zip(
        table_rows(run.table), table_rows(run.sql(exact)), strict=True
    ):
        assert actual[:-estimated] == expected[:-estimated]
        assert actual[-estimated:] == pytest.approx(expected[-estimated:], rel=0.05)


@pytest.mark.parametrize(
    "exact", make_query_params("approx_topic_overlap", reports_sql.EXACT_TOPIC_OVERLAP)
)
def test_topic_overlap(run, exact):
    for actual, expected in zip(
        table_rows(run.table), table_rows(run.sql(exact)), strict=True
    ):
        assert actual[:2] == expected[:2] and 0 <= actual[2] <= actual[3]
        assert actual[2:] == pytest.approx(expected[2:], abs=0.05 * expected[3])


@pytest.mark.parametrize(
    "exact", make_query_params("approx_heavy_hitters", reports_sql.EXACT_VIEW_COUNTS)
)
def test_heavy_hitters(run, exact):
    actual, expected = (
        {row[:3]: row[3] for row in table_rows(t)} for t in (run.table, run.sql(exact))
    )
    total = sum(expected.values()) / 2
    assert actual.keys() >= {
        entity for entity, views in expected.items() if views >= 0.001 * total
    }
    for entity, views in actual.items():
        assert (
            expected[entity] >= 0.0008 * total
            and abs(views - expected[entity]) <= 0.0002 * total
        )


@pytest.mark.parametrize(
    "exact",
    make_query_params("approx_arrival_delays", reports_sql.EXACT_ARRIVAL_DELAYS),
)
def test_delay_percentiles(run, exact):
    groups = table_rows(run.sql(exact))
    for actual, (*group_key, delays) in zip(table_rows(run.table), groups, strict=True):
        assert actual[:3] == (*group_key, len(delays))
        for quantile, delay in zip((0.5, 0.95, 0.99), actual[3:], strict=True):
            assert delay in delays
            assert bisect_left(delays, delay) <= (quantile + 0.005) * len(delays)
            assert bisect_right(delays, delay) >= (quantile - 0.005) * len(delays)


@pytest.fixture
def crowd(spark):
    """Return page views with a few heavy hitters and cardinality above any sketch's capacity."""
    row_id = col("id")
    default_client_id = (row_id % 450_000).cast("string")
    return spark.range(600_000, numPartitions=12).select(
        when(row_id % 1_000 == 0, "é:😀")
        .otherwise(default_client_id)
        .alias("client_id"),
        lit(0).cast("bigint").alias("event_ms"),
        when(row_id < 300_000, "a").otherwise("b").alias("topic"),
        when(row_id % 3 == 0, "front").otherwise(row_id.cast("string")).alias("page"),
    )


def test_sketches_stay_accurate_at_high_cardinality(crowd):
    ((_, _, intersection_size, union_size),) = rows(sketches.topic_overlap(crowd))
    assert (intersection_size, union_size) == pytest.approx(
        (150_000, 450_000), abs=0.03 * 450_000
    )
    reach = rows(sketches.topic_reach(sketches.sketch_topic_hours(crowd)), "visitors")
    assert [visitors for (visitors,) in reach] == pytest.approx([300_000] * 2, rel=0.03)


def test_heavy_hitters_include_client_exactly_at_threshold(crowd):
    assert rows(sketches.heavy_hitters(crowd)) == [
        ("client", "", "é:😀", pytest.approx(600, abs=120)),
        ("page", "a", "front", pytest.approx(100_000, abs=120)),
        ("page", "b", "front", pytest.approx(100_000, abs=120)),
    ]

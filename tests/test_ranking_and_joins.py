"""Tests for ranking and join operators that spread hot keys and large groups across tasks."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from clickreel.operators import ranking
from clickreel.operators.joins import lookup_join, with_group_size
from clickreel.operators.ranking import (
    number_rows,
    with_running_total,
    top_k,
    with_next_value,
)
from clickreel.session import overridden
from tests.support import executed_plan, rows

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def groups():
    rng = random.Random(1)
    sizes = {"hot": 2_500, "a": 1, "m": 40, "z": 300}
    return {
        name: sorted(rng.sample(range(9_999), n), reverse=True)
        for name, n in sizes.items()
    }


@pytest.fixture
def values(frame, groups):
    records = [(name, value) for name in groups for value in groups[name]]
    return frame(
        random.Random(2).sample(records, len(records)), "name string, value int"
    )


def expected_top_k(groups, k=None):
    return sorted(
        (name, v, n) for name in groups for n, v in enumerate(groups[name][:k], 1)
    )


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(
    spark, values, groups
):
    with overridden(spark, NO_COALESCING_CONF):
        assert rows(
            number_rows(values, ["name"], [desc("value")], "n")
        ) == expected_top_k(groups)


@pytest.mark.parametrize("k", [0, 3, 2_000])
def test_top_k_handles_zero_small_and_large_k(spark, values, groups, k):
    with overridden(spark, NO_COALESCING_CONF):
        assert rows(top_k(values, ["name"], [desc("value")], k)) == expected_top_k(
            groups, k
        )


def test_next_value_crosses_partition_boundaries(spark, values, groups):
    expected = [
        (name, *pair) for name in groups for pair in pairwise(sorted(groups[name]))
    ]
    with overridden(spark, NO_COALESCING_CONF):
        assert rows(with_next_value(values, "name", "value", "next")) == sorted(
            expected
        )


def test_small_top_k_applies_group_limit_before_shuffle(values):
    plan = executed_plan(top_k(values, ["name"], ["value"], 3))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_running_total_accumulates_across_partitions(spark):
    totals_df = with_running_total(
        spark.range(50), ["id"], floor(col("id") / 7), col("id"), "total"
    )
    assert rows(totals_df) == [(n, n * (n + 1) // 2) for n in range(50)]


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    facts_df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = facts_df.groupBy("key").count()
    with overridden(spark, SKEW_JOIN_CONF):
        plain_join_df, lookup_join_df = (
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
            for joined_df in (
                facts_df.join(counts_df, "key"),
                lookup_join(facts_df, counts_df, "key"),
            )
        )
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
    assert "skew=true" in executed_plan(
        lookup_join_df
    ) and "skew=true" not in executed_plan(plain_join_df)


def test_group_sizes(frame):
    members_df = frame([(1, "a"), (2, "a"), (3, "b")], "id int, team string")
    assert rows(with_group_size(members_df, "team", "size")) == [
        (1, "a", 2),
        (2, "a", 2),
        (3, "b", 1),
    ]


def test_only_groups_with_large_limits_use_distributed_row_numbering(
    spark, frame, monkeypatch
):
    def number_rows_spy(df, *args, original=ranking.number_rows):
        numbered_groups.extend(rows(df.select("g").distinct()))
        return original(df, *args)

    numbered_groups = []
    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    input_df = spark.range(8_000).selectExpr("id % 4 AS g", "id")
    limits_df = frame([(0, 2), (1, 3), (2, 1_500)], "g bigint, k int")
    actual = rows(
        ranking.top_k_with_group_limits(input_df, limits_df, ["id"]), "g", "place", "id"
    )
    assert actual == [
        (g, n + 1, g + 4 * n) for g, k in rows(limits_df) for n in range(k)
    ]
    assert numbered_groups == [(2,)]

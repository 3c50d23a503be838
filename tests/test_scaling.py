"""Check shuffles, broadcasts and task sizing by inspecting the physical plans of job writes."""

import gzip
import json
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from clickreel.graph import network
from clickreel.jobs import page_tables, retention
from clickreel.operators import page_counts, partitions, sieve
from clickreel.plans.registry import all_queries
from clickreel.recommender import evaluation, model, search
from clickreel.sources import json_files
from clickreel.sources.dataset import SCHEMAS
from clickreel.streaming.replay import as_deliveries
from tests.support import (
    executed_plan,
    timestamp_at,
    epoch_ms_at,
    rows,
    timestamp_string_at,
)


@pytest.fixture
def writes(monkeypatch):
    """Record the (path, plan) of every Parquet write, partitioning small tables like large ones."""
    monkeypatch.setattr(partitions, "_FEWEST_ROWS_PER_TASK", 1)
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        recorded_writes.append((path, executed_plan(writer._df)))
        return original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def plans_of(spark, data_dirs, writes):
    """Run a query and return one table's write plans, or all write plans plus the result plan."""

    def run_query(name, table=None):
        result_df = all_queries()[name](spark, data_dirs["awkward"])
        if table:
            return [plan for path, plan in writes if f"/{table}/" in path]
        return [*(plan for _, plan in writes), executed_plan(result_df)]

    return run_query


def get_shuffle_sizing_flags(plan, column=""):
    """Return whether each shuffle on the given column has an explicit partition count."""
    exchanges = re.findall(rf"Exchange \w+partitioning\(.*{column}#.*", plan)
    return ["REPARTITION_BY_NUM" in line for line in exchanges]


def test_partition_count_scales_with_row_count(spark):
    assert (
        partitions.compute_partition_count(spark, 5_000 * partitions.ROWS_PER_TASK)
        == 5_000
    )


def test_random_walks_do_not_broadcast_graph_or_walkers(plans_of):
    joins = re.findall(
        "BroadcastHashJoin.*", "\n".join(plans_of("graph_walk_recommendations"))
    )
    assert [join for join in joins if "_slice" not in join] == []


@pytest.mark.parametrize("words", [1, 1_000], ids=["saturated", "sparse"])
def test_bloom_key_filter_is_exact_regardless_of_saturation(frame, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    all_keys = [("",), *((f"c{n:03}",) for n in range(299))]
    key_filter = sieve.BloomKeyFilter(
        frame([*all_keys[::2], ("",), (None,), ("unknown",)], "id string")
    )
    df = frame([*all_keys, (None,)], "id string")
    unshuffled_df, shuffled_df = key_filter.others(df)
    assert rows(key_filter.matching(df)) == all_keys[::2]
    assert rows(unshuffled_df.union(shuffled_df)) == [*all_keys[1::2], (None,)]
    assert (shuffled_df.count() > unshuffled_df.count()) == (words == 1)


def test_recounts_only_ranked_pages_that_changed(frame):
    def make_pages_df(*counts):
        return frame(
            [(0, "news", *count) for count in counts],
            page_tables.PAGE_POPULARITY.schema,
        )

    ranking_df = make_pages_df(
        ("kept", 7), ("kept", 8), ("cut", 5), ("cut", 6), ("gone", 1), ("told", 0)
    )
    changed_df = make_pages_df(("cut", 1), ("cut", 1), ("gone", 1), ("unranked", 1))
    counters_df = make_pages_df(("kept", 1), ("cut", 4), ("cut", 4), ("unranked", 1))
    recounted_df = page_counts.recount_pages(ranking_df, changed_df, counters_df)
    assert rows(recounted_df, "page", "visits") == [
        ("cut", 2),
        ("kept", 7),
        ("kept", 8),
        ("told", 0),
    ]


def test_erasure_does_not_shuffle_other_clients_counters(frame, store, writes):
    schema = "client_id string, event_ms bigint, topic string, page string"
    page_tables.backfill(
        store,
        frame([(client, epoch_ms_at(90), "news", "p") for client in "ab"], schema),
    )
    writes.clear()
    retention.erase_clients(store, frame([("a",)], "client_id string"))
    (plan,) = [plan for path, plan in writes if "/client_visits/" in path]
    assert get_shuffle_sizing_flags(plan.partition("FileScan")[0]) == []
    assert rows(store.read(page_tables.CLIENT_VISITS), "client_id") == [("b",), ("b",)]


def test_visits_are_indexed_once_for_page_model_and_history(plans_of):
    (plan,) = plans_of("implicit_page_recommendations", "page_history")
    assert "Join" not in plan


def test_query_vector_is_sent_once_per_shard_group(frame, monkeypatch):
    vectors = np.random.default_rng(4).normal(0, 1, (400, 8))
    vectors_df = frame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    probe_counts = []
    original_visit_shards = search._visit_shards

    def record_probe_count(probes, *args):
        probe_counts.append(probes.count())
        return original_visit_shards(probes, *args)

    monkeypatch.setattr(search, "_visit_shards", record_probe_count)
    matches = rows(
        search.find_top_k_matches(vectors_df, vectors_df, 3, max_shard_targets=40)
    )
    expected_ids = np.argsort(-vectors @ vectors.T, axis=1)[:, :3]
    assert [target for _, _, target, _ in matches] == expected_ids.ravel().tolist()
    assert sum(probe_counts) <= 4 * len(vectors)


def test_merged_counters_are_aggregated_and_annotated_in_one_shuffle(plans_of):
    plan = plans_of("merge_visit_counts")[-1]
    assert get_shuffle_sizing_flags(plan.partition("FileScan")[0]) == [True]


@pytest.fixture
def deliveries(frame, tmp_path):
    """Create a directory with two deliveries of three files each, with 100 views per file."""
    url = {"topic": "news", "page": "p"}
    records = [
        (n % 6, timestamp_at(n % 2), f"c{n}", timestamp_string_at(n), url)
        for n in range(600)
    ]
    as_deliveries(frame(records, SCHEMAS["page_views"]), str(tmp_path / "waiting"))
    return tmp_path / "waiting"


def test_delivery_files_share_one_directory(spark, deliveries):
    assert sum(path.is_dir() for path in deliveries.rglob("*")) == 2
    records_df = json_files.read_records(spark, str(deliveries), json_files.VIEW_FIELDS)
    assert rows(records_df, "file_id", "client_id") == sorted(
        (n % 6, f"c{n}") for n in range(600)
    )


def test_counters_are_shuffled_once_and_bloom_filtered_before_request_join(plans_of):
    write_plan, *downstream_plans = plans_of("client_page_visits")
    assert get_shuffle_sizing_flags(write_plan) == [True]
    assert any("LeftSemi" in plan and "_bits" in plan for plan in downstream_plans)


def test_hourly_archive_is_aggregated_and_written_with_one_shuffle(
    frame, store, writes
):
    schema = "client_id string, event_ms bigint, topic string, page string"
    views = [
        ("a", epoch_ms_at(second), "news", "p") for second in (10, 200, 20_000, 20_100)
    ]
    page_tables.backfill(store, frame(views, schema))
    retention.expire_history(store)
    (plan,) = [plan for path, plan in writes if "/hourly_visits/" in path]
    assert get_shuffle_sizing_flags(plan, "(?:client_id|bucket)") == [True]
    assert rows(store.read(retention.HOURLY_VISITS)) == [
        ("a", epoch_ms_at(0), "news", "p", 2)
    ]


@pytest.mark.parametrize("table", ["client_visits", "page_popularity"])
def test_backfill_aggregates_and_writes_each_table_with_one_shuffle(plans_of, table):
    assert [
        get_shuffle_sizing_flags(plan)
        for plan in plans_of("backfill_page_tables", table)
    ] == [[True]]


def test_concurrent_trials_share_als_block_budget(spark, frame, monkeypatch):
    block_counts, original_als = [], model.ALS

    def record_block_count(**settings):
        block_counts.append(settings["numUserBlocks"])
        return original_als(**settings)

    monkeypatch.setattr(model, "ALS", record_block_count)
    monkeypatch.setattr(model, "_MIN_BLOCK_RATINGS", 1)
    ratings = [
        (n % 9, n % 7, n % 5, "fitting" if n % 4 else "validation") for n in range(63)
    ]
    split_df = frame(
        ratings, "user_id bigint, item_id bigint, rating bigint, split_name string"
    )
    candidates = [model.AlsSettings(rank=rank, iterations=1) for rank in range(1, 5)]
    assert [
        trial.scored_rows for trial in evaluation.run_trials(split_df, candidates)
    ] == [16] * 4
    assert sum(block_counts) < 2 * spark.sparkContext.defaultParallelism + len(
        candidates
    )


def test_shard_search_excludes_matches_below_score_threshold():
    shard = search.Shard(np.arange(4), np.array([[1.0], [2.0], [3.0], [4.0]]))
    no_exclusions = pa.array([None], pa.list_(pa.int64()))
    probe = pa.record_batch(
        {"query_id": [9], "vector": [[1.0]], "floor": [3.0], "banned": no_exclusions}
    )
    (matches,) = search._search_batches(shard, [probe], 4, search.EXACT)
    assert matches["score"].to_pylist() == [4.0, 3.0]


def test_each_replayed_file_is_one_gzipped_json_array(deliveries):
    arrays = [
        json.loads(gzip.decompress(file.read_bytes()))
        for file in deliveries.glob("*/file*")
    ]
    assert [len(array) for array in arrays] == [100] * 6


def test_influence_propagates_through_adjacency_lists_without_broadcast(
    frame, writes, monkeypatch
):
    monkeypatch.setattr(network, "_IDS_PER_LIST", 2)
    credits = [(actor, film) for actor in range(8) for film in range(5)]
    ranks_df = network.influence(
        frame(credits, "actor_id bigint, movie_id bigint"), iterations=2
    )
    assert [rank for _, rank in rows(ranks_df)] == pytest.approx([1 / 8] * 8)
    _, iteration_plan = writes[-1]
    assert "explode(ids" in iteration_plan and "Broadcast" not in iteration_plan


def test_backtest_groups_clients_and_pages_in_bounded_partitions(plans_of):
    plans = "\n".join(plans_of("backtest_page_recommendations"))
    assert get_shuffle_sizing_flags(plans, "(?:client_id|page)") == [True] * 3


def test_top_pages_are_counted_and_selected_in_bounded_partitions(plans_of):
    write_plan, *_, result_plan = plans_of("answer_top_page_requests")
    assert get_shuffle_sizing_flags(write_plan) == [True]
    assert get_shuffle_sizing_flags(result_plan, "page") == [True]


def test_trends_are_counted_and_compared_in_bounded_partitions(plans_of):
    assert (
        get_shuffle_sizing_flags("\n".join(plans_of("trending_pages")), "page")
        == [True] * 2
    )

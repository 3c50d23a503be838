"""Test shard balancing, row ordering and slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickreel.llm import queries
from clickreel.llm.sharding import assign_shards, with_shards, write_shards
from clickreel.session import overridden
from tests.support import rows


def assert_balanced_and_contiguous(assignments, num_shards):
    """Assert that the (size, shard, slot) rows form balanced shards with contiguous slots."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in assignments:
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    max_doc_size = max(size for size, _, _ in assignments)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - sizes.total() / num_shards) <= max_doc_size
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distinct_texts_are_sharded_by_cumulative_size_in_id_order(spark, docs):
    rng = random.Random(1)
    texts = [f"{n}" + "é" * rng.randrange(200) for n in range(300)]
    sizes = [len(text.encode()) + 1 for text in texts]
    doubled_midpoints = [2 * sum(sizes[:n]) + size for n, size in enumerate(sizes)]
    shards = [midpoint * 7 // (2 * sum(sizes)) for midpoint in doubled_midpoints]
    expected = [
        (n, sizes[n], shard, n - shards.index(shard)) for n, shard in enumerate(shards)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments_df = assign_shards(docs(texts).repartition(5), 7)
        assert rows(assignments_df, "key.id", "size", "shard", "slot") == expected


def test_colocates_small_duplicate_groups_and_splits_hot_key(docs):
    texts = ["hot text" if n % 3 == 0 else f"pair {n % 150}" for n in range(300)] + [
        "x" * 30
    ]
    assignments = rows(assign_shards(docs(texts), 8), "key.id", "size", "shard", "slot")
    assert_balanced_and_contiguous([row[1:] for row in assignments], 8)
    shards_by_text = defaultdict(set)
    for doc_id, _, shard, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(docs, with_clashes):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (4, "long " * 200_000),
    ]
    input_df = with_clashes(docs(input_rows))
    sharded_df = with_shards(input_df.selectExpr("*", "'stale' AS shard"), 4)
    assert rows(sharded_df, *input_df.columns) == rows(input_df)
    assignments_df = sharded_df.selectExpr(
        "coalesce(octet_length(text), 0) + 1", "shard", "slot"
    )
    assert_balanced_and_contiguous(rows(assignments_df), 4)


def test_preserves_other_columns_for_rows_with_duplicate_id_and_text(
    frame, either_join
):
    duplicates = [(1, "a", "en", None), (1, "a", None, "en"), (1, "a", "de", "web")]
    duplicates += [(None, "b", "en", source) for source in ("web", "news")]
    duplicates += [(2, "hot", "en", "web")] * 40
    input_df = frame(
        duplicates, "doc_id bigint, text string, lang string, source string"
    )
    sharded_df = with_shards(
        input_df.selectExpr("*", "map('from', source) AS `tags.all`"), 4
    )
    assert sharded_df.columns == [*input_df.columns, "tags.all", "shard", "slot"]
    assert rows(sharded_df, "doc_id", "text", "lang", "`tags.all`.from") == rows(
        input_df
    )
    assert_balanced_and_contiguous(
        rows(sharded_df.selectExpr("length(text) + 1", "shard", "slot")), 4
    )


def test_handles_empty_input_and_rejects_zero_shards(docs):
    assert rows(with_shards(docs([]), 4)) == []
    with pytest.raises(ValueError):
        assign_shards(docs([]), 0)


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(
        with_shards(docs([f"text {n:02}" for n in range(40)]), 2), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()] == [
        *range(40)
    ]


def test_report_assigns_all_documents_to_balanced_shards(spark, corpus_dir, supplied):
    report_df = queries.document_shards(spark, corpus_dir)
    encoded = {
        doc_id: text.encode() for doc_id, text in supplied("documents", "text").items()
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in sorted(encoded.items())
    ]
    assert (
        rows(report_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(rows(report_df, "size", "shard", "slot"), 16)

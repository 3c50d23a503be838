"""End-to-end CLI tests, from HTML pages to shards. The pages and toxic text are synthetic."""

import pytest

from clickreel.llm import cli
from tests.support import rows


@pytest.fixture
def table(frame, tmp_path):
    def write_table(name, records, schema):
        frame(records, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def command(spark, tmp_path):
    def run_command(name, *args, output_flag="--out"):
        cli.main([name, *args, output_flag, str(tmp_path / name)], spark)
        return str(tmp_path / name)

    return run_command


def test_commands_convert_pages_to_shards(spark, command, table):
    bodies = [
        "one fine day<p>Read on",
        "ONE fine day<p>Read on",
        "a quiet river<p>Read on!",
    ]
    bodies += ["what a blockhead", "the secret answer"]
    pages_path = table("pages", list(enumerate(bodies)), "doc_id bigint, html string")
    phrases = ["what a fine day on the quiet river", "blockhead"]
    examples = [(f"{phrases[n % 2]} {n}", "en", n % 2) for n in range(40)]
    labelled_path = table("labelled", examples, "text string, lang string, toxic int")
    benchmark_path = table(
        "benchmark", [(1, "Secret answer?")], "item_id bigint, text string"
    )

    docs_path = command("extract-text", pages_path)
    docs_path = command("identify-languages", docs_path, "--labelled", labelled_path)
    docs_path = command("drop-toxic", docs_path, "--labelled", labelled_path)
    docs_path = command("dedup-lines", command("drop-near-duplicates", docs_path))
    docs_path = command("decontaminate", docs_path, "--benchmark", benchmark_path)
    docs_path = command(
        "mix", docs_path, "--weights", '{"language.lang": {"en": 1}}', "--share", "1"
    )
    shards_df = spark.read.parquet(
        command("shard", docs_path, "--shards", "2", output_flag="--folder")
    )
    assert rows(shards_df, "shard", "text") == [
        (0, "one fine day\nRead on"),
        (1, "a quiet river"),
    ]


def test_archive_index_lists_duplicate_page_as_revisit(spark, command, table):
    crawl = [(1, "http://b.org/", "same"), (2, "http://a.org/", "same")]
    pages_path = table("pages", crawl, "page_id bigint, url string, html string")
    index_df = spark.read.parquet(
        command(
            "index-archives", command("archive", pages_path, output_flag="--folder")
        )
    )
    assert rows(index_df, "position", "record_type") == [
        (0, "response"),
        (1, "revisit"),
    ]


def test_neighbours_command_returns_nearest_vectors(spark, command, table):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    path = table("vectors", vectors, "vec_id bigint, embedding array<double>")
    result_df = spark.read.parquet(
        command("neighbours", path, "--queries", path, "--count", "1")
    )
    assert rows(result_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]

"""End-to-end CLI tests, from input files to stored tables and query results."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickreel import cli
from clickreel.cli.films import FILM_FILES
from clickreel.jobs import films, graph_load, page_tables, retention
from clickreel.jobs.film_batch import PREDICTED_EDGES
from clickreel.plans.registry import all_queries
from clickreel.recommender.model import RatingModel
from clickreel.sinks.exports import read_predictions
from clickreel.sources.dataset import SCHEMAS
from tests import datasets
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_ms_at,
    payload,
    rows,
    table_rows,
    timestamp_string_at,
    make_view_record,
)


@pytest.fixture
def command(spark, store):
    return lambda *args: cli.main([*map(str, args), "--store", store.root], spark)


@pytest.fixture
def answer(command, tmp_path_factory):
    def run_and_read_output(*args):
        output_dir = tmp_path_factory.mktemp("answer") / "out"
        command(*args, "--out", output_dir)
        return table_rows(pq.read_table(output_dir))

    return run_and_read_output


@pytest.fixture
def folder(tmp_path):
    def make_input_dir(name, text):
        (tmp_path / name).mkdir()
        (tmp_path / name / "delivery").write_text(text)
        return tmp_path / name

    return make_input_dir


@pytest.fixture
def film_files(data_dirs, tmp_path):
    tables = ("catalog_lines", "canonical_lines", "rating_lines", "pair_lines")
    for name, table in zip(FILM_FILES, tables, strict=True):
        lines = table_rows(pq.read_table(f"{data_dirs['sf0.001']}/{table}.parquet"))
        (tmp_path / f"{name}.txt").write_bytes(
            "".join(f"{line}\n" for _, line in lines).encode()
        )
    return tmp_path


def test_load_files_and_query_stored_tables(answer, folder, frame, tmp_path):
    views_dir = folder("views", json.dumps([make_view_record("A", 0, "x")] * 2))
    counts = [
        {
            "timestamp": timestamp_string_at(0),
            "url": {"topic": "news", "page": page},
            "visits": visits,
        }
        for page, visits in (("x", 9), ("y", 5), ("z", 1))
    ]
    summaries_dir = folder("summaries", json.dumps(counts))
    requests_dir = str(tmp_path / "requests")
    request = (1, timestamp_at(0), "recommendations", "A", None, "news", 2)
    frame([request], SCHEMAS["page_requests"]).write.parquet(requests_dir)
    load_args = (
        "--views",
        views_dir,
        "--summaries",
        summaries_dir,
        "--requests",
        requests_dir,
    )
    assert answer("load-files", *load_args) == [(1, "A", "news", "y")]

    period_args = ("--period", epoch_ms_at(0), "--topic", "news")
    assert answer("top-pages", *period_args, "--count", 1) == [
        (epoch_ms_at(0), "news", 1, "x", 9)
    ]
    assert answer("client-visits", *period_args, "--client", "A") == [(1, "x", 2)]
    assert answer("recommend-for-client", "--client", "A", "--topic", "news") == [
        ("y",),
        ("z",),
    ]


def test_backfill_with_custom_window_and_slide(command, folder, store):
    views_dir = folder("views", payload("A", 45, "x"))
    backfill_args = (
        "backfill",
        "--views",
        views_dir,
        "--layout",
        "lines",
        "--window",
        30,
        "--slide",
        10,
    )
    command(*backfill_args, "--periods", epoch_ms_at(30), epoch_ms_at(30))
    assert rows(store.read(page_tables.PERIODS)) == [(epoch_ms_at(30),)]
    command(*backfill_args)
    assert rows(store.read(page_tables.PERIODS)) == [
        (epoch_ms_at(20),),
        (epoch_ms_at(30),),
        (epoch_ms_at(40),),
    ]


def test_querying_missing_store_exits_with_error(command):
    with pytest.raises(SystemExit, match="nothing has been stored"):
        command("top-pages", "--period", 1, "--topic", "news")


def test_bounded_stream_publishes_every_window(answer, command, folder, store):
    input_dir = folder("inbox", payload("A", 3, "x"))
    stream_args = (
        "stream-views",
        "--source",
        "text",
        "--option",
        f"path={input_dir}",
        "--once",
    )
    (input_dir / "later").write_text(payload("A", 500, "y"))
    for name, second in (("delivery", 5), ("later", 500)):
        os.utime(input_dir / name, (epoch_ms_at(second) / 1000,) * 2)
    command(*stream_args, "--window", 60, "--slide", 60)
    expected = [(epoch_ms_at(3), "news", "x", 1), (epoch_ms_at(500), "news", "y", 1)]
    assert rows(store.read(page_tables.PAGE_POPULARITY)) == expected
    assert [row[:2] for row in answer("publications")] == [
        (epoch_ms_at(60), epoch_ms_at(3)),
        (epoch_ms_at(540), epoch_ms_at(500)),
    ]
    with pytest.raises(SystemExit, match="use another folder"):
        command(*stream_args)


def test_maintenance_lists_obsolete_directories_from_earlier_runs(
    command, folder, store, capsys
):
    payloads = [
        payload(client, second, "x") for client in "AB" for second in (0, 7_800, 9_000)
    ]
    command(
        "backfill", "--views", folder("views", "\n".join(payloads)), "--layout", "lines"
    )
    command("expire", "--retention", 1)
    command("compact")
    capsys.readouterr()
    command("erase-clients", "--client", "A", "nobody")
    assert rows(store.read(retention.HOURLY_VISITS)) == [
        ("B", epoch_ms_at(0), "news", "x", 1)
    ]
    obsolete_dirs = capsys.readouterr().out.split()
    files = Path(store.root).glob("*_visits/**/*.parquet")
    files = [file for file in files if str(file.parent) not in obsolete_dirs]
    assert {
        client for file in files for client in pq.read_table(file)[0].to_pylist()
    } == {"B"}


def test_train_and_score_in_separate_runs(spark, command, film_files, store):
    for rank in (2, 3):
        command(
            "train",
            "--ratings",
            film_files / "ratings.txt",
            "--rank",
            rank,
            "--iterations",
            2,
        )
    train_df = store.read(films.TRAIN_RATINGS)
    assert (
        RatingModel.load(store).rank == 3
        and train_df.count() == train_df.distinct().count()
    )
    user_id, item_id = train_df.select("user_id", "item_id").first()
    (film_files / "swapped.txt").write_text(f"{item_id},{user_id}\n")
    command(
        "score",
        "--pairs",
        film_files / "swapped.txt",
        "--item-first",
        "--format",
        "parquet",
    )
    predictions_df = read_predictions(
        spark, store.note(films.PREDICTION_EXPORT), "parquet"
    )
    assert rows(predictions_df, "user_id", "item_id") == [(user_id, item_id)]
    (film_files / "ratings.txt").write_text("1,1,5\n")
    with pytest.raises(SystemExit, match="made from"):
        command("train", "--ratings", film_files / "ratings.txt")


def test_failed_film_batch_resumes_without_rewriting_outputs(
    answer, data_dirs, film_files, store, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("lost the machine")

    batch_args = ("film-batch", "--input", film_files, "--graph", data_dirs["sf0.001"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(films, "evaluate", simulate_failure)
        answer(*batch_args)
    commit_count = store.snapshot().number
    report = answer(*batch_args)
    assert store.snapshot().number == commit_count + 1
    assert len(report) == 9 and all(row_count > 0 for _, row_count, _ in report)


def test_reports_and_graph_queries_use_saved_film_batch(
    answer, command, data_dirs, film_files, store
):
    graph_args = ("--graph", data_dirs["sf0.001"])
    answer("film-batch", "--input", film_files, *graph_args)
    snapshot = store.snapshot()
    samples = rows(store.read(films.RATING_SAMPLES))
    recommendations = rows(store.read(films.RECOMMENDATIONS))
    for user_id in (samples[0][0], samples[-1][0]):
        expected = [(-5, "unknown", 1, None, None, None)]
        for section, records in (("rated", samples), ("recommended", recommendations)):
            expected += [
                (user_id, section, *rest)
                for row_user_id, *rest in records
                if row_user_id == user_id
            ]
        assert_same_rows(
            answer("user-report", "--user", user_id, user_id, -5), expected
        )
    assert store.snapshot().number == snapshot.number

    command("import-films", *graph_args)
    loaded_df = graph_load.read_rows_for_load(store, graph_load.RATED, PREDICTED_EDGES)
    fan_edge_ids = {
        edge_id for _, _, edge_id, *_ in answer("ask-graph", "director_fans")
    }
    assert fan_edge_ids & {edge_id for (edge_id,) in rows(loaded_df, "edge_id")}
    assert answer("ask-graph", "director_fans", "--person", "Nobody At All") == []


def test_films_without_accepts_actor_names_or_requests_file(spark, tmp_path):
    people = [(1, "Ana"), (2, "Bo, Jr."), (3, "Bo, Jr."), (4, "Only directs")]
    credits = [(1, 10), (1, 11), (1, 11), (2, 10), (3, 12)]
    graph_dir = datasets.write(
        tmp_path,
        {
            "people": people,
            "movies": [(11, "Alone")],
            "credits": [(*credit, "ACTS_IN") for credit in credits]
            + [(4, 10, "DIRECTED")],
        },
    )
    request_lines = ['0,Ana,"Bo, Jr."', "1,Ana,Only directs", "2,Ana,Ana", "3,ana,Ana"]
    (tmp_path / "asked.csv").write_text("\n".join(request_lines))
    for args in (
        ["--actors", "Ana", "Bo, Jr."],
        ["--requests", f"{tmp_path}/asked.csv"],
    ):
        cli.main(
            [
                "films-without",
                "--graph",
                graph_dir,
                *args,
                "--out",
                f"{tmp_path}/{args[0]}",
            ],
            spark,
        )
        assert table_rows(pq.read_table(tmp_path / args[0])) == [
            (0, 1, 2, 11, "Alone"),
            (0, 1, 3, 10, None),
            (0, 1, 3, 11, "Alone"),
        ]


def test_named_query_prints_first_rows(spark, data_dirs, capsys):
    options = ["--data", data_dirs["awkward"], "--person", "Ana"]
    cli.main(["query", "frequent_costars", *options], spark)
    assert "|Bo " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not take"):
        cli.main(["query", "top_pages", *options], spark)


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []

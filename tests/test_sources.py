"""Tests for reading and writing the supported formats. Malformed inputs are synthetic."""

import json
import os

import pytest

from clickreel.session import overridden
from clickreel.sinks import exports
from clickreel.sinks.deliveries import write_json_files, write_numbered_lines
from clickreel.sources import film_lines
from clickreel.sources.dataset import LINES_SCHEMA, SCHEMAS
from clickreel.sources.json_files import ingest_page_summaries, ingest_page_views
from clickreel.sources.messages import (
    validate_messages,
    from_broker_records,
    read_message_stream,
)
from clickreel.sources.text_files import read_lines, read_numbered_lines
from clickreel.sources.validation import InvalidInputError, accepted, get_rejected_rows
from clickreel.streaming import pages
from tests.support import (
    timestamp_at,
    epoch_ms_at,
    payload,
    rows,
    timestamp_string_at,
    make_view_record,
)


@pytest.fixture
def lines(frame):
    return lambda *texts: frame(enumerate(texts), LINES_SCHEMA)


def test_json_array_and_json_lines_produce_same_views(spark, tmp_path):
    records = [make_view_record("a", 5, "é😀"), make_view_record("", 6, "")]
    (tmp_path / "array.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    expected = [("", epoch_ms_at(6), "news", ""), ("a", epoch_ms_at(5), "news", "é😀")]
    for layout in ("array", "lines"):
        assert (
            rows(ingest_page_views(spark, str(tmp_path / f"{layout}.json"), layout))
            == expected
        )


@pytest.mark.parametrize(
    "bad",
    [
        {**make_view_record("b", 1, "p"), "url": "/news"},
        {"client_id": "b"},
        None,
        5,
        "text",
        [1],
    ],
)
def test_invalid_record_fails_read_or_is_dropped_individually(spark, tmp_path, bad):
    records = [make_view_record("a", 1, "p"), bad, make_view_record("c", 1, "p")]
    (tmp_path / "views.json").write_text(json.dumps(records))
    valid_df = ingest_page_views(spark, str(tmp_path), on_error="drop")
    assert rows(valid_df, "client_id") == [("a",), ("c",)]
    with pytest.raises(InvalidInputError):
        ingest_page_views(spark, str(tmp_path))


def test_duplicate_url_key_does_not_affect_other_records(spark, tmp_path):
    records = [
        make_view_record("a", 1, "p"),
        make_view_record("b", 1, "twice"),
        {},
        make_view_record("c", 1, "p"),
    ]
    text = json.dumps(records).replace('"twice"', '"once", "page": "twice"')
    (tmp_path / "views.json").write_text(f"\ufeff{text}")
    valid_df = ingest_page_views(spark, str(tmp_path), on_error="drop")
    assert rows(valid_df, "client_id") == [("a",), ("c",)]


def test_summary_counts_accept_integers_and_integer_strings(spark, tmp_path):
    base_record = {
        "timestamp": timestamp_string_at(0),
        "url": {"topic": "t", "page": "p"},
    }
    records = [
        {**base_record, "visits": visits} for visits in (3, " 4", "n/a", 2.5, None)
    ]
    (tmp_path / "summaries.json").write_text(json.dumps(records))
    summaries_df = ingest_page_summaries(spark, str(tmp_path), on_error="drop")
    assert rows(summaries_df) == [
        (epoch_ms_at(0), "t", "p", 3),
        (epoch_ms_at(0), "t", "p", 4),
    ]


def test_writes_one_json_array_per_file(frame, tmp_path):
    url = {"topic": "news", "page": "p"}
    records = [
        (1 if n < 5 else 2, timestamp_at(0), f"c{n}", timestamp_string_at(n), url)
        for n in range(205)
    ]
    write_json_files(frame(records, SCHEMAS["page_views"]), str(tmp_path / "out"))
    small_arrays, large_arrays = (
        [
            json.loads(file.read_text())
            for file in tmp_path.glob(f"**/file_id={n}/part-*")
        ]
        for n in (1, 2)
    )
    assert small_arrays == [[make_view_record(f"c{n}", n, "p") for n in range(5)]]
    assert [len(array) for array in large_arrays] == [200]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    texts = [f"línea {n}" if n % 7 else "" for n in range(400)]
    (tmp_path / "b.txt").write_bytes(
        "".join(f"{text}\r\n" for text in texts[250:]).encode()
    )
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{text}\n" for text in texts[:250]).encode()
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert rows(read_lines(spark, str(tmp_path))) == list(enumerate(texts, 1))


def test_numbered_lines_round_trip(spark, lines, tmp_path):
    original_df = lines(
        "", "\ta\t", "two\nlines\r", "%0A 100%25", "\ufeff七", "\x00\x85\u2028"
    )
    write_numbered_lines(original_df, str(tmp_path / "out"))
    assert rows(read_numbered_lines(spark, str(tmp_path / "out"))) == rows(original_df)


def test_parse_catalog_accepts_valid_lines_and_rejects_malformed_lines(lines):
    parsed_df = film_lines.parse_catalog(
        lines("7,2004, Red, Green\t", "8,NULL,", "9,2004", "x,1,A")
    )
    assert rows(
        accepted(parsed_df), "item_id", "release_year", "title", "full_title"
    ) == [
        (7, 2004, "Red", "Red, Green"),
        (8, 0, "", ""),
    ]
    reasons = rows(get_rejected_rows(parsed_df), "line_no", "reason")
    assert reasons == [(2, "too_few_fields"), (3, "not_integer")]


def test_canonical_lines_split_at_the_last_comma(lines):
    parsed_df = film_lines.parse_canonical_titles(
        lines("Red, Green! ,2004", "1999", "A,????", "")
    )
    assert rows(parsed_df) == [
        (0, "Red, Green!", 2004),
        (1, "", 1999),
        (2, "A", 0),
        (3, "", 0),
    ]


def test_ratings_are_item_first_and_scoring_pair_order_is_configurable(lines):
    id_columns = ("user_id", "item_id")
    ratings_df = film_lines.parse_ratings(lines("7,42,4,soon"))
    assert rows(ratings_df, *id_columns, "rating", "day", "reason") == [
        (42, 7, 4.0, None, None)
    ]
    assert rows(film_lines.parse_scoring_pairs(lines("42,7")), *id_columns) == [(42, 7)]
    assert rows(
        film_lines.parse_scoring_pairs(lines("7,42"), user_first=False), *id_columns
    ) == [(42, 7)]


def test_view_payload_must_be_single_json_object_with_string_fields(frame):
    valid_payload = payload("a", 0, "p")
    expected_reasons = {
        valid_payload: None,
        f" \n{valid_payload}\n": None,
        json.dumps(
            {"extra": [1, {}], **make_view_record("é", 0, "😀")}, indent=1
        ): None,
        None: "bad_json",
        "": "bad_json",
        "null": "bad_json",
        valid_payload[:-1]: "bad_json",
        valid_payload + valid_payload: "bad_json",
        f"{valid_payload},{valid_payload}": "bad_json",
        f"{valid_payload}]": "bad_json",
        f"{valid_payload},{valid_payload}]": "bad_json",
        f"{valid_payload},null] junk": "bad_json",
        f"[{valid_payload}]": "bad_json",
        valid_payload.replace('"', "'"): "bad_json",
        valid_payload.replace("T23", " 23"): "bad_time",
        json.dumps({**make_view_record("a", 0, "p"), "url": "/news"}): "bad_url",
        payload("a", 0, 5): "bad_url",
        payload(5, 0, "p"): "bad_value",
        payload({"id": "a"}, 0, "p"): "bad_value",
        payload(None, 0, "p"): "bad_value",
    }
    messages_df = frame(
        [(1, timestamp_at(0), text) for text in expected_reasons],
        SCHEMAS["view_messages"],
    )
    assert (
        dict(rows(validate_messages(messages_df), "payload", "reason"))
        == expected_reasons
    )


def test_broker_message_ids_are_unique_across_partitions(frame):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = frame(
        [(b"ignored", "é".encode(), n, 9, timestamp_at(0)) for n in (0, 1)], schema
    )
    messages_df = from_broker_records(records_df)
    assert rows(messages_df, "message_id", "payload") == [(9, "é"), (2**48 + 9, "é")]


def test_text_messages_use_file_modification_time_as_arrival_time(
    spark, store, tmp_path
):
    (tmp_path / "inbox").mkdir()
    file = tmp_path / "inbox" / "messages.txt"
    file.write_text(f"{payload('a', 1, 'p')}\nping\n")
    os.utime(file, (epoch_ms_at(30) / 1000, epoch_ms_at(30) / 1000))
    messages_df = read_message_stream(spark, "text", {"path": str(file.parent)})
    pages.decode_to_table(messages_df).catch_up(store)
    assert rows(store.read(pages.VIEWS)) == [
        (None, epoch_ms_at(30), "a", epoch_ms_at(1), "news", "p")
    ]
    assert rows(store.read(pages.REJECTED_MESSAGES), "payload", "reason") == [
        ("ping", "bad_json")
    ]


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_exported_predictions_round_trip_exactly(spark, frame, tmp_path, fmt):
    scores = [(-1, 2**62, 1 / 3), (2, 3, -1.5e-7), (2, 3, -1.5e-7)]
    predictions_df = frame(scores, "user_id bigint, item_id bigint, prediction double")
    exports.export_predictions(predictions_df, str(tmp_path / "out"), fmt)
    assert rows(exports.read_predictions(spark, str(tmp_path / "out"), fmt)) == scores


def test_export_line_formats(frame, tmp_path):
    schema = (
        "user_id bigint, place int, item_id bigint, title string, prediction double"
    )
    ranked_df = frame([(1, 10, 7, None, 3.0), (1, 2, 8, "A (B)", 4.25)], schema)
    exports.export_title_scores(ranked_df, str(tmp_path / "lists"), "prediction")
    exports.export_predictions(ranked_df.filter("place = 2"), str(tmp_path / "scores"))
    title_scores_text, predictions_text = (
        "".join(file.read_text() for file in tmp_path.glob(f"{name}/part-*"))
        for name in ("lists", "scores")
    )
    assert title_scores_text == "1\t2\tA (B) (4.25)\n1\t10\t#7 (3.0)\n"
    assert predictions_text == "Rating(user=1, product=8, rating=4.25)\n"

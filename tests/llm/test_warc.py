"""Test WARC round trips and the merged capture index. Corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickreel.llm import queries
from clickreel.llm.capture_index import (
    with_capture_history,
    index_captures,
    loser_tree_merge,
    resolve_revisits,
    url_key,
)
from clickreel.llm.warc import (
    ArchiveOptions,
    fetch_records,
    read_archives,
    write_archives,
)
from clickreel.llm.warc_format import encode_record, read_records
from tests.support import timestamp_at, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0.0, 1, 1.0, True, 2, 3.5])).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_merge_is_stable(runs):
    expected = sorted(item for run in runs for item in run)
    assert repr(list(loser_tree_merge(runs))) == repr(expected)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.net/x?", "net,example)/x"),
        ("http://[broken\n", "[broken\n)/"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(frame, with_clashes, tmp_path, either_join):
    tricky_html = "é\0\r\n\r\nWARC/1.1\r\n\r\n"
    large_html = "".join(random.Random(1).choices("abcdefgh", k=3_000_000))
    pages = [
        (1, "http://a/", tricky_html),
        (9, "http://b/ ü\r\nX: y", tricky_html),
        (2, None, None),
    ]
    pages += [
        (3, "http://c/", ""),
        (4, "http://d/", large_html),
        (None, "http://e/", tricky_html),
    ]
    pages += [(5, "http://f/", "twice")] * 2
    files_df = write_archives(
        with_clashes(frame(pages, PAGE_SCHEMA)), str(tmp_path / "a folder%20")
    )
    assert rows(
        read_archives(files_df), "page_id", "url", "record_type", "payload"
    ) == [
        (1, "http://a/", "revisit", None),
        (2, None, "revisit", None),
        (3, "http://c/", "response", b""),
        (4, "http://d/", "response", large_html.encode()),
        *[(5, "http://f/", "response", b"twice")] * 2,
        (9, "http://b/%20%C3%BC%0D%0AX:%20y", "response", tricky_html.encode()),
        (None, "http://e/", "revisit", None),
    ]
    revisits_df = resolve_revisits(index_captures(files_df)).filter(
        "record_type = 'revisit'"
    )
    assert rows(revisits_df, "page_id", "response.page_id", "payload_digest") == [
        (1, 9, digest(tricky_html)),
        (2, 3, digest("")),
        (None, 9, digest(tricky_html)),
    ]
    fetched_df = fetch_records(revisits_df.filter("page_id = 1").select("response.*"))
    assert rows(fetched_df, "page_id", "payload") == [(9, tricky_html.encode())]


def test_index_merges_sorted_runs_and_numbers_captures_under_url_skew(frame, tmp_path):
    rng = random.Random(4)
    hosts = [
        "hot.example.com" if n % 3 == 0 else f"h{rng.randrange(40)}.org"
        for n in range(600)
    ]
    time_offsets = rng.sample(range(10_000), 600)
    pages = [
        (n, f"http://{hosts[n]}", f"v{n % 50}", timestamp_at(time_offsets[n] / 4))
        for n in range(600)
    ]
    pages_df = frame(pages, f"{PAGE_SCHEMA}, fetched timestamp").repartition(3)
    options = ArchiveOptions(time_col="fetched", min_revisit_bytes=3, file_bytes=20_000)
    files_df = write_archives(pages_df, str(tmp_path / "out"), options)
    assert (
        files_df.count() > 9
        and sum(count for (count,) in rows(files_df, "records")) == 600
    )

    history_df = with_capture_history(index_captures(files_df, entries_per_task=25))
    sorted_ids = sorted(
        range(600), key=lambda n: (url_key(pages[n][1]), time_offsets[n])
    )
    sorted_hosts = [hosts[n] for n in sorted_ids]
    assert rows(history_df, "position", "page_id", "capture_no", "captures") == [
        (
            position,
            n,
            position - sorted_hosts.index(hosts[n]) + 1,
            hosts.count(hosts[n]),
        )
        for position, n in enumerate(sorted_ids)
    ]
    response_ids = [
        n for (n,) in rows(history_df.filter("record_type = 'response'"), "page_id")
    ]
    assert response_ids == [n for n in range(600) if n % 50 < 10 or n >= 550]


def test_archives_are_valid_gzip_and_manifest_excludes_orphan_files(frame, tmp_path):
    (tmp_path / "abandoned.warc.gz").write_bytes(b"half a record")
    files_df = write_archives(
        frame([(1, "http://a/", "<p>hi")], PAGE_SCHEMA), str(tmp_path)
    )
    ((path, size),) = rows(files_df, "path", "bytes")
    compressed = Path(path.removeprefix("file:")).read_bytes()
    _, info, response = gzip.decompress(compressed).split(b"WARC/1.1\r\n")
    assert len(compressed) == size and info.startswith(b"WARC-Type: warcinfo\r\n")
    assert b"WARC-Date: 1970-01-01T00:00:00Z\r\n" in response
    assert response.endswith(b"Content-Length: 5\r\n\r\n<p>hi\r\n\r\n")


RECORD = encode_record({"WARC-Type": "resource"}, b"content")


@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (RECORD + RECORD[:-5], "cut off"),
        (RECORD + b"not gzip", "damaged"),
        (gzip.compress(gzip.decompress(RECORD) * 2), "not one WARC record"),
        (
            gzip.compress(gzip.decompress(RECORD).replace(b"content", b"altered")),
            "digest",
        ),
    ],
    ids=["cut off", "trailing junk", "one member", "altered"],
)
def test_corrupt_archive_raises_value_error(data, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_records(io.BytesIO(data)))


def test_empty_input_produces_no_files_and_empty_index(frame, tmp_path):
    files_df = write_archives(frame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert rows(files_df) == rows(with_capture_history(index_captures(files_df))) == []


def test_archived_captures_match_source_pages(spark, corpus_dir, supplied):
    pages = supplied("pages", "html")
    response_ids = {html: page_id for page_id, html in sorted(pages.items())}
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            None if response_ids[html] == page_id else response_ids[html],
        )
        for page_id, html in sorted(pages.items())
    ]
    report_df = queries.archived_captures(spark, corpus_dir)
    assert (
        rows(report_df, "page_id", "payload_bytes", "payload_digest", "refers_to")
        == expected
    )

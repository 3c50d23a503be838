"""Test strict parsing, title normalization and deterministic sampling hashes."""

import hashlib
import sys
import unicodedata
from datetime import date

from pyspark.sql.functions import col

from clickreel.functions.parsing import (
    parse_date,
    parse_integer,
    parse_time_ms,
    strip_space,
)
from clickreel.functions.sampling import hash_user_item
from clickreel.functions.titles import title_key
from clickreel.sources.dataset import read_table
from clickreel.sources.messages import decode_page_views
from tests.support import executed_plan, rows


def apply_to_texts(make_df, column_fn, texts):
    df = make_df([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parse_integer(frame):
    valid = {"7": 7, " +007\t": 7, "-0": 0, "\r\n5\x0b\x0c": 5, "0" * 40 + "1": 1}
    valid |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid = [
        "",
        " ",
        "+",
        "3.0",
        "1e3",
        "1 2",
        "1_0",
        "5L",
        "٣",
        "\xa05",
        "\x015",
        None,
    ]
    invalid.append(str(2**63))
    assert apply_to_texts(
        frame, parse_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_timestamps_are_parsed_as_utc(frame):
    valid = {
        "2017-02-01T10:00:05": 1_485_943_205_000,
        "2017-2-1T10:0:5": 1_485_943_205_000,
        "1969-12-31T23:59:59": -1_000,
        "0001-01-01T00:00:00": -62_135_596_800_000,
        "9999-12-31T23:59:59": 253_402_300_799_000,
    }
    invalid = [
        f"2017-02-01T10:00:05{suffix}" for suffix in ("Z", ".1", "+01:00", " ", "\n")
    ]
    invalid += [
        "2023-02-29T1:1:1",
        "2017-2-1T24:0:0",
        "2017-2-1T1:1:60",
        "2017-2-1 1:1:1",
    ]
    invalid += [
        "17-2-1T1:1:1",
        "0000-1-1T1:1:1",
        "2017-002-1T1:1:1",
        "2017-02-01",
        "now",
        "",
        None,
    ]
    assert apply_to_texts(
        frame, parse_time_ms, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date(frame):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29T",
        "0000-01-01",
        "2024",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert apply_to_texts(frame, parse_date, expected) == expected


def test_only_surrounding_whitespace_is_stripped(frame):
    expected = {
        "\t\xa0a  b\u3000\n": "a  b",
        " \u2028 ": "",
        "\u200ba": "\u200ba",
        "": "",
    }
    assert apply_to_texts(frame, strip_space, expected) == expected


def test_title_key_normalizes_titles(frame):
    expected = {
        "Amélie": "amelie",
        "Ame\u0301lie": "amelie",
        "8½": "812",
        "Alien³": "alien3",
        "Straße": "straße",
        "Søren": "søren",
        "七人の侍": "七人の侍",
        "ΟΔΟΣ": "οδοσ",
        "İⅡ ﬁ Ｚ": "iiifiz",
        "a_b !": "ab",
        "?!": "",
        None: "",
    }
    assert apply_to_texts(frame, title_key, expected) == expected


def test_title_key_matches_unicodedata_for_all_assigned_characters(frame):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    titles = [assigned[start : start + 500] for start in range(0, len(assigned), 500)]
    for title, key in apply_to_texts(frame, title_key, titles).items():
        decomposed = unicodedata.normalize("NFKD", title)
        alphanumerics = [
            c for c in decomposed if unicodedata.category(c).startswith(("L", "N"))
        ]
        assert key == "".join(map(str.lower, alphanumerics))


def test_sampling_hash_is_reproducible_outside_spark(frame):
    pairs_df = frame([(-5, 2**40)], "user_id bigint, item_id bigint")
    hash_inputs = [f"42:-5:{2**40}", f"7:sample:-5:{2**40}"]
    expected = tuple(
        int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in hash_inputs
    )
    assert rows(pairs_df, hash_user_item(42), hash_user_item(7, "sample")) == [expected]


def test_validity_filter_does_not_reparse_json_payload(spark, data_dirs):
    views_df = decode_page_views(
        read_table(spark, data_dirs["awkward"], "view_messages")
    )
    assert executed_plan(views_df).count("from_json(") == 1

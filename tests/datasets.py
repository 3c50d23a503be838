"""A small synthetic test dataset with ties, duplicates, hot keys and malformed rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickreel.sources.dataset import SCHEMAS
from tests.support import timestamp_at, epoch_ms_at, payload, timestamp_string_at

MAX_BIGINT = 2**63 - 1
CLIENTS = ["gateway"] * 5 + ["", "a", "A", " a", "b", 'c"\\', "日本", "d\ne"]
TOPICS = ["news"] * 3 + ["News", "", "1:a"]
PAGES = ["index"] * 6 + [
    "",
    "Z",
    "é",
    "e\u0301",
    "～",
    "😀",
    "a,b",
    "]",
    "\x00",
    *"pqrstu",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T10:00:00",
    "2024-02-29T24:00:00",
    "2024-02-29T23:00:00\n",
    "2024-02-29 23:00:00",
    "2024-02-29T23:00:00.5",
    "2024-02-29T23:00:00Z",
]
# Traffic bursts separated by idle periods just below, at and just above the session gap.
BURST_START_SECONDS = [0, 60, 120, 1_919, 3_720, 3_780, 7_500, 7_560, 7_680]
TITLES = [
    "Amélie",
    "AME\u0301LIE!",
    "Amelia",
    "8½",
    "812",
    "ΟΔΟΣ",
    "οδοσ",
    "Søren",
    "Soren",
    "?!",
]
TITLES += [
    "",
    "Red, Green",
    "Red",
    "\u00a0Red\t",
    "七人の侍",
    "七人の待",
    '"Q"',
    "Untitled",
    "100%0A",
]
ITEMS = [*range(-2, 28), 5_000_000_000, MAX_BIGINT]
USERS = [*range(12), 2**32 + 1, -MAX_BIGINT]


def write(folder, tables):
    """Write every raw table to ``folder`` as Parquet; those missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "page_views": _generate_views(rng),
        "page_summaries": _generate_summaries(rng),
        "view_messages": _generate_messages(rng),
        "page_requests": _generate_requests(rng),
        **{
            name: _assign_line_numbers(rng, lines)
            for name, lines in _generate_film_files(rng).items()
        },
        **_generate_graph(rng),
    }


def _random_offset_seconds(rng):
    return rng.choice(BURST_START_SECONDS) + rng.choice([0, 0, 1, 30, 59])


def _maybe_inject_edge_case(rng, value, edge_cases, probability=0.04):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_url(rng):
    url = {"topic": rng.choice(TOPICS), "page": rng.choice(PAGES)}
    return _maybe_inject_edge_case(
        rng, url, [None, {**url, "topic": None}, {**url, "page": None}]
    )


def _random_delivery(rng):
    return rng.choice([-1, 1, 2, MAX_BIGINT]), timestamp_at(
        8_000 + 1_800 * rng.randrange(4)
    )


def _generate_views(rng):
    edge_case_timestamps = [
        *INVALID_TIMESTAMPS,
        "2024-2-29T23:0:0",
        "1969-12-31T23:59:59",
        "1500-1-1T0:0:1",
    ]
    views = [
        (
            *_random_delivery(rng),
            _maybe_inject_edge_case(rng, rng.choice(CLIENTS), [None]),
            _maybe_inject_edge_case(
                rng,
                timestamp_string_at(_random_offset_seconds(rng)),
                edge_case_timestamps,
                0.08,
            ),
            _random_url(rng),
        )
        for _ in range(900)
    ]
    return views + views[:40]


def _generate_summaries(rng):
    edge_case_counts = [
        None,
        "",
        "n/a",
        "1.0",
        " +007\t",
        "-3",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
    ]
    summaries = [
        (
            *_random_delivery(rng),
            _maybe_inject_edge_case(
                rng,
                timestamp_string_at(rng.choice([0, 1, 61, 3_720, 7_560, 7_680])),
                INVALID_TIMESTAMPS,
            ),
            _random_url(rng),
            _maybe_inject_edge_case(
                rng, str(rng.choice([1, 2, 9, 10])), edge_case_counts, 0.1
            ),
        )
        for _ in range(400)
    ]
    return summaries + summaries[:20]


def _generate_messages(rng):
    messages = []
    for message_id in range(900):
        offset_seconds = _random_offset_seconds(rng)
        body = payload(
            rng.choice(CLIENTS), offset_seconds, rng.choice(PAGES), rng.choice(TOPICS)
        )
        malformed_payloads = [
            None,
            "",
            "ping",
            body[:-1],
            f"{body} x",
            f"[{body}]",
            payload(7, offset_seconds, "p"),
        ]
        delay = _maybe_inject_edge_case(
            rng, rng.choice([0, 2.5, 60]), [60.001, 900, 4_000, -45, -3_000], 0.15
        )
        messages.append(
            (
                message_id,
                timestamp_at(offset_seconds + delay),
                _maybe_inject_edge_case(rng, body, malformed_payloads, 0.06),
            )
        )
    for message_id, timestamp in enumerate(
        ["0001-1-1T0:0:0", "9999-12-31T23:59:59"], len(messages)
    ):
        clock_skew_payload = payload("a", 0, "index").replace(
            timestamp_string_at(0), timestamp
        )
        messages.append((message_id, timestamp_at(70), clock_skew_payload))
    return messages + messages[:60] + messages[:1] * 50


def _generate_requests(rng):
    return [
        (
            request_id,
            timestamp_at(
                _random_offset_seconds(rng)
                + rng.choice([-4_000, 0, 119.999, 120, 700, 90_000])
            ),
            rng.choice(
                [
                    "recommendations",
                    "recommendations",
                    "client_visits",
                    "top_pages",
                    "?",
                ]
            ),
            _maybe_inject_edge_case(rng, rng.choice(CLIENTS), [None, "stranger"], 0.2),
            _maybe_inject_edge_case(
                rng, epoch_ms_at(rng.choice(BURST_START_SECONDS)), [None, 1], 0.1
            ),
            _maybe_inject_edge_case(rng, rng.choice(TOPICS), [None, "unknown"], 0.1),
            rng.choice([None, -1, 0, 1, 3, 12, 2**31 - 1]),
        )
        for request_id in range(300)
    ]


def _generate_film_files(rng):
    years = ["1999", " 1999 ", "2000", "2001", "????", "", "1"]
    malformed_lines = [
        "",
        "#",
        "1",
        "1,",
        "a,b,c",
        "1;2;3",
        f"{MAX_BIGINT + 1},1,1",
        "1,2,3.5",
        "٣,1,1",
        "\x011,1,1",
    ]
    dates = [
        "",
        ",2021-05-01",
        ",2023-01-01",
        ",2022-02-30",
        ", 2021-05-01",
        ",2023-01-01,web",
    ]
    catalog = [
        f"{rng.choice(ITEMS[2:])},{rng.choice(years)},{rng.choice(TITLES)}"
        for _ in range(60)
    ]
    canonical = [f"{rng.choice(TITLES)},{rng.choice(years)}" for _ in range(30)]
    ratings = [
        f"{rng.choice(ITEMS + [1] * 12)},{rng.choice(USERS)},"
        f"{rng.choice(['1', '2', '3', '4', '5', ' +04 ', '0', '6'])}{rng.choice(dates)}"
        for _ in range(500)
    ]
    pairs = [
        f"{rng.choice([*USERS, 99])} ,{rng.choice([*ITEMS, 99])}\r" for _ in range(300)
    ]
    return {
        "catalog_lines": catalog + malformed_lines,
        "canonical_lines": [*canonical, "", "1999", "no comma", "two\nlines,2000"],
        "rating_lines": ratings
        + ratings[:30]
        + malformed_lines
        + ["1,77,5,2022-10-01", "500,78,3"],
        "pair_lines": pairs + malformed_lines,
    }


def _assign_line_numbers(rng, lines):
    return list(
        zip(rng.sample(range(-5, 5 * len(lines)), len(lines)), lines, strict=True)
    )


def _generate_graph(rng):
    films = [*range(60), MAX_BIGINT]
    communities = [
        (actor, rng.randrange(8) + 8 * (actor % 3))
        for actor in range(15)
        for _ in range(9)
    ]
    large_casts = [
        (actor, film) for film in range(24, 29) for actor in rng.sample(range(70), 40)
    ]
    chain = [
        (100 + step + offset, 30 + step) for step in range(6) for offset in (0, 1)
    ] + [(100, 0)]
    disconnected = [(200, 50), (-MAX_BIGINT, 50), (201, 51), (MAX_BIGINT, MAX_BIGINT)]
    acting = [
        (*credit, "ACTS_IN")
        for credit in communities + large_casts + chain + disconnected
    ]
    directors = [1, 1, 2, 300, 301]
    directing = [
        (rng.choice(directors), rng.choice(films), "DIRECTED") for _ in range(70)
    ]
    co_directors = {24: [1, 2, *range(310, 340)], 25: [2, *range(330, 350)]}
    directing += [
        (director, film, "DIRECTED")
        for film in co_directors
        for director in co_directors[film]
    ]
    users = [*range(6, 60), MAX_BIGINT]
    rated_films = films + [24] * 9
    stars = [None, float("nan"), 1.0, 3.999, 4.0, 4.0, 4.5, 5.0, 6.2]
    return {
        "movies": [(film, rng.choice([*TITLES, None])) for film in films[3:]],
        "people": [
            (person, rng.choice(["Ana", "Bo", None])) for person in range(2, 301)
        ],
        "credits": acting + acting[:20] + directing + [(1, 1, "WROTE")],
        "rated_edges": [
            (edge_id, rng.choice(users), rng.choice(rated_films), rng.choice(stars))
            for edge_id in rng.sample(range(5_000), 450)
        ],
    }

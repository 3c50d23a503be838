"""DuckDB common table expressions that define the validated query inputs."""

import unicodedata


def _parse_integer_sql(expr: str) -> str:
    whitespace = r"[ \t\n\v\f\r]*"
    return f"try_cast(regexp_extract({expr}, '^{whitespace}([+-]?[0-9]+){whitespace}$', 1) AS BIGINT)"


def _parse_time_ms_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN epoch_ms(try_strptime({expr}, '%Y-%m-%dT%H:%M:%S')) END"""


def _csv_field_sql(position: int) -> str:
    return f"string_split(raw_line, ',')[{position}]"


def _strip_whitespace_sql(expr: str) -> str:
    whitespace = r"[\t\n\v\f\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _unicode_folding_sql() -> str:
    """Build a lookup CTE mapping decomposable characters to their normalized title key form.

    DuckDB has no NFKD normalization. The lookup covers the Basic Multilingual Plane except
    Hangul syllables.
    """
    chars = [
        chr(code)
        for code in range(0x80, 0x10000)
        if unicodedata.decomposition(chr(code))
    ]
    nfkd_forms = [unicodedata.normalize("NFKD", char) for char in chars]
    folded = ["".join(map(str.lower, filter(str.isalnum, form))) for form in nfkd_forms]
    return f"""folds AS (
        SELECT unnest(string_split('{",".join(chars)}', ',')) AS letter,
            unnest(string_split('{",".join(folded)}', ',')) AS folded
    )"""


def _title_key_sql(expr: str) -> str:
    return f"""(
        SELECT coalesce(string_agg(coalesce(folded, lower(letter)), '' ORDER BY position), '')
        FROM unnest(string_split({expr}, '')) WITH ORDINALITY AS letters(letter, position)
        LEFT JOIN folds USING (letter)
        WHERE folded IS NOT NULL OR regexp_full_match(letter, '[\\p{{L}}\\p{{N}}]'))"""


def floor_time_sql(time_expr: str, interval_ms: int) -> str:
    """Return SQL that floors a millisecond timestamp to the start of its epoch-aligned interval."""
    return (
        f"({time_expr} - ({time_expr} % {interval_ms} + {interval_ms}) % {interval_ms})"
    )


def sliding_windows_sql(source: str, time_expr: str) -> str:
    """Return SQL that assigns each ``source`` row to its two sliding windows.

    ``period_ms`` holds the window start.
    """
    return f"SELECT *, {floor_time_sql(time_expr, 60_000)} - unnest([0, 60000]) AS period_ms FROM {source}"


def draw(salt: str) -> str:
    """Return SQL that hashes a row's user and item IDs for deterministic sampling."""
    return f"('0x' || left(md5('{salt}:' || user_id || ':' || item_id), 8))::BIGINT"


VIEWS = f"""
view_records AS (
    SELECT file_id, delivered_at, client_id, {_parse_time_ms_sql("ts_text")} AS event_ms, url.topic, url.page
    FROM page_views
),
views AS (SELECT * FROM view_records WHERE COLUMNS(*) IS NOT NULL)"""

COUNTERS = f"""{VIEWS},
labelled AS ({sliding_windows_sql("views", "event_ms")}),
client_visits AS (
    SELECT client_id, period_ms, topic, page, count(*) AS visits FROM labelled GROUP BY ALL
),
page_popularity AS (
    SELECT period_ms, topic, page, count(DISTINCT client_id) AS visits FROM labelled GROUP BY ALL
)"""

SUMMARIES = f"""
summary_records AS (
    SELECT file_id, delivered_at, {_parse_time_ms_sql("ts_text")} AS period_ms, url.topic, url.page,
        {_parse_integer_sql("visits")} AS visits
    FROM page_summaries
),
summaries AS (SELECT * FROM summary_records WHERE COLUMNS(*) IS NOT NULL),
latest_summaries AS (
    SELECT * FROM summaries
    QUALIFY row_number() OVER (
        PARTITION BY period_ms, topic, page ORDER BY delivered_at DESC, file_id DESC, visits DESC
    ) = 1
)"""

MESSAGES = f"""
bodies AS (
    SELECT message_id, epoch_ms(arrival_time) AS arrival_ms,
        CASE WHEN json_valid(payload) THEN payload END AS body
    FROM view_messages
),
messages AS (
    SELECT message_id, arrival_ms, body ->> '$.client_id' AS client_id,
        {_parse_time_ms_sql("(body ->> '$.timestamp')")} AS event_ms,
        body ->> '$.url.topic' AS topic, body ->> '$.url.page' AS page,
        coalesce(event_ms IS NOT NULL AND json_type(body, '$.client_id') = 'VARCHAR'
            AND json_type(body, '$.url.topic') = 'VARCHAR'
            AND json_type(body, '$.url.page') = 'VARCHAR', false) AS is_view
    FROM bodies
),
streamed AS (SELECT * EXCLUDE (is_view) FROM messages WHERE is_view),
on_time AS (SELECT * FROM streamed WHERE arrival_ms - event_ms <= 60000),
arrival_windows AS (
    SELECT * EXCLUDE (period_ms), w.period_ms AS window_start_ms,
        min(event_ms) OVER (PARTITION BY w.period_ms) AS period_ms
    FROM ({sliding_windows_sql("streamed", "arrival_ms")}) w
)"""

RECOMMENDATION_REQUESTS = """
asks AS (
    SELECT request_id, epoch_ms(requested_at) AS asked_ms, client_id, topic,
        coalesce(top_n, 10) AS n
    FROM page_requests
    WHERE request_kind = 'recommendations' AND client_id IS NOT NULL AND topic IS NOT NULL
)"""

RATINGS = f"""
rating_fields AS (
    SELECT line_no, {_parse_integer_sql(_csv_field_sql(2))} AS user_id, {_parse_integer_sql(_csv_field_sql(1))} AS item_id,
        {_parse_integer_sql(_csv_field_sql(3))}::DOUBLE AS rating
    FROM rating_lines
),
ratings AS (
    SELECT *, if({draw("42")} % 100 < 80, 'train', 'test') AS split_name
    FROM rating_fields WHERE COLUMNS(*) IS NOT NULL
),
train AS (SELECT * FROM ratings WHERE split_name = 'train'),
test AS (SELECT * FROM ratings WHERE split_name = 'test')"""

PAIRS = f"""
pair_fields AS (
    SELECT line_no, {_parse_integer_sql(_csv_field_sql(1))} AS user_id, {_parse_integer_sql(_csv_field_sql(2))} AS item_id
    FROM pair_lines
),
pairs AS (SELECT * FROM pair_fields WHERE COLUMNS(*) IS NOT NULL)"""

CATALOG_LINES = f"""
catalog_fields AS (
    SELECT line_no, {_parse_integer_sql(_csv_field_sql(1))} AS item_id,
        coalesce({_parse_integer_sql(_csv_field_sql(2))}, 0) AS release_year, {_strip_whitespace_sql(_csv_field_sql(3))} AS title,
        {_strip_whitespace_sql("array_to_string(string_split(raw_line, ',')[3:], ',')")} AS full_title
    FROM catalog_lines
),
catalog_entries AS (SELECT * FROM catalog_fields WHERE COLUMNS(*) IS NOT NULL)"""

TITLES = f"""{_unicode_folding_sql()}, {CATALOG_LINES},
keyed_entries AS (
    SELECT *, {_title_key_sql("title")} AS title_key, {_title_key_sql("full_title")} AS full_key
    FROM catalog_entries
),
catalog AS (SELECT * FROM keyed_entries QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)),
canonical_fields AS (
    SELECT line_no, {_strip_whitespace_sql("regexp_extract(raw_line, '(?s)^(.*),', 1)")} AS title,
        coalesce({_parse_integer_sql(_csv_field_sql(-1))}, 0) AS release_year
    FROM canonical_lines
),
canonical AS (SELECT *, {_title_key_sql("title")} AS title_key FROM canonical_fields),
canonical_index AS (
    SELECT release_year, title_key, count(*) AS candidates, min(title) AS title
    FROM canonical GROUP BY ALL
),
titles AS (
    SELECT item_id, release_year, if(i.candidates = 1, i.title, catalog.title) AS title,
        coalesce(i.candidates, 0) AS candidates, coalesce(i.candidates, 0) = 1 AS matched
    FROM catalog LEFT JOIN canonical_index i USING (release_year, title_key)
)"""

GRAPH = """
acts_in AS (
    SELECT DISTINCT person_id AS actor_id, movie_id FROM credits WHERE credit_kind = 'ACTS_IN'
),
directed AS (
    SELECT DISTINCT person_id AS director_id, movie_id FROM credits WHERE credit_kind = 'DIRECTED'
),
links AS (
    SELECT a.actor_id, b.actor_id AS costar_id, count(*) AS shared_movies
    FROM acts_in a JOIN acts_in b USING (movie_id) WHERE a.actor_id <> b.actor_id GROUP BY ALL
),
frequent AS (SELECT * FROM links WHERE shared_movies > 3),
high AS (SELECT * FROM rated_edges WHERE stars >= 4 AND NOT isnan(stars))"""

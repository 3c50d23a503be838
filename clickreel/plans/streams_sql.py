"""DuckDB reference queries for the expected outputs of `clickreel.plans.streams`."""

from clickreel.plans.inputs_sql import (
    GRAPH,
    MESSAGES,
    RECOMMENDATION_REQUESTS,
    floor_time_sql,
    sliding_windows_sql,
)
from clickreel.plans.pages_sql import RANKED, PAGE_TABLES_UNION, UNSEEN_POPULAR_PAGES

STREAMED_TABLES = f"""{MESSAGES},
client_visits AS (
    SELECT client_id, period_ms, topic, page, count(*) AS visits FROM arrival_windows GROUP BY ALL
),
page_popularity AS (
    SELECT DISTINCT period_ms, topic, page, count(DISTINCT client_id) AS visits
    FROM arrival_windows GROUP BY window_start_ms, period_ms, topic, page
)"""

STREAM_VIEWS_TO_TABLES = f"WITH {STREAMED_TABLES} {PAGE_TABLES_UNION}"

STREAM_EVENT_TIME_TABLES = f"""WITH {MESSAGES},
client_visits AS (
    SELECT client_id, period_ms, topic, page, count(*) AS visits
    FROM ({sliding_windows_sql("on_time", "event_ms")}) GROUP BY ALL
),
page_popularity AS (
    SELECT period_ms, topic, page, count(*) AS visits FROM client_visits GROUP BY ALL
) {PAGE_TABLES_UNION}"""

STREAM_PUBLISH_BY_CLOCK = f"""WITH {MESSAGES}
SELECT window_start_ms + 120000 AS window_end_ms, period_ms,
    max(period_ms) OVER (ORDER BY window_start_ms) AS newest_period_ms, count(*) AS views,
    count(DISTINCT [client_id, topic, page]) AS counter_rows,
    count(DISTINCT [topic, page]) AS ranking_rows
FROM arrival_windows GROUP BY window_start_ms, period_ms"""

RECOMMEND_PAGES_FROM_STREAM = f"WITH {STREAMED_TABLES}, {UNSEEN_POPULAR_PAGES}"

STREAM_DECODE_VIEWS = f"WITH {MESSAGES} SELECT * FROM streamed"

STREAM_CLIENT_VISITS = f"""WITH {MESSAGES}
SELECT client_id, period_ms, topic, page, count(*) AS visits, min(event_ms) AS first_event_ms
FROM ({sliding_windows_sql("on_time", "event_ms")}) GROUP BY ALL"""

STREAM_UNIQUE_VISITORS = f"""WITH {MESSAGES}
SELECT period_ms, topic, page, count(DISTINCT client_id) AS visitors
FROM ({sliding_windows_sql("on_time", "event_ms")}) GROUP BY ALL"""

EXACT_ARRIVAL_VISITORS = f"""WITH {MESSAGES}
SELECT window_start_ms, topic, page, count(*) AS views, count(DISTINCT client_id) AS visitors
FROM arrival_windows GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""WITH {MESSAGES}
SELECT {floor_time_sql("arrival_ms", 10_000)} AS interval_ms, count(*) AS messages,
    count(*) - count(DISTINCT message_id) AS redelivered, count(*) FILTER (NOT is_view) AS invalid,
    count(*) FILTER (is_view AND arrival_ms - event_ms > 60000) AS late,
    max(arrival_ms - event_ms) FILTER (is_view) AS max_delay_ms
FROM messages GROUP BY ALL"""

STREAM_TOP_PAGES = f"""WITH {MESSAGES},
page_popularity AS (
    SELECT period_ms, topic, page, count(DISTINCT client_id) AS visits
    FROM ({sliding_windows_sql("streamed", "event_ms")}) GROUP BY ALL
), {RANKED}
SELECT period_ms, topic, place, page, visits AS visitors FROM ranked WHERE place <= 10"""

STREAM_CLIENT_HISTORY = f"""WITH {MESSAGES}
SELECT client_id, topic, page, count(DISTINCT message_id) AS views,
    min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM streamed GROUP BY ALL"""

STREAM_CLIENT_SESSIONS = f"""WITH {MESSAGES},
paused AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY client_id ORDER BY event_ms) AS pause_ms
    FROM on_time
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000)
        OVER (PARTITION BY client_id ORDER BY event_ms) AS session
    FROM paused
)
SELECT client_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS views,
    count(DISTINCT [topic, page]) AS distinct_pages
FROM numbered GROUP BY client_id, session"""

STREAM_LIVE_RECOMMENDATIONS = f"""WITH {MESSAGES}, {RECOMMENDATION_REQUESTS},
labelled AS ({sliding_windows_sql("streamed", "arrival_ms")}),
page_popularity AS (
    SELECT period_ms, topic, page, count(DISTINCT client_id) AS visits FROM labelled GROUP BY ALL
), {RANKED},
lookbacks AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY period_ms DESC) AS age
    FROM asks JOIN (SELECT DISTINCT period_ms FROM labelled) ON period_ms + 120000 <= asked_ms
    QUALIFY age <= 3
),
seen AS (SELECT request_id, page FROM lookbacks JOIN labelled USING (client_id, topic, period_ms))
SELECT request_id, page, period_ms
FROM lookbacks JOIN ranked USING (period_ms, topic) ANTI JOIN seen USING (request_id, page)
WHERE age = 1 AND place <= n"""

STREAM_NEW_REPEAT_FANS = f"""WITH {GRAPH},
likes AS (
    SELECT director_id, user_id, min(edge_id) AS edge_id, movie_id
    FROM high JOIN directed USING (movie_id) GROUP BY ALL
)
SELECT * FROM likes
QUALIFY row_number() OVER (PARTITION BY director_id, user_id ORDER BY edge_id) = 2"""

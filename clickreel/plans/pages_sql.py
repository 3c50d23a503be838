"""DuckDB SQL equivalents of the queries in `clickreel.plans.pages`."""

from clickreel.plans.inputs_sql import (
    COUNTERS,
    MESSAGES,
    RECOMMENDATION_REQUESTS,
    SUMMARIES,
    VIEWS,
    floor_time_sql,
)

RANKED = """
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY period_ms, topic ORDER BY visits DESC, page DESC
    )::INT AS place
    FROM page_popularity
)"""

RECENT = (
    "recent AS (SELECT DISTINCT period_ms FROM page_popularity ORDER BY 1 DESC LIMIT 3)"
)

UNSEEN_POPULAR_PAGES = f"""{RANKED}, {RECENT}, {RECOMMENDATION_REQUESTS},
seen AS (SELECT client_id, topic, page FROM client_visits SEMI JOIN recent USING (period_ms))
SELECT DISTINCT request_id, client_id, topic, page
FROM asks JOIN ranked USING (topic) ANTI JOIN seen USING (client_id, topic, page)
WHERE place <= n AND period_ms = (SELECT max(period_ms) FROM recent)"""

LOADED_COUNTERS = f"""{VIEWS},
client_visits AS (
    SELECT client_id, event_ms AS period_ms, topic, page, count(*) AS visits FROM views GROUP BY ALL
)"""

LOADED_RANKING = f"""{SUMMARIES},
page_popularity AS (SELECT DISTINCT period_ms, topic, page, visits FROM summaries)"""

PAGE_TABLES_UNION = """
SELECT 'client_visits' AS table_name, * FROM client_visits
UNION ALL BY NAME SELECT 'page_popularity' AS table_name, * FROM page_popularity
UNION ALL BY NAME SELECT DISTINCT 'periods' AS table_name, period_ms FROM client_visits"""

INGEST_PAGE_VIEWS = (
    f"WITH {VIEWS} SELECT file_id, client_id, event_ms, topic, page FROM views"
)

INGEST_PAGE_SUMMARIES = (
    f"WITH {SUMMARIES} SELECT period_ms, topic, page, visits FROM summaries"
)

LOAD_VIEW_FILES = f"WITH {LOADED_COUNTERS} SELECT * FROM client_visits"

LOAD_SUMMARY_FILES = f"WITH {LOADED_RANKING} SELECT * FROM page_popularity"

RECOMMEND_PAGES_FROM_FILES = (
    f"WITH {LOADED_COUNTERS}, {LOADED_RANKING}, {UNSEEN_POPULAR_PAGES}"
)

RECOMMEND_PAGES = f"WITH {COUNTERS}, {UNSEEN_POPULAR_PAGES}"

RECENT_CLIENT_PAGES = f"""WITH {COUNTERS}, {RECENT}
SELECT client_id, topic, page, max(period_ms) AS last_period_ms
FROM client_visits SEMI JOIN recent USING (period_ms) GROUP BY ALL"""

LATEST_PERIODS = f"WITH {COUNTERS}, {RECENT} SELECT * FROM recent"

BACKFILL_PAGE_TABLES = f"WITH {COUNTERS} SELECT * FROM client_visits"

EXPIRE_PAGE_HISTORY = f"""WITH {COUNTERS}, {RECENT},
expired AS (
    SELECT period_ms FROM client_visits ANTI JOIN recent USING (period_ms)
    WHERE period_ms < (SELECT max(period_ms) FROM recent) - 7200000
)
SELECT * FROM ({PAGE_TABLES_UNION}) ANTI JOIN expired USING (period_ms)
UNION ALL
SELECT 'hourly_visits', client_id, {floor_time_sql("period_ms", 3_600_000)}, topic, page,
    sum(visits)::BIGINT
FROM client_visits SEMI JOIN expired USING (period_ms) WHERE period_ms % 120000 = 0 GROUP BY ALL"""

COUNT_UNIQUE_VISITORS = f"""WITH {COUNTERS}
SELECT period_ms, topic, page, count(*) AS views, count(DISTINCT client_id) AS visitors
FROM labelled GROUP BY ALL"""

CLIENT_PAGE_VISITS = f"""WITH {COUNTERS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY page)::INT AS place,
    page, visits
FROM page_requests JOIN client_visits USING (client_id, period_ms, topic)
WHERE request_kind = 'client_visits'"""

ANSWER_TOP_PAGE_REQUESTS = f"""WITH {COUNTERS}, {RANKED}
SELECT request_id, place, page, visits FROM page_requests JOIN ranked USING (period_ms, topic)
WHERE request_kind = 'top_pages' AND place <= coalesce(top_n, 10)"""

MERGE_VISIT_COUNTS = f"""WITH {COUNTERS},
marked AS (
    SELECT *, delivered_at = (SELECT max(delivered_at) FROM page_views) AS is_new FROM labelled
)
SELECT client_id, period_ms, topic, page, count(*) FILTER (NOT is_new) AS old_visits,
    count(*) FILTER (is_new) AS added_visits, count(*) AS visits
FROM marked GROUP BY ALL"""

UPSERT_PAGE_SUMMARIES = f"""WITH {SUMMARIES}
SELECT period_ms, topic, page, visits, file_id FROM latest_summaries"""

REGISTER_PERIODS = f"""WITH {SUMMARIES}
SELECT period_ms, row_number() OVER (ORDER BY period_ms DESC)::INT AS recency,
    recency <= 3 AS in_lookback
FROM (SELECT DISTINCT period_ms FROM summaries)"""

TOP_PAGES = f"""WITH {LOADED_RANKING}, {RANKED}
SELECT period_ms, topic, place, page, visits FROM ranked WHERE place <= 10"""

WINDOW_LABELS = f"""WITH {MESSAGES}
SELECT window_start_ms, period_ms, count(*) AS views,
    count(*) OVER (PARTITION BY period_ms) AS sharing_windows
FROM arrival_windows GROUP BY window_start_ms, period_ms"""

LABEL_STREAMED_VIEWS = f"""WITH {MESSAGES}
SELECT message_id, client_id, topic, page, window_start_ms, period_ms FROM arrival_windows"""

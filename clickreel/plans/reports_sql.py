"""DuckDB SQL equivalents of the queries in `clickreel.plans.reports`.

The ``EXACT_*`` statements compute the ground truth used to validate the approximate queries.
"""

from clickreel.plans.inputs_sql import (
    COUNTERS,
    MESSAGES,
    SUMMARIES,
    VIEWS,
    floor_time_sql,
)
from clickreel.plans.pages_sql import RANKED

HOURLY_VIEWS = f"""{VIEWS},
hourly AS (SELECT *, {floor_time_sql("event_ms", 3_600_000)} AS hour_ms FROM views)"""

AUDIT_PAGE_FILES = f"""WITH {VIEWS}, {SUMMARIES},
fields AS (
    SELECT 'views' AS source_name, file_id, event_ms AS time, topic, page,
        client_id IS NULL AS no_value
    FROM view_records
    UNION ALL
    SELECT 'summaries', file_id, period_ms, topic, page, visits IS NULL FROM summary_records
),
faults AS (
    SELECT source_name, file_id, CASE WHEN time IS NULL THEN 'time'
        WHEN topic IS NULL OR page IS NULL THEN 'url' WHEN no_value THEN 'value' END AS fault
    FROM fields
)
SELECT source_name, file_id, count(*) AS records, count(*) FILTER (fault = 'time') AS bad_time,
    count(*) FILTER (fault = 'url') AS bad_url, count(*) FILTER (fault = 'value') AS bad_value,
    count(*) FILTER (fault IS NULL) AS accepted
FROM faults GROUP BY ALL"""

RECONCILE_SUMMARIES_WITH_VIEWS = f"""WITH {VIEWS}, {SUMMARIES},
recounted AS (
    SELECT period_ms, topic, page, count(DISTINCT client_id) AS observed
    FROM (SELECT DISTINCT period_ms FROM summaries)
    JOIN views ON event_ms >= period_ms AND event_ms < period_ms + 120000
    GROUP BY ALL
)
SELECT period_ms, topic, page, visits AS reported, observed,
    CASE WHEN observed IS NULL THEN 'summary_only' WHEN visits IS NULL THEN 'views_only'
        WHEN visits = observed THEN 'equal' ELSE 'different' END AS status
FROM latest_summaries FULL JOIN recounted USING (period_ms, topic, page)"""

BACKTEST_PAGE_RECOMMENDATIONS = f"""WITH {COUNTERS}, {RANKED},
next_views AS (
    SELECT DISTINCT {floor_time_sql("event_ms", 60_000)} - 120000 AS period_ms, client_id, topic, page,
        true AS viewed
    FROM views
),
seen AS (
    SELECT DISTINCT period_ms + unnest([0, 60000, 120000]) AS period_ms, client_id, topic, page,
        true AS known
    FROM client_visits
)
SELECT period_ms, topic, count(DISTINCT client_id) AS clients,
    count(*) FILTER (known IS NULL) AS offered, count(viewed) FILTER (known IS NULL) AS hits
FROM (SELECT DISTINCT period_ms, client_id, topic FROM next_views)
JOIN (SELECT * FROM ranked WHERE place <= 10) USING (period_ms, topic)
LEFT JOIN seen USING (period_ms, client_id, topic, page)
LEFT JOIN next_views USING (period_ms, client_id, topic, page)
GROUP BY ALL"""

TRENDING_PAGES = f"""WITH {COUNTERS},
gains AS (
    SELECT now.period_ms, now.topic, now.page, now.visits AS visitors,
        coalesce(earlier.visits, 0) AS earlier_visitors, visitors - earlier_visitors AS gain
    FROM page_popularity now LEFT JOIN page_popularity earlier
    ON earlier.period_ms = now.period_ms - 120000
        AND earlier.topic = now.topic AND earlier.page = now.page
)
SELECT period_ms, topic,
    row_number() OVER (PARTITION BY period_ms, topic ORDER BY gain DESC, page DESC)::INT AS place,
    page, visitors, earlier_visitors, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10"""

TOPIC_AUDIENCE_ROLLUP = f"""WITH {HOURLY_VIEWS}
SELECT ['hour_topic', 'hour', 'topic', 'all'][grouping(hour_ms, topic) + 1] AS grain,
    hour_ms, topic,
    count(*) AS views, count(DISTINCT client_id) AS visitors, count(DISTINCT url) AS distinct_pages
FROM (SELECT *, [topic, page] AS url FROM hourly) GROUP BY CUBE (hour_ms, topic)
HAVING count(*) > 0"""

NEXT_PAGE_SUGGESTIONS = f"""WITH {VIEWS},
steps AS (
    SELECT client_id, topic, page, lead(topic) OVER w AS next_topic, lead(page) OVER w AS next_page,
        lead(event_ms) OVER w - event_ms AS pause_ms
    FROM views WINDOW w AS (PARTITION BY client_id ORDER BY event_ms, topic, page)
),
routes AS (
    SELECT topic, page, next_topic, next_page, count(DISTINCT client_id) AS clients,
        count(*) AS moves
    FROM steps WHERE pause_ms <= 1800000 AND (topic <> next_topic OR page <> next_page) GROUP BY ALL
)
SELECT topic, page, row_number() OVER (
        PARTITION BY topic, page ORDER BY clients DESC, next_topic DESC, next_page DESC
    )::INT AS place, next_topic, next_page, clients, moves
FROM routes QUALIFY place <= 10"""

EXACT_TOPIC_REACH = f"""WITH {HOURLY_VIEWS},
marked AS (
    SELECT *, hour_ms = min(hour_ms) OVER (PARTITION BY topic, client_id) AS is_first FROM hourly
)
SELECT topic, hour_ms, count(*) AS views, count(DISTINCT client_id) AS visitors,
    sum(count(DISTINCT client_id) FILTER (is_first))
        OVER (PARTITION BY topic ORDER BY hour_ms)::BIGINT AS visitors_so_far
FROM marked GROUP BY topic, hour_ms"""

EXACT_TOPIC_OVERLAP = f"""WITH {VIEWS},
audiences AS (SELECT topic, list(DISTINCT client_id) AS clients FROM views GROUP BY ALL)
SELECT a.topic AS topic_a, b.topic AS topic_b,
    len(list_intersect(a.clients, b.clients)) AS shared_clients,
    len(a.clients) + len(b.clients) - shared_clients AS either_clients
FROM audiences a JOIN audiences b ON a.topic < b.topic"""

EXACT_VIEW_COUNTS = f"""WITH {VIEWS}
SELECT 'page' AS kind, topic, page AS entity, count(*) AS views FROM views GROUP BY ALL
UNION ALL
SELECT 'client', '', client_id, count(*) FROM views GROUP BY ALL"""

EXACT_ARRIVAL_DELAYS = f"""WITH {MESSAGES}
SELECT topic, {floor_time_sql("arrival_ms", 3_600_000)} AS hour_ms,
    list_sort(list(arrival_ms - event_ms)) AS delays
FROM streamed GROUP BY ALL"""

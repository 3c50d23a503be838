"""DuckDB SQL reference implementations of the queries in `clickreel.plans.films`."""

from clickreel.plans.inputs_sql import CATALOG_LINES, PAIRS, RATINGS, TITLES, draw

INGEST_CATALOG = f"""WITH {TITLES}
SELECT line_no, item_id, release_year, title, title_key, full_title, full_key FROM keyed_entries"""

INGEST_CANONICAL_TITLES = f"WITH {TITLES} SELECT * FROM canonical"

INGEST_RATINGS = f"""WITH {RATINGS},
dates AS (SELECT line_no, string_split(raw_line, ',')[4] AS text FROM rating_lines)
SELECT line_no, user_id, item_id, rating,
    CASE WHEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text AND text >= '0001'
        THEN try_cast(text AS DATE) END AS day
FROM ratings JOIN dates USING (line_no)"""

INGEST_SCORING_PAIRS = f"WITH {PAIRS} SELECT * FROM pairs"

QUARANTINE_FILM_LINES = f"""WITH {CATALOG_LINES}, {RATINGS}, {PAIRS},
rejected AS (
    SELECT 'catalog' AS source_name, 3 AS needed, *
    FROM catalog_lines ANTI JOIN catalog_entries USING (line_no)
    UNION ALL SELECT 'ratings', 3, * FROM rating_lines ANTI JOIN ratings USING (line_no)
    UNION ALL SELECT 'pairs', 2, * FROM pair_lines ANTI JOIN pairs USING (line_no)
)
SELECT source_name, line_no, raw_line,
    if(len(string_split(raw_line, ',')) < needed, 'too_few_fields', 'not_integer') AS reason
FROM rejected"""

INDEX_CANONICAL_TITLES = f"WITH {TITLES} SELECT * FROM canonical_index"

RECONCILE_FILM_TITLES = f"WITH {TITLES} SELECT * FROM titles"

TITLE_MATCH_COVERAGE = f"""WITH {TITLES}, {RATINGS},
items AS (
    SELECT release_year, candidates,
        EXISTS (SELECT 1 FROM movies WHERE movies.title = titles.title) AS lands,
        (SELECT count(*) FROM ratings WHERE ratings.item_id = titles.item_id) AS rated
    FROM titles
)
SELECT release_year, count(*) AS films, count(*) FILTER (candidates = 1) AS matched,
    count(*) FILTER (candidates > 1) AS ambiguous, count(*) FILTER (candidates = 0) AS unmatched,
    count(*) FILTER (lands) AS in_graph, sum(rated)::BIGINT AS ratings,
    sum(if(lands, rated, 0))::BIGINT AS ratings_in_graph
FROM items GROUP BY ALL"""

# DuckDB computes edit distance on bytes, so first map each pair's characters to single bytes.
SUGGEST_TITLE_MATCHES = f"""WITH {TITLES},
compared AS (
    SELECT item_id, i.release_year AS canonical_year, i.title_key AS canonical_key,
        i.title AS canonical_title, string_split(full_key, '') AS own,
        string_split(i.title_key, '') AS other, list_distinct(own || other) AS alphabet
    FROM (SELECT * FROM catalog ANTI JOIN canonical_index USING (release_year, title_key)) c
    JOIN canonical_index i ON i.release_year BETWEEN c.release_year - 1 AND c.release_year + 1
    WHERE full_key <> '' AND i.title_key <> '' AND abs(length(full_key) - length(i.title_key)) <= 2
)
SELECT item_id, canonical_year, canonical_key, canonical_title, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN own], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
)::INT AS edits
FROM compared WHERE edits <= 2"""

GROUP_DUPLICATE_FILMS = f"""WITH {TITLES}
SELECT item_id, min(item_id) OVER film AS kept_id, count(*) OVER film AS group_size FROM catalog
WINDOW film AS (PARTITION BY release_year, full_key, if(full_key = '', item_id, NULL))"""

SPLIT_RATINGS = f"WITH {RATINGS} SELECT * FROM ratings"

SAMPLE_USER_RATINGS = f"""WITH {TITLES}, {RATINGS},
drawn AS (SELECT *, {draw("42:sample")} AS draw FROM ratings)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY draw, item_id, line_no)::INT AS place,
    item_id, title, rating
FROM drawn LEFT JOIN titles USING (item_id) WHERE draw % 100 < 10 QUALIFY place <= 10"""

EXPORT_TITLE_SCORES = f"""
SELECT user_id, place,
    coalesce(translate(title, chr(13) || chr(10), '  '), '#' || item_id)
        || ' (' || rating || ')' AS line
FROM ({SAMPLE_USER_RATINGS})"""

FILM_RATING_SUMMARY = f"""WITH {TITLES}, {RATINGS}
SELECT item_id, title, count(rating) AS ratings, count(DISTINCT user_id) AS raters,
    count(*) FILTER (rating >= 4) AS high_ratings, avg(rating) AS mean_rating
FROM titles FULL JOIN ratings USING (item_id) GROUP BY ALL"""

AUDIT_SCORING_PAIRS = f"""WITH {RATINGS}, {PAIRS},
known AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
        item_id IN (SELECT item_id FROM train) AS item_known
    FROM pairs
)
SELECT line_no, user_id, item_id,
    CASE WHEN user_known AND item_known THEN 'scorable' WHEN item_known THEN 'cold_user'
        WHEN user_known THEN 'cold_item' ELSE 'cold_both' END AS status,
    item_id IN (SELECT user_id FROM train) AND user_id IN (SELECT item_id FROM train)
        AS scorable_if_swapped
FROM known"""

BASELINE_RATING_RMSE = f"""WITH {RATINGS},
errors AS (
    SELECT 'overall_mean' AS predictor, rating - (SELECT avg(rating) FROM train) AS error FROM test
    UNION ALL SELECT 'item_mean', rating - mean
    FROM test JOIN (SELECT item_id, avg(rating) AS mean FROM train GROUP BY ALL) USING (item_id)
    UNION ALL SELECT 'user_mean', rating - mean
    FROM test JOIN (SELECT user_id, avg(rating) AS mean FROM train GROUP BY ALL) USING (user_id)
)
SELECT predictor, count(error) AS scored_rows, sqrt(avg(error * error)) AS rmse
FROM (SELECT unnest(['overall_mean', 'item_mean', 'user_mean']) AS predictor)
LEFT JOIN errors USING (predictor) GROUP BY ALL"""

_BIAS_SWEEP = """
items_{this} AS MATERIALIZED (
    SELECT item_id, count(*) AS n, sum(excess - u.bias) / (n + 10) AS bias
    FROM centred JOIN users_{last} u USING (user_id) GROUP BY item_id
),
users_{this} AS MATERIALIZED (
    SELECT user_id, count(*) AS m, sum(excess - i.bias) / (m + 10) AS bias
    FROM centred JOIN items_{this} i USING (item_id) GROUP BY user_id
)"""

FIT_RATING_BIASES = f"""WITH {RATINGS},
centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS excess FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred),
{",".join(_BIAS_SWEEP.format(last=n, this=n + 1) for n in range(10))}
SELECT 'user' AS side, user_id AS entity_id, m AS training_rows, bias FROM users_10
UNION ALL SELECT 'item', * FROM items_10"""

SIMILAR_FILMS_BY_FANS = f"""WITH {RATINGS},
fans AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4)
),
overlap AS (
    SELECT a.item_id, b.item_id AS similar_id, count(*) AS shared_fans,
        shared_fans / (a.size + b.size - shared_fans) AS similarity
    FROM fans a JOIN fans b USING (user_id) WHERE a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.size, b.size
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id)::INT AS place,
    similar_id, shared_fans, similarity
FROM overlap QUALIFY place <= 10"""

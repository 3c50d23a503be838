"""DuckDB SQL reference implementations of the queries in `clickreel.plans.graph`."""

from clickreel.plans.inputs_sql import GRAPH, RATINGS, TITLES

LANDED = f"""{TITLES}, {RATINGS},
landed AS (SELECT * FROM ratings JOIN titles USING (item_id) JOIN movies USING (title))"""

ACTORS = (
    f"{GRAPH}, actors AS (SELECT actor_id, count(*) AS films FROM acts_in GROUP BY ALL)"
)

REPEAT_FANS = f"""{GRAPH},
repeat_fans AS (
    SELECT director_id, user_id, count(DISTINCT movie_id) AS liked_movies
    FROM high JOIN directed USING (movie_id) GROUP BY ALL HAVING liked_movies >= 2
)"""

MERGE_USER_VERTICES = f"""WITH {LANDED}
SELECT user_id, user_id NOT IN (SELECT user_id FROM rated_edges) AS is_new
FROM (SELECT user_id FROM rated_edges UNION SELECT user_id FROM landed)"""

APPEND_RATING_EDGES = f"""WITH {LANDED}
SELECT user_id, movie_id, stars, false AS is_new FROM rated_edges
UNION ALL SELECT user_id, movie_id, rating, true FROM landed"""

DIRECTOR_FANS = f"""WITH {GRAPH}
SELECT director_id, person_name AS director_name, edge_id, user_id, movie_id
FROM high JOIN directed USING (movie_id) LEFT JOIN people ON person_id = director_id"""

DIRECTOR_REPEAT_FANS = f"""WITH {REPEAT_FANS}
SELECT director_id, person_name AS director_name, user_id, liked_movies
FROM repeat_fans LEFT JOIN people ON person_id = director_id"""

DIRECTORS_WITH_FANS = f"""
SELECT director_id, director_name, count(*) AS high_ratings, count(DISTINCT user_id) AS fans
FROM ({DIRECTOR_FANS}) GROUP BY ALL"""

DIRECTOR_FAN_SUGGESTIONS = f"""WITH {REPEAT_FANS},
candidates AS (
    SELECT user_id, movie_id, max(liked_movies) AS strength
    FROM repeat_fans JOIN directed USING (director_id)
    ANTI JOIN rated_edges USING (user_id, movie_id) GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, movie_id)::INT AS place,
    movie_id, strength
FROM candidates QUALIFY place <= 10"""

RATED_MOVIE_TITLES = (
    "SELECT DISTINCT title FROM movies SEMI JOIN rated_edges USING (movie_id)"
)

EXACT_ACTOR_AUDIENCE = f"""WITH {GRAPH}
SELECT actor_id, count(DISTINCT movie_id) AS rated_movies, count(DISTINCT user_id) AS audience
FROM acts_in JOIN rated_edges USING (movie_id) GROUP BY ALL"""

FREQUENT_COSTARS = f"""WITH {GRAPH}
SELECT actor_id, costar_id, person_name AS costar_name, shared_movies
FROM frequent LEFT JOIN people ON person_id = costar_id"""

COSTAR_LIKED_MOVIES = f"""WITH {GRAPH}
SELECT actor_id, costar_id, edge_id, movie_id, title
FROM frequent JOIN acts_in AS theirs(costar_id, movie_id) USING (costar_id)
ANTI JOIN acts_in USING (actor_id, movie_id)
JOIN high USING (movie_id) LEFT JOIN movies USING (movie_id)
WHERE stars > 4"""

COSTAR_UNTAPPED_AUDIENCE = f"""WITH {GRAPH},
reached AS (SELECT actor_id, user_id FROM acts_in JOIN rated_edges USING (movie_id))
SELECT actor_id, user_id, count(DISTINCT movie_id) AS loved_movies
FROM frequent JOIN acts_in AS theirs(costar_id, movie_id) USING (costar_id)
JOIN high USING (movie_id) ANTI JOIN reached USING (actor_id, user_id)
WHERE stars > 4 GROUP BY ALL"""

MOVIES_WITHOUT_ACTOR = f"""WITH {GRAPH}
SELECT actor_id, costar_id AS excluded_id, movie_id, title
FROM frequent JOIN acts_in USING (actor_id)
ANTI JOIN acts_in AS theirs(costar_id, movie_id) USING (costar_id, movie_id)
LEFT JOIN movies USING (movie_id)"""

COSTAR_COMPONENTS = f"""WITH RECURSIVE {ACTORS},
smallest(actor_id, component_id) USING KEY (actor_id) AS (
    SELECT actor_id, actor_id FROM actors
    UNION ALL
    SELECT costar_id, min(changed.component_id)
    FROM smallest changed JOIN links USING (actor_id)
    JOIN recurring.smallest known ON known.actor_id = costar_id
    WHERE changed.component_id < known.component_id GROUP BY costar_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest"""

COSTAR_SEPARATION = f"""WITH RECURSIVE {ACTORS},
reached(actor_id, hops, via_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, NULL::BIGINT FROM actors ORDER BY films DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT costar_id, min(hops) + 1, min(actor_id) FROM reached JOIN links USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY costar_id
)
SELECT actor_id, hops, via_id FROM actors LEFT JOIN reached USING (actor_id)"""

_INFLUENCE_STEP = """
ranks_{this} AS MATERIALIZED (
    SELECT actor_id, 0.15 / n + 0.85 * (coalesce(received, 0) + unclaimed / n) AS influence
    FROM actors LEFT JOIN (
        SELECT costar_id AS actor_id, sum(influence * share) AS received
        FROM ranks_{last} JOIN shares USING (actor_id) GROUP BY costar_id
    ) USING (actor_id), (
        SELECT count(*) AS n, sum(if(actor_id IN (SELECT actor_id FROM shares), 0, influence))
            AS unclaimed
        FROM ranks_{last}
    )
)"""

ACTOR_INFLUENCE = f"""WITH {ACTORS},
shares AS MATERIALIZED (
    SELECT *, shared_movies / sum(shared_movies) OVER (PARTITION BY actor_id) AS share FROM links
),
ranks_0 AS (SELECT actor_id, 1 / count(*) OVER () AS influence FROM actors),
{",".join(_INFLUENCE_STEP.format(last=n, this=n + 1) for n in range(20))}
SELECT * FROM ranks_20"""

_VOTING_STEP = """
labels_{this} AS MATERIALIZED (
    SELECT voters.actor_id, label
    FROM voters JOIN labels_{last} earlier ON earlier.actor_id = costar_id
    GROUP BY voters.actor_id, label
    QUALIFY row_number() OVER (
        PARTITION BY voters.actor_id ORDER BY sum(shared_movies) DESC, label
    ) = 1
)"""

COSTAR_COMMUNITIES = f"""WITH {ACTORS},
strong AS (SELECT * FROM links WHERE shared_movies >= 2),
voters AS MATERIALIZED (
    SELECT * FROM strong
    UNION ALL SELECT actor_id, actor_id, coalesce(max(shared_movies), 1)
    FROM actors LEFT JOIN strong USING (actor_id) GROUP BY ALL
),
labels_0 AS (SELECT actor_id, actor_id AS label FROM actors),
{",".join(_VOTING_STEP.format(last=n, this=n + 1) for n in range(10))}
SELECT actor_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels_10"""

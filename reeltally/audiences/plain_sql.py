"""Reference DuckDB queries that the tests compare the audience analyses against."""

from reeltally.operators.plain_sql import CURRENT_VOTES, LIKED_PAIRS, RATED_PAIRS

SIMILAR_MOVIES = f"""
WITH {CURRENT_VOTES},
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_raters,
           corr(a.rating, b.rating) AS similarity
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 10 AND count(*) * sum(a.rating * b.rating) > sum(a.rating) * sum(b.rating))
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC,
                               shared_raters DESC, similar_movie_id) AS INTEGER) AS place,
       similar_movie_id, shared_raters, similarity
FROM pairs QUALIFY place <= 10"""

MOVIE_FAMILIES = f"""
WITH RECURSIVE {RATED_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM rated),
linked AS (
    SELECT a.movie_id, b.movie_id AS other
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 3 AND 5 * count(*) >= a.size + b.size - count(*)),
reached AS (
    SELECT movie_id, other FROM linked
    UNION
    SELECT reached.movie_id, linked.other
    FROM reached JOIN linked ON reached.other = linked.movie_id)
SELECT movie_id, min(other) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM linked WHERE linked.movie_id = reached.movie_id) AS links
FROM reached GROUP BY movie_id"""

MOVIE_CENTRALITY = f"""
WITH RECURSIVE {LIKED_PAIRS},
edges AS (
    SELECT *, count(*) OVER (PARTITION BY is_movie, node) AS links
    FROM (SELECT true AS is_movie, movie_id AS node, user_id AS neighbor FROM liked
          UNION ALL SELECT false, user_id, movie_id FROM liked)),
walk (step, is_movie, node, value) AS (
    SELECT DISTINCT 0, is_movie, node, CAST(1 AS DOUBLE) FROM edges
    UNION ALL
    SELECT step + 1, NOT is_movie, neighbor, 0.15 + 0.85 * sum(value / links)
    FROM walk JOIN edges USING (is_movie, node) WHERE step < 10 GROUP BY step, is_movie, neighbor)
SELECT node AS movie_id, (SELECT count(*) FROM liked WHERE liked.movie_id = node) AS fans,
       value AS centrality
FROM walk WHERE step = 10 AND is_movie"""

_LIKED_TOGETHER = f"""{LIKED_PAIRS},
ones AS (SELECT movie_id, count(*) AS fans FROM liked GROUP BY movie_id),
twos AS (
    SELECT a.movie_id AS first, b.movie_id AS second, count(*) AS fans
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id)"""

ALSO_LIKED_RULES = f"""
WITH {_LIKED_TOGETHER},
leaders AS (
    SELECT movie_id AS liked_a, NULL AS liked_b, fans AS leading_fans, user_id
    FROM ones JOIN liked USING (movie_id)
    UNION ALL
    SELECT first, second, fans, a.user_id
    FROM twos JOIN liked a ON a.movie_id = first
    JOIN liked b ON b.movie_id = second AND b.user_id = a.user_id
    WHERE first < second AND fans >= 25)
SELECT liked_a, liked_b, movie_id AS then_movie_id, count(*) AS fans,
       count(*) / leading_fans AS confidence,
       count(*) / leading_fans * (SELECT count(DISTINCT user_id) FROM liked) / ones.fans AS lift
FROM leaders JOIN liked USING (user_id) JOIN ones USING (movie_id)
WHERE movie_id <> liked_a AND movie_id IS DISTINCT FROM liked_b
GROUP BY liked_a, liked_b, movie_id, leading_fans, ones.fans
HAVING count(*) >= 25 AND 2 * count(*) >= leading_fans"""

NEIGHBOR_RECOMMENDATIONS = f"""
WITH {_LIKED_TOGETHER},
neighbors AS (
    SELECT first, second, twos.fans / sqrt(a.fans * b.fans) AS similarity
    FROM twos JOIN ones a ON a.movie_id = first JOIN ones b ON b.movie_id = second
    WHERE twos.fans >= 3
    QUALIFY row_number() OVER (
        PARTITION BY first ORDER BY round(similarity, 9) DESC, second) <= 10),
scored AS (
    SELECT user_id, second AS movie_id, sum(similarity) AS score, count(*) AS supporters
    FROM liked JOIN neighbors ON liked.movie_id = first GROUP BY user_id, second)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)
            AS INTEGER) AS place,
       movie_id, score, supporters
FROM scored ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 5"""

# The most-rated movie would pair up nearly all users, so it is counted outside the self-join.
LOOKALIKE_ACCOUNTS = f"""
WITH {RATED_PAIRS},
hit AS (SELECT movie_id FROM rated GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
sizes AS (
    SELECT user_id, count(*) AS size, count(*) FILTER (movie_id IN (FROM hit)) AS hits
    FROM rated GROUP BY user_id HAVING size >= 10),
active AS (SELECT * FROM rated JOIN sizes USING (user_id) ANTI JOIN hit USING (movie_id))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) + a.hits * b.hits AS shared_movies,
       a.size + b.size - shared_movies AS either_movies, shared_movies / either_movies AS similarity
FROM active a JOIN active b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
WHERE 10 * least(a.size, b.size) >= 7 * greatest(a.size, b.size)
GROUP BY a.user_id, b.user_id, a.size, b.size, a.hits, b.hits
HAVING 10 * shared_movies >= 7 * either_movies"""

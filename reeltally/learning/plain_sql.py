"""DuckDB reference queries that the tests use to verify the iterative scores."""

from reeltally.operators.plain_sql import CURRENT_VOTES

_UNADJUSTED_SCORES = f"""{CURRENT_VOTES},
plain AS (
    SELECT movie_id, count(*) AS votes, avg(rating) AS mean_rating FROM latest GROUP BY movie_id)"""

BIAS_ADJUSTED_SCORES = f"""
WITH RECURSIVE {_UNADJUSTED_SCORES},
centered AS (SELECT movie_id, user_id, rating - avg(rating) OVER () AS excess FROM latest),
offsets (sweep, movie_id, movie_offset) AS (
    SELECT 1, movie_id, sum(excess) / (count(*) + 25) FROM centered GROUP BY movie_id
    UNION ALL
    SELECT sweep + 1, movie_id, sum(excess - user_offset) / (count(*) + 25)
    FROM (SELECT *, sum(excess - movie_offset) OVER by_user / (count(*) OVER by_user + 10)
                    AS user_offset
          FROM centered JOIN offsets USING (movie_id) WHERE sweep < 10
          WINDOW by_user AS (PARTITION BY user_id))
    GROUP BY sweep, movie_id)
SELECT plain.*, (SELECT avg(rating) FROM latest) + movie_offset AS adjusted_rating
FROM plain JOIN offsets USING (movie_id) WHERE sweep = 10"""

TRUST_WEIGHTED_SCORES = f"""
WITH RECURSIVE {_UNADJUSTED_SCORES},
scores (sweep, movie_id, score) AS (
    SELECT 1, movie_id, mean_rating FROM plain
    UNION ALL
    SELECT sweep + 1, movie_id, sum(weight * rating) / sum(weight)
    FROM (SELECT *, 1 / (1 + avg((rating - score) ^ 2) OVER (PARTITION BY user_id)) AS weight
          FROM latest JOIN scores USING (movie_id) WHERE sweep < 5)
    GROUP BY sweep, movie_id)
SELECT plain.*, score AS trusted_rating FROM plain JOIN scores USING (movie_id) WHERE sweep = 5"""

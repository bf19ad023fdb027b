"""DuckDB reference queries for the data quality checks, used to verify results in tests."""

from reeltally.operators.plain_sql import (
    CURRENT_VOTES,
    DATED_TITLES,
    HAS_REQUIRED_FIELDS,
    JOINED_RATINGS,
    KNOWN_YEAR,
    REVISIONS,
    SUMMARY_COLUMNS,
    VALID_VOTES,
)
from reeltally.quality.spellings import PART_MARK, TOKEN

SHARD_ROW_COUNTS = """
SELECT shard, count(*) AS row_count, count(rating) AS rated_rows,
       count(DISTINCT movie_id) AS movies, min(movie_id) AS min_movie_id,
       max(movie_id) AS max_movie_id, CAST(min(rating_date) AS DATE) AS first_day,
       CAST(max(rating_date) AS DATE) AS last_day
FROM ratings GROUP BY ROLLUP (shard)"""

SOURCE_CHECKS = f"""
WITH checks (check_name, checked_rows, failing_rows) AS (
    SELECT 'movie_null', count(*), count(*) - count(movie_id) FROM ratings
    UNION ALL SELECT 'user_null', count(*), count(*) - count(user_id) FROM ratings
    UNION ALL SELECT 'rating_null', count(*), count(*) - count(rating) FROM ratings
    UNION ALL SELECT 'date_null', count(*), count(*) - count(rating_date) FROM ratings
    UNION ALL SELECT 'rating_range', count(*), count(*) FILTER (rating NOT BETWEEN 1 AND 5)
              FROM ratings
    UNION ALL SELECT 'movie_unlisted', count(*), count(movie_id) FILTER (
                  movie_id NOT IN (SELECT movie_id FROM titles WHERE movie_id IS NOT NULL))
              FROM ratings
    UNION ALL SELECT 'pair_repeated', (SELECT count(*) FROM ratings),
                  count(*) - count(DISTINCT (movie_id, user_id))
              FROM ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT 'title_id_null', count(*), count(*) - count(movie_id) FROM titles
    UNION ALL SELECT 'title_id_repeated', count(*), count(movie_id) - count(DISTINCT movie_id)
              FROM titles
    UNION ALL SELECT 'year_unknown', count(*), count(*) - count({KNOWN_YEAR}) FROM titles
    UNION ALL SELECT 'title_null', count(*), count(*) - count(title) FROM titles)
SELECT *, failing_rows = 0 AS passed FROM checks"""

JOIN_LOSS_AUDIT = f"""
WITH {DATED_TITLES},
looked_up AS (
    SELECT shard, movie_id,
           (SELECT count(*) FROM titles t WHERE t.movie_id = r.movie_id) AS listed,
           (SELECT count(*) FROM dated d WHERE d.movie_id = r.movie_id) AS joining
    FROM ratings r)
SELECT shard, count(*) AS input_rows, count(*) - count(movie_id) AS null_key_rows,
       count(movie_id) FILTER (listed = 0) AS unlisted_rows,
       count(*) FILTER (listed > 0 AND joining = 0) AS no_year_rows,
       count(*) FILTER (joining > 0) AS matched_rows, CAST(sum(joining) AS BIGINT) AS output_rows
FROM looked_up GROUP BY shard"""

CATALOG_COVERAGE = f"""
WITH {DATED_TITLES},
counted AS (
    SELECT movie_id, count(*) FILTER (is_rating) AS rating_rows,
           count(*) FILTER (NOT is_rating) AS title_rows
    FROM (SELECT movie_id, true AS is_rating FROM ratings
          UNION ALL SELECT movie_id, false FROM titles)
    WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id,
       CASE WHEN title_rows = 0 THEN 'unlisted' WHEN rating_rows = 0 THEN 'unrated'
            WHEN movie_id IN (SELECT movie_id FROM dated) THEN 'covered'
            ELSE 'no_year' END AS coverage,
       rating_rows, title_rows
FROM counted"""

CATALOG_ID_CONFLICTS = f"""
WITH listed AS (
    SELECT movie_id, count(*) AS title_rows, count(DISTINCT (known_year, title)) AS variants,
           count(known_year) AS joining_rows
    FROM (SELECT *, {KNOWN_YEAR} AS known_year FROM titles)
    WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2)
SELECT *, greatest(joining_rows - 1, 0)
          * (SELECT count(rating) FROM ratings r WHERE r.movie_id = listed.movie_id) AS extra_votes
FROM listed"""

MERGED_TITLE_GROUPS = f"""
WITH {JOINED_RATINGS},
movies AS (
    SELECT title, year_of_release, movie_id, count(*) AS votes, avg(rating) AS mean
    FROM joined WHERE rating IS NOT NULL GROUP BY title, year_of_release, movie_id)
SELECT title, year_of_release, list(movie_id ORDER BY movie_id) AS movie_ids,
       CAST(sum(votes) AS BIGINT) AS votes_number, min(mean) AS lowest_mean,
       max(mean) AS highest_mean
FROM movies GROUP BY title, year_of_release HAVING count(*) >= 2"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
NEAR_DUPLICATE_TITLES = f"""
WITH {DATED_TITLES},
forms AS (
    SELECT DISTINCT year_of_release, title,
           regexp_extract_all(trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' '), '(?s).')
               AS chars
    FROM dated WHERE title IS NOT NULL),
pairs AS (
    SELECT a.year_of_release, a.title AS title_a, b.title AS title_b, a.chars AS chars_a,
           b.chars AS chars_b, list_sort(list_distinct(a.chars || b.chars)) AS alphabet
    FROM forms a JOIN forms b ON a.year_of_release = b.year_of_release AND a.title < b.title
    WHERE abs(len(a.chars) - len(b.chars)) <= 2)
SELECT year_of_release, title_a, title_b,
       CAST(levenshtein(
           concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN chars_a], '')),
           concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN chars_b], '')))
           AS INTEGER) AS edits
FROM pairs WHERE edits <= 2 AND 10 * edits <= greatest(len(chars_a), len(chars_b))"""

_TITLE_MARKERS_SQL = """
list_filter(regexp_extract_all(lower({title}), $${token}$$),
            lambda word: regexp_full_match(word, $${mark}$$))"""
_MARKS_A, _MARKS_B = (
    _TITLE_MARKERS_SQL.format(title=f"title_{s}", token=TOKEN, mark=PART_MARK)
    for s in "ab"
)

UNIFIED_TITLE_SUMMARY = f"""
WITH RECURSIVE {JOINED_RATINGS},
links AS (
    SELECT year_of_release, unnest([title_a, title_b]) AS title, unnest([title_b, title_a]) AS other
    FROM ({NEAR_DUPLICATE_TITLES})
    WHERE {_MARKS_A} = {_MARKS_B}),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.year_of_release, r.title, l.other
    FROM reached r JOIN links l ON (r.year_of_release, r.other) = (l.year_of_release, l.title)),
voted AS (SELECT year_of_release, title AS other, count(rating) AS votes FROM joined GROUP BY ALL),
renamed AS (
    SELECT * FROM reached JOIN voted USING (year_of_release, other)
    QUALIFY row_number() OVER (PARTITION BY year_of_release, title ORDER BY votes DESC, other) = 1)
SELECT {SUMMARY_COLUMNS}
FROM (SELECT coalesce(other, title) AS title, year_of_release, rating
      FROM joined LEFT JOIN renamed USING (year_of_release, title))
GROUP BY title, year_of_release"""

FEED_HEALTH = f"""
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
           CASE WHEN NOT ({HAS_REQUIRED_FIELDS}) OR rating NOT BETWEEN 1 AND 5 THEN 'unusable'
                WHEN rating IS NULL THEN 'withdrawal' ELSE 'vote' END AS kind,
           date_diff('microsecond', rating_date, received_at) / 3600e6 AS delay
    FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS events,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies, count(*) FILTER (kind = 'vote') AS votes,
       count(*) FILTER (kind = 'withdrawal') AS withdrawals,
       count(*) FILTER (kind = 'unusable') AS unusable, count(*) FILTER (delay > 24) AS late,
       count(*) FILTER (delay < 0) AS ahead, max(delay) AS longest_delay_hours
FROM events GROUP BY received_day"""

RATING_TRANSITIONS = f"""
WITH {CURRENT_VOTES}, {REVISIONS},
moves AS (
    SELECT latest.rating AS old_rating, revisions.rating AS new_rating
    FROM revisions LEFT JOIN latest USING (movie_id, user_id)
    WHERE coalesce(revisions.rating_date >= latest.rating_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, user_id ORDER BY revisions.rating_date DESC, event_id DESC) = 1)
SELECT old_rating, new_rating, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY old_rating) AS share
FROM moves GROUP BY old_rating, new_rating"""

RATING_DRIFT = f"""
WITH {VALID_VOTES},
sides AS (
    SELECT side, movie_id, count(*) AS votes, avg(rating) AS mean, var_samp(rating) / votes AS error
    FROM (SELECT 'history' AS side, movie_id, rating FROM valid
          UNION ALL
          SELECT DISTINCT ON (event_id) 'feed', movie_id, rating FROM rating_feed
          WHERE {HAS_REQUIRED_FIELDS} AND rating BETWEEN 1 AND 5)
    GROUP BY side, movie_id HAVING votes >= 25)
SELECT movie_id, h.votes AS history_votes, h.mean AS history_mean, f.votes AS feed_votes,
       f.mean AS feed_mean,
       (f.mean - h.mean) / nullif(sqrt(f.error + h.error), 0) AS standard_errors,
       abs(f.mean - h.mean) > 3 * sqrt(f.error + h.error) AS drifted
FROM sides h JOIN sides f USING (movie_id) WHERE h.side = 'history' AND f.side = 'feed'"""

"""DuckDB reference queries that the tests compare the maintenance jobs against."""

from reeltally.operators.plain_sql import (
    AVG_RATING,
    CURRENT_VOTES,
    DATED_TITLES,
    KNOWN_YEAR,
    RATED_EVENTS,
    REVISIONS,
    SUMMARY_COLUMNS,
    VALID_VOTES,
)

OPTIMIZE_RATINGS_LAYOUT = """
SELECT CAST(rating_date AS DATE) AS rating_day, count(*) AS row_count,
       count(DISTINCT movie_id) AS movies, min(movie_id) AS min_movie_id,
       max(movie_id) AS max_movie_id, TRY_CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
FROM ratings GROUP BY rating_day"""

RATINGS_IN_DATE_RANGE = """
SELECT * FROM ratings
WHERE rating_date >= TIMESTAMP '2024-02-15 12:00:00' AND rating_date < TIMESTAMP '2024-03-15'"""

APPEND_FEED_PARTITIONS = f"""
WITH {RATED_EVENTS}
SELECT CAST(rating_date AS DATE) AS rating_day, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       TRY_CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
FROM (SELECT rating, rating_date, false AS added FROM ratings
      UNION ALL SELECT rating, rating_date, true FROM rated_events)
GROUP BY rating_day"""

CURRENT_RATINGS = f"WITH {CURRENT_VOTES} SELECT * FROM latest"

ERASE_USERS = f"""
WITH {CURRENT_VOTES},
stored AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM erasure_requests), false) AS erased
    FROM (SELECT user_id, rating, rating_date, false AS is_current FROM ratings
          UNION ALL SELECT user_id, rating, rating_date, true FROM latest))
SELECT CAST(rating_date AS DATE) AS rating_day,
       count(*) FILTER (NOT is_current AND erased) AS rows_erased,
       count(*) FILTER (NOT is_current AND NOT erased) AS rows_kept,
       count(DISTINCT user_id) FILTER (NOT erased) AS users_kept,
       TRY_CAST(coalesce(sum(rating) FILTER (NOT is_current AND NOT erased), 0) AS BIGINT)
           AS rating_sum,
       count(*) FILTER (is_current AND erased) AS current_erased,
       count(*) FILTER (is_current AND NOT erased) AS current_kept, bool_or(erased) AS rewritten
FROM stored GROUP BY rating_day"""

MERGE_RATING_FEED = f"""
WITH {VALID_VOTES}, {REVISIONS}
SELECT * FROM (
    SELECT * FROM revisions
    UNION ALL SELECT movie_id, user_id, rating, rating_date, NULL FROM valid)
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY movie_id, user_id
    ORDER BY rating_date DESC, event_id DESC NULLS LAST, rating DESC) = 1"""

_YEAR = "CASE WHEN NOT isnan(year_of_release) THEN year_of_release END"

_MERGED_TITLES = f"""
merged AS (
    SELECT movie_id, {_YEAR} AS year_of_release, title, change_id FROM title_changes
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT movie_id, {_YEAR}, title, NULL FROM titles ANTI JOIN title_changes USING (movie_id))"""

MERGE_TITLE_CHANGES = f"WITH {_MERGED_TITLES} SELECT * FROM merged"

PROPAGATE_TITLE_CHANGES = f"""
WITH {_MERGED_TITLES}
SELECT movie_id, user_id, rating, rating_date, {KNOWN_YEAR} AS year_of_release, title
FROM ratings JOIN merged USING (movie_id) WHERE {KNOWN_YEAR} IS NOT NULL"""

_CATALOG_STATES = f"""
states AS (
    SELECT movie_id, changed_at, NOT removed AS listed,
           CASE WHEN NOT removed THEN {_YEAR} END AS year,
           CASE WHEN NOT removed THEN title END AS name
    FROM title_changes
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT movie_id, NULL, true, {_YEAR}, title FROM titles WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY {_YEAR} NULLS LAST, title NULLS LAST) = 1)"""

TITLE_HISTORY = f"""
WITH {_CATALOG_STATES},
turns AS (
    SELECT * FROM states
    QUALIFY (listed, year, name) IS DISTINCT FROM
            lag((listed, year, name)) OVER (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST))
SELECT movie_id, CAST(count(*) FILTER (listed) OVER in_time AS INTEGER) AS version_no,
       year AS year_of_release, name AS title, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST)
QUALIFY listed"""

FEED_TITLES_AS_OF = f"""
WITH {_CATALOG_STATES}
SELECT event_id, f.movie_id, received_at, coalesce(s.listed, false) AS listed,
       year AS year_of_release, name AS title
FROM rating_feed f LEFT JOIN states s
  ON s.movie_id = f.movie_id AND coalesce(changed_at, TIMESTAMP '-infinity') <= received_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC NULLS LAST) = 1"""

CLEAN_TITLE_SUMMARY = f"""
WITH {CURRENT_VOTES}, {DATED_TITLES},
entries AS (
    SELECT * FROM dated QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY year_of_release, title NULLS LAST) = 1)
SELECT {SUMMARY_COLUMNS} FROM latest JOIN entries USING (movie_id)
GROUP BY title, year_of_release"""

REFRESH_TITLE_SUMMARY = f"""
WITH {RATED_EVENTS}, {DATED_TITLES}
SELECT {SUMMARY_COLUMNS}
FROM (SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM rated_events)
JOIN dated USING (movie_id) GROUP BY title, year_of_release"""

_SUMMARY_DIFF = """
compared AS (
    SELECT title, year AS year_of_release,
           max(votes) FILTER (side = 'old') AS old_votes,
           max(votes) FILTER (side = 'new') AS new_votes,
           max(mean) FILTER (side = 'old') AS old_avg, max(mean) FILTER (side = 'new') AS new_avg
    FROM sides GROUP BY title, year)
SELECT title, year_of_release,
       CASE WHEN old_votes IS NULL THEN 'added' WHEN new_votes IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_kind,
       old_votes, new_votes, old_avg, new_avg
FROM compared WHERE (old_votes, old_avg) IS DISTINCT FROM (new_votes, new_avg)"""

SUMMARY_CHANGE_REPORT = f"""
WITH {_MERGED_TITLES},
catalogs AS (
    SELECT 'old' AS side, movie_id, {KNOWN_YEAR} AS year, title FROM titles
    UNION ALL SELECT 'new', movie_id, {KNOWN_YEAR}, title FROM merged),
sides AS (
    SELECT side, title, year, count(rating) AS votes, {AVG_RATING} AS mean
    FROM ratings JOIN catalogs USING (movie_id) WHERE year IS NOT NULL GROUP BY side, title, year),
{_SUMMARY_DIFF}"""

SUMMARY_CLEANING_REPORT = f"""
WITH {DATED_TITLES},
sides AS (
    SELECT 'old' AS side, title, year_of_release AS year, count(rating) AS votes,
           {AVG_RATING} AS mean
    FROM ratings JOIN dated USING (movie_id) GROUP BY title, year_of_release
    UNION ALL
    SELECT 'new', title, year_of_release, votes_number, avg_rating FROM ({CLEAN_TITLE_SUMMARY})),
{_SUMMARY_DIFF}"""

"""Shared fragments of the DuckDB reference queries that the tests compare the Spark jobs against.

The reference queries define expected results as simply as possible and are not designed to scale.
"""

KNOWN_YEAR = "TRY_CAST(trunc(year_of_release) AS INTEGER)"

DECADE = "CAST(trunc(year_of_release / 10) * 10 AS INTEGER)"

# Convert hundredths via a string, since dividing a large double by 100 would round a second time.
AVG_RATING = """
CAST(sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating))
     // (2 * nullif(count(rating), 0))) || 'e-2' AS DOUBLE)"""

SUMMARY_COLUMNS = f"""
title, year_of_release, {DECADE} AS decade, {AVG_RATING} AS avg_rating,
count(rating) AS votes_number"""

DATED_TITLES = f"""
dated AS (
    SELECT * FROM (SELECT movie_id, {KNOWN_YEAR} AS year_of_release, title FROM titles)
    WHERE year_of_release IS NOT NULL)"""

JOINED_RATINGS = f"""{DATED_TITLES},
joined AS (SELECT * FROM ratings JOIN dated USING (movie_id))"""

MOVIE_DECADES = f"""{DATED_TITLES},
decades AS (SELECT movie_id, min({DECADE}) AS decade FROM dated GROUP BY movie_id)"""

HAS_REQUIRED_FIELDS = (
    "movie_id IS NOT NULL AND user_id IS NOT NULL AND rating_date IS NOT NULL"
)

VALID_VOTES = f"""
valid AS (
    SELECT *, CAST(rating_date AS DATE) AS rating_day,
           CAST(date_trunc('month', rating_date) AS DATE) AS rating_month
    FROM ratings WHERE {HAS_REQUIRED_FIELDS} AND rating BETWEEN 1 AND 5)"""

CURRENT_VOTES = f"""{VALID_VOTES},
latest AS (
    SELECT movie_id, user_id, rating, rating_date,
           count(*) OVER (PARTITION BY movie_id, user_id) AS versions
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, user_id ORDER BY rating_date DESC, rating DESC) = 1)"""

RATED_PAIRS = """
rated AS (
    SELECT DISTINCT movie_id, user_id FROM ratings
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL)"""

LIKED_PAIRS = """
liked AS (
    SELECT DISTINCT movie_id, user_id FROM ratings
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating IN (4, 5))"""

RATED_EVENTS = """
rated_events AS (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"""

REVISIONS = f"""
revisions AS (
    SELECT movie_id, user_id, rating, rating_date, event_id FROM rating_feed
    WHERE {HAS_REQUIRED_FIELDS} AND (rating IS NULL OR rating BETWEEN 1 AND 5))"""

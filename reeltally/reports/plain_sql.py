"""DuckDB reference queries that the tests compare the reports against."""

from reeltally.operators.plain_sql import (
    AVG_RATING,
    CURRENT_VOTES,
    DECADE,
    JOINED_RATINGS,
    MOVIE_DECADES,
    SUMMARY_COLUMNS,
    VALID_VOTES,
)

TITLE_SUMMARY = f"""
WITH {JOINED_RATINGS}
SELECT {SUMMARY_COLUMNS} FROM joined GROUP BY title, year_of_release"""

TOP_RATED_TITLES = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, votes_number DESC, title NULLS LAST,
                               year_of_release) AS INTEGER) AS place, *
FROM ({TITLE_SUMMARY}) WHERE votes_number > 0 QUALIFY place <= 10"""

MOST_VOTED_TITLES = f"""
SELECT CAST(row_number() OVER (ORDER BY votes_number DESC, avg_rating DESC, title NULLS LAST,
                               year_of_release) AS INTEGER) AS place, *
FROM ({TITLE_SUMMARY}) WHERE votes_number > 0 QUALIFY place <= 10"""

TOP_TITLES_PER_DECADE = f"""
SELECT decade,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC, votes_number DESC,
                               title NULLS LAST, year_of_release) AS INTEGER) AS place,
       title, year_of_release, avg_rating, votes_number
FROM ({TITLE_SUMMARY}) WHERE votes_number >= 25 QUALIFY place <= 10"""

REMAKE_COMPARISON = f"""
WITH voted AS (SELECT * FROM ({TITLE_SUMMARY}) WHERE votes_number > 0)
SELECT remake.title, remake.year_of_release, remake.avg_rating, remake.votes_number,
       earlier.year_of_release AS earlier_year_of_release, earlier.avg_rating AS earlier_avg_rating,
       earlier.votes_number AS earlier_votes_number
FROM voted remake ASOF JOIN voted earlier
  ON remake.title = earlier.title AND remake.year_of_release > earlier.year_of_release"""

WEIGHTED_TITLE_RANKING = f"""
WITH {JOINED_RATINGS},
scored AS (
    SELECT title, year_of_release, count(*) AS votes_number,
           (sum(rating) + 25 * (SELECT avg(rating) FROM joined)) / (count(*) + 25) AS score
    FROM joined WHERE rating IS NOT NULL GROUP BY title, year_of_release)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, votes_number DESC, title NULLS LAST,
                             year_of_release) AS place
FROM scored"""

TITLE_RATING_DISTRIBUTION = f"""
WITH {JOINED_RATINGS}
SELECT title, year_of_release, count(*) AS votes_number,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       median(CAST(rating AS DOUBLE)) AS median_rating, stddev_pop(rating) AS rating_stddev
FROM joined WHERE rating BETWEEN 1 AND 5 GROUP BY title, year_of_release"""

SERIES_SUMMARY = f"""
WITH {JOINED_RATINGS}
SELECT trim(split_part(title, ':', 1), ' ') AS series_name, count(DISTINCT title) AS instalments,
       min(year_of_release) AS first_year, max(year_of_release) AS last_year,
       count(*) AS votes_number, {AVG_RATING} AS avg_rating
FROM joined WHERE rating IS NOT NULL AND series_name <> ''
GROUP BY series_name HAVING instalments >= 2"""

DECADE_ROLLUP = f"""
WITH {JOINED_RATINGS}
SELECT ['year', 'decade', NULL, 'all'][grouping(decade, year_of_release) + 1] AS grain,
       decade, year_of_release, count(DISTINCT movie_id) AS movies,
       count(DISTINCT user_id) AS raters, count(rating) AS votes_number, {AVG_RATING} AS avg_rating
FROM (SELECT *, {DECADE} AS decade FROM joined) GROUP BY ROLLUP (decade, year_of_release)"""

RATING_BY_MOVIE_AGE = f"""
WITH {JOINED_RATINGS}
SELECT year(rating_date) - year_of_release AS age_years, count(DISTINCT movie_id) AS movies,
       count(*) AS votes_number, {AVG_RATING} AS avg_rating
FROM joined WHERE rating IS NOT NULL AND rating_date IS NOT NULL GROUP BY age_years"""

TITLE_DRILLDOWN = f"""
WITH found AS (
    SELECT movie_id, min(title) AS title FROM titles
    WHERE regexp_matches(title, '[Hh][Aa][Rr][Bb][Oo][Rr]') GROUP BY movie_id)
SELECT movie_id, CAST(date_trunc('month', rating_date) AS DATE) AS rating_month, title,
       count(rating) AS votes_number, {AVG_RATING} AS avg_rating
FROM ratings JOIN found USING (movie_id) WHERE rating_date IS NOT NULL
GROUP BY movie_id, rating_month, title"""

_MONTHS = f"""{VALID_VOTES},
months AS (
    SELECT CAST(unnest(generate_series(min(rating_month), max(rating_month), INTERVAL 1 MONTH))
                AS DATE) AS rating_month
    FROM valid),
with_cohort AS (
    SELECT *, min(rating_month) OVER (PARTITION BY user_id) AS cohort_month FROM valid)"""

MONTHLY_RATING_ACTIVITY = f"""
WITH {_MONTHS}
SELECT rating_month, count(rating) AS votes, count(DISTINCT user_id) AS raters,
       count(DISTINCT user_id) FILTER (cohort_month = rating_month) AS new_raters,
       count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       count(rating) - lag(count(rating)) OVER (ORDER BY rating_month) AS votes_change
FROM months LEFT JOIN with_cohort USING (rating_month) GROUP BY rating_month"""

USER_COHORT_RETENTION = f"""
WITH {_MONTHS},
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM with_cohort GROUP BY 1),
grid AS (SELECT * FROM cohorts JOIN months ON rating_month >= cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, rating_month) AS INTEGER) AS months_since,
       cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM grid LEFT JOIN with_cohort USING (cohort_month, rating_month)
GROUP BY cohort_month, rating_month, cohort_users"""

MONTHLY_MOVIE_CHART = f"""
WITH {VALID_VOTES},
ranked AS (
    SELECT rating_month,
           CAST(row_number() OVER (PARTITION BY rating_month
                ORDER BY count(*) DESC, sum(rating) DESC, movie_id) AS INTEGER) AS place,
           movie_id, count(*) AS votes, avg(rating) AS mean_rating
    FROM valid GROUP BY rating_month, movie_id)
SELECT chart.*, earlier.place AS previous_place
FROM ranked chart LEFT JOIN ranked earlier
  ON earlier.movie_id = chart.movie_id
 AND earlier.rating_month + INTERVAL 1 MONTH = chart.rating_month
WHERE chart.place <= 10"""

_MOVIE_DAYS = f"""{VALID_VOTES},
days AS (
    SELECT movie_id, rating_day, count(*) AS votes, sum(rating) AS stars
    FROM valid GROUP BY movie_id, rating_day)"""

MOVIE_RATING_TREND = f"""
WITH {_MOVIE_DAYS}
SELECT movie_id, rating_day, votes,
       CAST(sum(votes) OVER so_far AS BIGINT) AS total_votes,
       sum(stars) OVER so_far / sum(votes) OVER so_far AS total_mean,
       CAST(sum(votes) OVER recent AS BIGINT) AS recent_votes,
       sum(stars) OVER recent / sum(votes) OVER recent AS recent_mean
FROM days
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_day),
       recent AS (PARTITION BY movie_id ORDER BY rating_day RANGE INTERVAL 29 DAYS PRECEDING)"""

RATING_BURSTS = f"""
WITH {_MOVIE_DAYS}
SELECT movie_id, rating_day, votes,
       CAST(coalesce(sum(votes) OVER earlier, 0) AS BIGINT) AS prior_votes,
       stars / votes AS day_mean, sum(stars) OVER rest / sum(votes) OVER rest AS other_mean
FROM days
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rating_day
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
       rest AS (PARTITION BY movie_id ORDER BY rating_day
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY votes >= 10 AND 28 * votes >= 10 * prior_votes"""

USER_PROFILES = f"""
WITH {VALID_VOTES}, {MOVIE_DECADES},
runs AS (
    SELECT user_id, rating_day,
           rating_day - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY rating_day)
                             AS INTEGER) AS run
    FROM valid),
streaks AS (
    SELECT user_id, max(days) AS longest_streak
    FROM (SELECT user_id, count(DISTINCT rating_day) AS days FROM runs GROUP BY user_id, run)
    GROUP BY user_id),
favorites AS (
    SELECT user_id, decade AS favorite_decade FROM valid JOIN decades USING (movie_id)
    GROUP BY user_id, decade
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, decade) = 1),
volumes AS (
    SELECT user_id, count(*) AS votes, count(DISTINCT movie_id) AS movies,
           avg(rating) AS mean_rating, min(rating_day) AS first_day, max(rating_day) AS last_day,
           count(DISTINCT rating_day) AS active_days
    FROM valid GROUP BY user_id)
SELECT * FROM volumes JOIN streaks USING (user_id) LEFT JOIN favorites USING (user_id)"""

RATER_DEVIATION = f"""
WITH {CURRENT_VOTES},
compared AS (
    SELECT user_id, rating,
           avg(rating) OVER (PARTITION BY movie_id ORDER BY user_id ROWS BETWEEN UNBOUNDED PRECEDING
                             AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS others_mean
    FROM latest)
SELECT user_id, count(*) AS compared_votes, avg(abs(rating - others_mean)) AS mean_gap,
       count(DISTINCT rating) = 1 AS single_value
FROM compared WHERE others_mean IS NOT NULL GROUP BY user_id HAVING count(*) >= 10"""

"""DuckDB reference queries for the stored dashboard tables, used to verify results in tests."""

from reeltally.operators.plain_sql import DATED_TITLES, JOINED_RATINGS, SUMMARY_COLUMNS

BUILD_ENRICHED_RATINGS = f"""
WITH {JOINED_RATINGS}
SELECT movie_id, user_id, rating, rating_date, year_of_release, title FROM joined"""

BUILD_TITLE_SUMMARY = f"""
SELECT {SUMMARY_COLUMNS} FROM ({BUILD_ENRICHED_RATINGS}) GROUP BY title, year_of_release"""

TITLES_KNOWN_YEAR = (
    f"WITH {DATED_TITLES} SELECT * FROM dated WHERE movie_id IS NOT NULL"
)

TITLE_SUMMARY_SQL = BUILD_TITLE_SUMMARY

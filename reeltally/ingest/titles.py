"""Parse the raw movie catalog: headerless `movie_id,year,title` lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnull, regexp_replace, size, split, when

from reeltally.functions.parsing import parse_integer, parse_year
from reeltally.sources.text import read_lines

ENCODING = "ISO-8859-1"


def read_titles(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Parse every catalog line into typed columns, with a rejection `reason` if it is invalid.

    Titles are unquoted and can contain commas, so a CSV reader would truncate them.
    The title is everything after the second comma.
    """
    fields = split(regexp_replace("line_text", r"\r\z", ""), ",", 3)
    movie_id, year, title = (get("fields", index) for index in range(3))
    parsed_columns = {
        "movie_id": parse_integer(movie_id),
        "year_of_release": parse_year(year),
        "title": when(title != "", title),
    }
    reason = when(size("fields") < 3, "field_count").when(
        isnull("movie_id"), "bad_movie"
    )
    return (
        read_lines(spark, files, ENCODING)
        .select("file_name", "line_text", fields.alias("fields"))
        .withColumns(parsed_columns)
        .withColumn("reason", reason)
        .drop("fields")
    )

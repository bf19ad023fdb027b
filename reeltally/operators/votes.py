"""The views of the raw ratings that reports and models start from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright

from reeltally.functions.dates import from_micros, to_micros
from reeltally.operators.parcels import aggregate_duplicates
from reeltally.storage.scratch import materialize

VALID_RATINGS = range(1, 6)
POSITIVE_RATINGS = (4, 5)
# The user comes first because sorts are fastest when their first key has few ties.
USER_MOVIE_KEY = ["user_id", "movie_id"]
# Files in this order are the smallest, since a movie has many rows.
MOVIE_USER_KEY = ["movie_id", "user_id"]

_RATING_BITS = 3


def is_valid_rating() -> Column:
    """True for a rating of one to five stars."""
    return col("rating").between(VALID_RATINGS[0], VALID_RATINGS[-1])


def is_positive_rating() -> Column:
    """True for a rating of four or five stars."""
    return col("rating").isin(*POSITIVE_RATINGS)


def has_user_and_movie() -> Column:
    """True for a row that says who rated what."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def has_user_movie_and_date() -> Column:
    """True for a row that says who rated what and when."""
    return has_user_and_movie() & col("rating_date").isNotNull()


def filter_valid_votes(ratings: DataFrame) -> DataFrame:
    """Rows without a null and with a rating on the scale. Repeats stay."""
    return ratings.filter(has_user_movie_and_date() & is_valid_rating())


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    """One valid vote per user and movie: the latest, then the highest.

    `versions` counts the pair's valid rows. Time and stars are packed into one bigint so that the
    choice is a hash aggregation; the maximum of a struct would sort the table twice.
    """
    packed = to_micros("rating_date") * 2**_RATING_BITS + col("rating")
    votes = filter_valid_votes(ratings).select(*USER_MOVIE_KEY, packed.alias("winner"))
    return aggregate_duplicates(votes, MOVIE_USER_KEY, ratings.count()).select(
        *MOVIE_USER_KEY,
        pmod("winner", lit(2**_RATING_BITS)).alias("rating"),
        from_micros(shiftright("winner", _RATING_BITS)).alias("rating_date"),
        col("count").alias("versions"),
    )


def materialize_latest_votes(ratings: DataFrame) -> DataFrame:
    """The movie, user and rating of the current votes, as a working table for repeated use."""
    return materialize(
        get_latest_votes(ratings).select(*USER_MOVIE_KEY, "rating"), "votes"
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Each movie and user that share any row, once, whatever its rating or date."""
    pairs = ratings.filter(has_user_and_movie()).select(*USER_MOVIE_KEY)
    return aggregate_duplicates(pairs, MOVIE_USER_KEY, ratings.count()).select(
        *USER_MOVIE_KEY
    )


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Each movie and user, once, where the user ever gave the movie four or five stars."""
    return get_rated_pairs(ratings.filter(is_positive_rating()))

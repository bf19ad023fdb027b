"""Explicit schemas for the stored tables. Nothing is inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RATING_FIELDS = {
    "movie_id": LongType(),
    "user_id": LongType(),
    "rating": LongType(),
    "rating_date": TimestampNTZType(),
}
_TITLE_FIELDS = {
    "movie_id": LongType(),
    "year_of_release": DoubleType(),
    "title": StringType(),
}
_POSITION_FIELDS = {"file_name": StringType(), "line_no": LongType()}
_REJECTION_FIELDS = {"reason": StringType(), "line_text": StringType()}

RATING_COLUMNS = list(_RATING_FIELDS)

SHARD = _build_schema(**_RATING_FIELDS)
RATINGS = _build_schema(**_RATING_FIELDS, shard=IntegerType())
TITLES = _build_schema(**_TITLE_FIELDS)
LOADED_RATINGS = _build_schema(file_name=StringType(), **_RATING_FIELDS)
LOADED_TITLES = _build_schema(file_name=StringType(), **_TITLE_FIELDS)
REJECTED_RATING_LINES = _build_schema(**_POSITION_FIELDS, **_REJECTION_FIELDS)
REJECTED_TITLE_LINES = _build_schema(file_name=StringType(), **_REJECTION_FIELDS)
TEXT_LINES = _build_schema(**_POSITION_FIELDS, line_text=StringType())
BYTE_LINES = _build_schema(**_POSITION_FIELDS, line_bytes=BinaryType())
RATING_FEED = _build_schema(
    event_id=LongType(), **_RATING_FIELDS, received_at=TimestampNTZType()
)
TITLE_CHANGES = _build_schema(
    change_id=LongType(),
    **_TITLE_FIELDS,
    removed=BooleanType(),
    changed_at=TimestampNTZType()
)
ERASURE_REQUESTS = _build_schema(user_id=LongType(), requested_at=TimestampNTZType())
FEED_REDELIVERIES = _build_schema(event_id=LongType(), delivered_at=TimestampNTZType())

TABLES = {
    "ratings": RATINGS,
    "titles": TITLES,
    "rating_feed": RATING_FEED,
    "title_changes": TITLE_CHANGES,
    "erasure_requests": ERASURE_REQUESTS,
    "feed_redeliveries": FEED_REDELIVERIES,
    "rating_lines": TEXT_LINES,
    "flat_lines": TEXT_LINES,
    "title_lines": BYTE_LINES,
}

"""Parse sectioned rating text: a `movie_id:` header followed by `user_id,rating,date` lines.

Each line belongs to the preceding header, which may be arbitrarily far above it. Headers are
forward-filled without sending a whole file or section to one task: by `sources.text` for files,
and by `operators.running` for tables of `file_name`, `line_no` and `line_text`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif, when

from reeltally import schemas
from reeltally.functions import parsing
from reeltally.functions.numbers import coalesce_zero, integer_divide
from reeltally.ingest.outcomes import write_outcomes
from reeltally.operators.running import add_running_columns
from reeltally.sources.text import read_numbered_lines
from reeltally.storage.scratch import materialize

LINES_PER_CHUNK = 100_000

# Rejection reasons in priority order; only the first match is reported.
REASONS = (
    "blank",
    "no_header",
    "bad_header",
    "field_count",
    "bad_user",
    "bad_rating",
    "bad_date",
)

# Sentinel section for a header with an invalid movie ID. No valid ID has this many digits.
_NO_MOVIE = 10**18


def load_rating_files(spark: SparkSession, files: Mapping[str, str], path: str) -> None:
    """Overwrite `path` with the parsed ratings and rejected lines of each file."""
    with read_numbered_lines(spark, files, _header_movie_id()) as lines:
        write_outcomes(
            _parse_data_lines(lines),
            path,
            schemas.LOADED_RATINGS,
            schemas.REJECTED_RATING_LINES,
        )


def parse_line_table(lines: DataFrame) -> DataFrame:
    """Parse the non-header rows of a line table into typed values or a rejection `reason`."""
    return _parse_data_lines(_forward_fill_sections(lines, section=_header_movie_id()))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text, position and rejection reason."""
    rejected = parse_line_table(lines).filter(col("reason").isNotNull())
    return rejected.select(*schemas.REJECTED_RATING_LINES.names)


def count_lines_by_outcome(lines: DataFrame) -> DataFrame:
    """Count each file's lines, broken down into headers, loadable lines and rejects by reason."""
    reason = col("reason")
    outcomes = {
        "loadable": reason.isNull(),
        **{name: reason == name for name in REASONS},
    }
    totals = lines.groupBy("file_name").agg(count("*").alias("lines"))
    outcome_counts = (
        parse_line_table(lines)
        .groupBy("file_name")
        .agg(*[count_if(condition).alias(name) for name, condition in outcomes.items()])
    )
    return totals.join(outcome_counts, "file_name", "left").select(
        "file_name",
        "lines",
        (col("lines") - coalesce_zero(sum(map(col, outcomes)))).alias("headers"),
        *[coalesce_zero(name).alias(name) for name in outcomes],
    )


def section_index(lines: DataFrame) -> DataFrame:
    """Return each header's movie ID, section length and occurrence number for that movie."""
    tagged_lines = lines.select(
        "file_name", "line_no", _header_movie_id().alias("section")
    )
    header_line_no = when(col("section").isNotNull(), col("line_no"))
    sections = materialize(
        _forward_fill_sections(tagged_lines, header_above=header_line_no)
        .groupBy("file_name", coalesce(header_line_no, "header_above").alias("line_no"))
        .agg(
            nullif(F.max("section"), lit(_NO_MOVIE)).alias("movie_id"),
            (count("*") - 1).alias("body_lines"),
        )
        .filter(col("line_no").isNotNull()),
        "sections",
    )
    numbered = add_running_columns(
        _with_chunk_id(sections),
        keys=["movie_id"],
        chunk=["file_name", "chunk"],
        order=["line_no"],
        counts={"openings": lit(True)},
    )
    occurrence = when(col("movie_id").isNotNull(), col("openings").cast("int"))
    return numbered.select(*sections.columns, occurrence.alias("occurrence"))


def _header_movie_id() -> Column:
    """Return a header's movie ID (`_NO_MOVIE` if invalid), or null for non-header lines."""
    key = parsing.section_key(col("line_text"))
    return when(key.isNotNull(), coalesce(parsing.parse_integer(key), lit(_NO_MOVIE)))


def _with_chunk_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("chunk", integer_divide(col("line_no"), LINES_PER_CHUNK))


def _forward_fill_sections(lines: DataFrame, **fill_columns: Column) -> DataFrame:
    filled = add_running_columns(
        _with_chunk_id(lines), ["file_name"], ["chunk"], ["line_no"], fill_columns
    )
    return filled.drop("chunk")


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse the non-header lines. A valid line needs only one regex match."""
    line, section = col("line"), col("section")
    parse_error = (
        when(~parsing.matches(line, "[^,]*,[^,]*,[^,]*"), "field_count")
        .when(~line.rlike(rf"\A{parsing.INTEGER},"), "bad_user")
        .when(~line.rlike(f",{parsing.INTEGER},"), "bad_rating")
        .otherwise("bad_date")
    )
    reason = (
        when(line == "", "blank")
        .when(section.isNull(), "no_header")
        .when(section == _NO_MOVIE, "bad_header")
        .when(~parsing.is_record(line, integers=2), parse_error)
    )
    is_valid = col("reason").isNull()
    values = [when(is_valid, section), *parsing.record_values(line, 2, wanted=is_valid)]
    return (
        lines.filter(parsing.section_key(col("line_text")).isNull())
        .withColumn("line", parsing.unpadded(col("line_text")))
        .withColumn("reason", reason)
        .withColumns(dict(zip(schemas.RATING_COLUMNS, values)))
        .drop("line", "section")
    )

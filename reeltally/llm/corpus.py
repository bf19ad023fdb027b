"""Shared helpers for corpus operators: table access, tokenization and input normalization.

Every operator reads its input through `documents`, and so follows the same rules:

* Null text is treated as an empty string. Text is always processed in full.
* Rows with a null `doc_id` cannot be referenced and are dropped.
* Rows are deduplicated by `doc_id`, keeping the one whose text sorts last.
* Columns that an operator doesn't use are ignored, or passed through if it rewrites documents.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from reeltally.session import session_settings, get_shuffle_partitions
from reeltally.sources.tables import resolve_table_path
from reeltally.storage.buckets import read_bucketed_table, write_bucketed_table
from reeltally.storage.files import FileSystemClient, join, escape_glob
from reeltally.storage.parquet import write_and_reload
from reeltally.storage.scratch import materialize_lookup, create_scratch_folder

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"
# On-disk size limits for a broadcast table and for each partition of a shuffle hash join.
MAX_LOOKUP_BYTES = 8 * 2**20
MAX_HASHED_BYTES = 8 * 2**20
MIN_BYTES_PER_CORE = 4 * 2**20
MAX_BATCH_BYTES = 8 * 2**20

_DECIDING_COLUMNS = ("text", "url", "lang", "source")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return spark.read.parquet(escape_glob(resolve_table_path(spark, data_dir, name)))


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `doc_id` with a non-null `text` and any additional `columns`."""
    deduplicated = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text", *columns)
    )
    return _repartition_small_input(
        deduplicated.withColumn("text", coalesce("text", lit("")))
    )


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per non-null `key`. Only rows with duplicate keys are shuffled in full."""
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = lookup(duplicate_keys, "repeated-ids")
    sort_key = struct(*[name for name in _DECIDING_COLUMNS if name in df.columns], key)
    resolved = df.join(duplicate_keys, key, "left_semi").groupBy(key)
    resolved = resolved.agg(max_by(struct("*"), sort_key).alias("row")).select("row.*")
    deduplicated = df.join(duplicate_keys, key, "left_anti").unionByName(resolved)
    return deduplicated.to(df.schema.toNullable())


def lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table for later joins, with a broadcast hint if it is small enough."""
    return materialize_lookup(df, label, MAX_LOOKUP_BYTES)


def join_by_id(
    docs: DataFrame, metadata: DataFrame, how: str, reused: bool = False
) -> DataFrame:
    """Join documents to `metadata` (a few rows per `doc_id`), picking a strategy by on-disk size.

    Small metadata is broadcast. Otherwise a shuffle hash join avoids sorting and spilling the text,
    falling back to a sort-merge join if the partitions are too large. For non-broadcast joins,
    `reused` buckets the result so later passes and joins on `doc_id` don't shuffle the text again.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_folder(spark, "by-id")
    metadata = write_and_reload(metadata, join(scratch_dir, "facts"))
    size = FileSystemClient(spark).size(scratch_dir)
    if size <= MAX_LOOKUP_BYTES:
        return docs.join(broadcast(metadata), "doc_id", how)
    strategy = (
        "shuffle_hash"
        if size <= MAX_HASHED_BYTES * get_shuffle_partitions(spark)
        else "merge"
    )
    joined = docs.join(metadata.hint(strategy), "doc_id", how)
    return (
        write_bucketed_by_id(joined, join(scratch_dir, "texts")) if reused else joined
    )


def write_bucketed_by_id(docs: DataFrame, path: str) -> DataFrame:
    """Write documents bucketed by `doc_id` and read them back.

    Later joins with ID or span tables of any size shuffle only that side, not the text.
    """
    spark = docs.sparkSession
    uri = FileSystemClient(spark).qualified(path)
    num_buckets = get_shuffle_partitions(spark)
    write_bucketed_table(docs, uri, ["doc_id"], num_buckets)
    return read_bucketed_table(spark, docs.schema, uri, ["doc_id"], num_buckets)


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    filtered = join_by_id(
        deduplicate_by_key(docs), excluded.select("doc_id"), "left_anti"
    )
    return filtered.to(docs.schema.toNullable())


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace `text` with `edit_fn(text)` for documents that have a row in `edits`.

    `edit_fn` may reference the columns of `edits`. If present, `n_chars` is updated to match.
    """
    packed = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
    joined = join_by_id(packed, edits.withColumn("edited", lit(True)), "left")
    new_text = when(col("edited"), edit_fn(col("row.text")))
    joined = joined.select("doc_id", "row", new_text.alias("new"))
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    # Select the join key rather than the struct field, so Spark retains the output partitioning.
    columns = {name: col("row")[name].alias(name) for name in docs.columns} | {
        "doc_id": "doc_id"
    }
    return joined.select("doc_id", row.alias("row")).select(*columns.values())


def limit_arrow_batch_size(job: Callable) -> Callable:
    """Cap the Arrow batch size sent to Python workers for actions run inside `job(docs, ...)`."""

    @wraps(job)
    def wrapper(docs: DataFrame, *args, **kwargs):
        settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
        with session_settings(docs.sparkSession, settings):
            return job(docs, *args, **kwargs)

    return wrapper


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize `text` by extracting all matches of `pattern`."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def _repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores; their scan alone would leave most idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = FileSystemClient(df.sparkSession).input_size(df, max_files=num_cores - 1)
    if not size or size >= num_cores * MIN_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, "doc_id").sortWithinPartitions("doc_id")

"""Executor-side Arrow readers for file metadata that Spark's file sources cannot read."""

import json
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

_TIME_UNITS = {
    "milliseconds": "MILLIS",
    "microseconds": "MICROS",
    "nanoseconds": "NANOS",
}


def to_uri(path: str) -> str:
    """Percent-encode a fully qualified path as a URI."""
    return quote(path, safe="/:@=+")


def read_footer_types(
    batches: Iterator[pa.RecordBatch], shards: set[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the `shard` and column `types` (a JSON object) of each Parquet file in `path`."""
    for batch in batches:
        result = {"shard": [], "types": []}
        for path in batch["path"].to_pylist():
            filesystem, file_path = fs.FileSystem.from_uri(to_uri(path))
            schema = pq.read_metadata(file_path, filesystem=filesystem).schema
            result["types"].append(
                json.dumps({col.path: _type_name(col) for col in schema})
            )
            while path and path not in shards:
                path = path.rpartition("/")[0]
            result["shard"].append(path)
        yield pa.record_batch(result)


def _type_name(column: pq.ColumnSchema) -> str:
    """Format a column's type the way Parquet's own tools print it."""
    logical = json.loads(column.logical_type.to_json())
    if logical["Type"] == "Timestamp":
        return f"TIMESTAMP({_TIME_UNITS[logical['timeUnit']]},{json.dumps(logical['isAdjustedToUTC'])})"
    if logical["Type"] == "Int":
        return f"INTEGER({logical['bitWidth']},{json.dumps(logical['isSigned'])})"
    return (
        column.physical_type if logical["Type"] == "None" else logical["Type"].upper()
    )

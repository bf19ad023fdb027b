"""Helpers that write small test tables and compare results."""

import math
from contextlib import contextmanager
from inspect import getmodule
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally import schemas


def write_tables(directory, **rows_by_table) -> str:
    """Write one Parquet file per table from row tuples; omitted tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, Path(directory, f"{name}.parquet"))
    return str(directory)


def write_files(directory, lines) -> str:
    """Write text files from (file name, line number, text or bytes) tuples."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, file_lines in groupby(sorted(lines), key=itemgetter(0)):
        encoded = [
            line if isinstance(line, bytes) else line.encode()
            for _, _, line in file_lines
        ]
        Path(directory, name).write_bytes(b"".join(line + b"\n" for line in encoded))
    return str(directory)


def get_parquet_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def inject_failure(owner, method: str, calls=(1,), after_running: bool = False):
    """Patch a method to raise `Stopped` on the given `calls` (1-based), before or after it runs."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) not in calls:
            return original(*args, **kwargs)
        if after_running:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, method, wrapper):
        yield


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot reorder them."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr(["float" if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected)


def list_queries_with_sql(queries, plain_sql) -> list[str]:
    """Return the names of a module's queries that have a reference SQL statement."""
    defined_names = [
        name for name, value in vars(queries).items() if getmodule(value) is queries
    ]
    return [name for name in defined_names if hasattr(plain_sql, name.upper())]


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted

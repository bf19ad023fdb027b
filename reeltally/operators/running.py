"""Running window aggregates over ordered groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, last, max_by, struct, when

from reeltally.functions.numbers import coalesce_zero


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column] | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running columns as if over a window partitioned by `keys`, ordered by `chunk`, `order`.

    `previous` maps each output column to an expression whose last non-null value is taken from the
    preceding rows. `counts` maps each output column to a condition to count, up to and including
    the current row. Results are undefined for rows with a null in `keys` or `chunk`.

    No task has to hold a whole group: each chunk is windowed independently, and a second window
    over one summary row per chunk supplies the values carried over from preceding chunks.
    """
    previous, counts = previous or {}, counts or {}
    chunk_keys = [*chunk, *keys]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_rows = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy(*chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # A struct forces sort-based instead of hash aggregation, so use one only when needed.
    sort_key = struct(*order) if len(order) > 1 else col(order[0])

    chunk_aggs = []
    carried = []
    local_cols = {}
    output_cols = {}
    for name, value in previous.items():
        chunk_aggs.append(max_by(value, when(value.isNotNull(), sort_key)).alias(name))
        carried.append(
            last(name, ignorenulls=True).over(preceding_chunks).alias(f"_from_{name}")
        )
        local_cols[name] = last(value, ignorenulls=True).over(preceding_rows)
        output_cols[name] = coalesce(name, f"_from_{name}")
    for name, condition in counts.items():
        chunk_aggs.append(count_if(condition).alias(name))
        carried.append(F.sum(name).over(preceding_chunks).alias(f"_from_{name}"))
        local_cols[name] = count_if(condition).over(running_window)
        output_cols[name] = col(name) + coalesce_zero(f"_from_{name}")

    carryover_df = (
        df.groupBy(*chunk_keys).agg(*chunk_aggs).select(*chunk_keys, *carried)
    )
    return (
        df.withColumns(local_cols)
        .join(carryover_df, chunk_keys, "left")
        .select(
            *df.columns, *[value.alias(name) for name, value in output_cols.items()]
        )
    )

"""Tests for discovering and reading Parquet shards."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltally.sources import shards
from reeltally.sources.shards import ShardSchemaError, read_mixed_shards
from reeltally.sources.tables import Sources, register_sources, read_table
from tests.support import assert_same_rows, get_executed_plan, write_tables

# A timestamp in the test time zone's DST gap, one before the Unix epoch, and a null.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 123456),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    None,
]


def _make_shard(unit="us", date_column="rating_date"):
    columns = {
        "movie_id": [1, 2, None],
        "user_id": [2**40, None, 3],
        "rating": [None, -1, 5],
    }
    return pa.table({**columns, date_column: pa.array(TIMESTAMPS, pa.timestamp(unit))})


@pytest.fixture(params=[shards.FEW_FILES, 0], ids=["on-the-spot", "in-tasks"])
def any_footer_reader(request, monkeypatch):
    monkeypatch.setattr(shards, "FEW_FILES", request.param)


@pytest.mark.usefixtures("any_footer_reader")
def test_reads_legacy_and_current_schemas_as_one_table(spark, tmp_path):
    pq.write_table(_make_shard("ns"), tmp_path / "ratings_1.parquet")
    pq.write_table(_make_shard().select([3, 2, 1, 0]), tmp_path / "ratings_2.parquet")
    pq.write_to_dataset(_make_shard("ns", "date"), tmp_path / "ratings_2005_13.parquet")
    rows = list(zip(*_make_shard().to_pydict().values()))
    expected = [(*row, shard) for shard in (1, 2, 13) for row in rows]
    assert_same_rows(read_mixed_shards(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize(
    ("shard", "complaint"),
    [
        (_make_shard().drop_columns("user_id"), "lacks the column user_id"),
        (
            _make_shard().set_column(2, "rating", [[1.5, 2.0, 3.0]]),
            "holds rating as DOUBLE",
        ),
        (
            _make_shard().set_column(3, "rating_date", [[1, 2, 3]]),
            "holds rating_date as INT64",
        ),
        (_make_shard("ns"), "mixes files"),
    ],
)
@pytest.mark.usefixtures("any_footer_reader")
def test_schema_error_names_shard_with_incompatible_file(
    spark, tmp_path, shard, complaint
):
    pq.write_table(_make_shard(), tmp_path / "ratings_1.parquet")
    (tmp_path / "ratings_2.parquet").mkdir()
    for part_no, part in enumerate([_make_shard(), shard]):
        pq.write_table(
            part, tmp_path / "ratings_2.parquet" / f"part {part_no}%.parquet"
        )
    with pytest.raises(ShardSchemaError, match=f"ratings_2.parquet {complaint}"):
        read_mixed_shards(spark, str(tmp_path))


def test_many_shards_use_one_scan_per_schema(spark, tmp_path):
    for shard_no in range(200):
        pq.write_table(
            _make_shard("ns" if shard_no % 2 else "us"),
            tmp_path / f"ratings_{shard_no}.parquet",
        )
    combined_df = read_mixed_shards(spark, str(tmp_path))
    assert get_executed_plan(combined_df).count("FileScan") == 2
    assert sorted(row.shard for row in combined_df.collect()) == sorted(
        [*range(200)] * 3
    )


def test_sources_preserve_dates_from_legacy_shards(spark, tmp_path):
    pq.write_table(_make_shard("ns", "date"), tmp_path / "old.parquet")
    pq.write_table(_make_shard(), tmp_path / "new.parquet")
    paths = {
        "ratings_1": f"{tmp_path}/old.parquet",
        "ratings_2": f"{tmp_path}/new.parquet",
    }
    dates_df = Sources(spark, paths).ratings().select("rating_date")
    assert_same_rows(dates_df.collect(), zip(TIMESTAMPS * 2))


def test_sources_union_all_shards_and_keep_duplicates(spark, tmp_path):
    for name in ("ratings_1", "ratings_2", "ratings_backup"):
        pq.write_table(_make_shard(), tmp_path / f"{name}.parquet")
    sources = Sources.in_folder(spark, str(tmp_path))
    assert sources.ratings().count() == 6
    with pytest.raises(LookupError, match="no titles"):
        sources.titles()


def test_titles_with_inferred_types_are_cast_to_schema(spark, tmp_path):
    columns = {
        "title": [1917],
        "movie_id": pa.array([4], pa.int32()),
        "year_of_release": [2019],
    }
    pq.write_table(pa.table(columns), tmp_path / "titles.parquet")
    titles_df = Sources.in_folder(spark, str(tmp_path)).titles()
    assert_same_rows(titles_df.collect(), [(4, 2019.0, "1917")])


def test_registered_sources_take_precedence_and_accumulate(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", titles=[(1, 1999.0, "Here")])
    override_dir = write_tables(tmp_path / "elsewhere", titles=[(1, 1999.0, "There")])
    pq.write_table(_make_shard(), tmp_path / "data" / "legacy")
    register_sources(spark, data_dir, titles=f"{override_dir}/titles.parquet")
    register_sources(spark, data_dir, ratings_1="legacy")
    assert read_table(spark, data_dir, "titles").first().title == "There"
    assert Sources.in_folder(spark, data_dir).ratings().count() == 3

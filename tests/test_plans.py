"""Tests for the multi-stage pipelines and their CLI commands."""

import pytest

from reeltally.cli import main, get_named_queries
from reeltally.ingest.delivery import IncompleteDeliveryError
from reeltally.plans import plain_sql, publish
from reeltally.plans.admission import IncrementalLoader
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.commits import CommitLog
from reeltally.storage.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_parquet_mtimes,
    collect_sorted,
    inject_failure,
    write_files,
    write_tables,
)


def test_published_summary_is_never_overwritten(
    spark, awkward_dir, small_dir, tmp_path
):
    shards_dir = tmp_path / "shards"
    out_dir = tmp_path / "out"
    ratings_df = read_table(spark, awkward_dir, "ratings")
    for name, condition in (("ratings_a", "shard < 3"), ("ratings_b", "shard >= 3")):
        ratings_df.filter(condition).write.parquet(f"{shards_dir}/{name}.parquet")
    read_table(spark, awkward_dir, "titles").write.parquet(
        f"{shards_dir}/all_titles.parquet"
    )

    summary_df = publish.publish_summary(
        publish.ShardFolder(str(shards_dir)), Warehouse(spark, str(out_dir))
    )
    assert_matches_sql(summary_df, plain_sql.BUILD_TITLE_SUMMARY, awkward_dir)
    assert (
        spark.sql(f"SELECT * FROM {publish.RATINGS_VIEW}").count() == ratings_df.count()
    )
    assert {path.parent.name for path in get_parquet_mtimes(out_dir)} == {
        publish.PUBLISHED_SUMMARY_TABLE
    }

    mtimes_before = get_parquet_mtimes(out_dir)
    with pytest.raises(FileExistsError):
        main(["publish", "--shards", small_dir, "--out", str(out_dir)])
    assert get_parquet_mtimes(out_dir) == mtimes_before


def _write_delivery(directory, ratings, titles):
    files = {"ratings_1.txt": ratings, "movie_titles.csv": titles}
    return write_files(
        directory,
        [(name, i, line) for name in files for i, line in enumerate(files[name])],
    )


def test_flattened_csv_load_matches_direct_ingest(spark, tmp_path):
    lines = ["1:", "7,3,2024-02-29", "8,5,", "2:", "7,1,1999-12-31\r"]
    input_dir = write_files(
        tmp_path / "raw", [("subtitles.txt", *line) for line in enumerate(lines)]
    )
    (tmp_path / "raw" / "catalog.csv").touch()
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for command in ("ingest", "flatten"):
        main(
            [
                command,
                "--raw",
                input_dir,
                "--title-files",
                "*.csv",
                "--out",
                warehouse.root,
            ]
        )
    main(
        [
            "load-csv",
            "--csv",
            warehouse.path("flat_csv/outcome=loaded"),
            "--out",
            warehouse.root,
        ]
    )
    direct_rows, csv_rows = (
        collect_sorted(spark.table(warehouse.sql_name(name)))
        for name in ("typed_ratings", "flat_ratings")
    )
    assert len(direct_rows) == 3 and csv_rows == direct_rows


def test_sql_command_saves_custom_query_as_table(spark, awkward_dir, tmp_path):
    sql_file = tmp_path / "summary.sql"
    out_dir = str(tmp_path / "out")
    sql_file.write_text(publish.SUMMARY_STATEMENT)
    main(
        [
            "sql",
            str(sql_file),
            "--shards",
            awkward_dir,
            "--table",
            "mine",
            "--out",
            out_dir,
        ]
    )
    actual_df = Warehouse(spark, out_dir).read("mine")
    assert_matches_sql(actual_df, plain_sql.BUILD_TITLE_SUMMARY, awkward_dir)


@pytest.mark.usefixtures("spark")
def test_failed_required_check_aborts_run(tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ratings=[(1, 1, 9, None, 1)], titles=[(1, 1999.0, "A")]
    )
    args = [
        "check",
        "--data",
        data_dir,
        "--out",
        str(tmp_path / "out"),
        "--require",
        "movie_unlisted",
    ]
    main(args)
    with pytest.raises(SystemExit, match="did not pass: date_null, rating_range$"):
        main([*args, "rating_range", "date_null"])


def test_incremental_load_is_complete_and_idempotent_across_failures(spark, tmp_path):
    ratings = [(1, 1, 2, None, 1), (2, 1, 5, None, 1)]
    data_dir = write_tables(
        tmp_path / "data", ratings=ratings, titles=[(1, 1999.0, "Old")]
    )
    files = {
        "_late.txt": ["1:", "7,3,", "broken"],
        ".titles.csv": ["2,2001,New", "no id"],
    }
    lines = [(name, *line) for name in files for line in enumerate(files[name])]
    input_dir = write_files(
        tmp_path / "raw", [*lines, ("stray.txt", 0, "1:"), ("stray.txt", 1, "1,1,")]
    )
    loader = IncrementalLoader(Warehouse(spark, str(tmp_path / "out")))
    loader.load(*read_tables(spark, data_dir, "ratings", "titles"))

    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    with pytest.raises(IncompleteDeliveryError, match="lacks B.txt, a.txt$"):
        loader.admit(input_dir, [*files, "a.txt", "B.txt"])
    assert get_parquet_mtimes(tmp_path / "out") == mtimes_before
    for failing_call in (2, 5):
        with inject_failure(CommitLog, "seal", calls=(failing_call,)), pytest.raises(
            Stopped
        ):
            loader.admit(input_dir, list(files))
    main(
        [
            "admit",
            "--raw",
            input_dir,
            "--announced",
            *files,
            "--out",
            loader.warehouse.root,
        ]
    )
    assert not loader.admit(input_dir, list(files))
    assert loader.holdings() == (3, 2, 2, 3)
    assert collect_sorted(loader.summary()) == [
        ("New", 2001, 2000, 5, 1),
        ("Old", 1999, 1990, 2.5, 2),
    ]
    (rejected_row,) = collect_sorted(loader.rejected_ratings.read())
    assert rejected_row == ("_late.txt", 3, "field_count", "broken")
    assert collect_sorted(loader.rejected_titles.read()) == [
        (".titles.csv", "field_count", "no id")
    ]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())

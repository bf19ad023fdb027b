"""Tests for raw file ingestion: loaded rows, rejected records and output files."""

import gzip
import os
import random
import time
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reeltally.ingest import delivery, flat, plain_sql, queries, resumable, sections
from reeltally.ingest.outcomes import REJECTED
from reeltally.ingest.resumable import ResumableIngestJob
from reeltally.session import session_settings
from reeltally.sources.text import list_files, read_numbered_lines, write_lines
from reeltally.storage.commits import CommitLog
from reeltally.storage.warehouse import Warehouse
from tests import awkward, by_hand
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    get_executed_plan,
    collect_sorted,
    inject_failure,
    write_files,
)

TABLES = awkward.make_tables()
LINES = TABLES["rating_lines"]
GOOD = by_hand.get_valid_ratings(LINES)
BAD = by_hand.get_rejected_positions(LINES)


@pytest.fixture(
    params=[("128m", "10000"), ("300", "7")], ids=["large-splits", "tiny-splits"]
)
def any_splits(request, spark):
    split_bytes, batch_rows = request.param
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.usefixtures("any_splits")
def test_ingest_delivery_is_independent_of_split_size(spark, raw_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loaded = delivery.ingest_delivery(raw_dir, warehouse)
    assert_same_rows(loaded.ratings.collect(), GOOD)
    rejected_df = spark.table(warehouse.sql_name("rejected_ratings"))
    assert_same_rows(
        rejected_df.select("file_name", "line_no", "line_text").collect(),
        [line for line in LINES if line[:2] in BAD],
    )
    for table in ("typed_ratings", delivery.RATINGS_BY_DAY):
        assert spark.catalog.getTable(warehouse.sql_name(table)).tableType == "EXTERNAL"
        assert spark.table(warehouse.sql_name(table)).count() == len(GOOD)
    assert not list(tmp_path.rglob("part-*.csv"))


def test_fuzzed_lines_match_reference_parser(spark, tmp_path):
    # Synthetic lines, deliberately corrupted for the test by up to two random edits.
    rng, lines = random.Random(4), []
    for line_no in range(1, 3001):
        chars = list(
            rng.choice(["12:", "-3,5,2024-02-29", "9" * 18 + ",1,1900-02-28", "7,4,"])
        )
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *"0139-+,:. \t\r\x0b\xa0T"]
            )
        lines.append((f"ratings_{line_no // 1000}.txt", line_no, "".join(chars)))
    loaded_df = delivery.load_ratings(write_files(tmp_path, lines), Warehouse(spark))
    assert_same_rows(loaded_df.collect(), by_hand.get_valid_ratings(lines))


def test_new_delivery_overwrites_previous_delivery(spark, raw_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    delivery.ingest_delivery(raw_dir, warehouse)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "part_1.txt.gz").write_bytes(
        gzip.compress(b"8:\n9,4,2020-05-06")
    )
    (tmp_path / "raw" / "titles.csv").touch()
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        loaded = delivery.ingest_delivery(str(tmp_path / "raw"), warehouse)
    assert collect_sorted(loaded.ratings) == [
        ("part_1.txt.gz", 8, 9, 4, datetime(2020, 5, 6))
    ]
    assert (
        loaded.titles.isEmpty()
        and spark.table(warehouse.sql_name("rejected_ratings")).isEmpty()
    )


def test_missing_titles_file_leaves_warehouse_unchanged(spark, raw_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    delivery.ingest_delivery(raw_dir, warehouse)
    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    lines = [("ratings.txt", 1, "1:"), ("catalog.csv", 1, "1,1999,A")]
    with pytest.raises(delivery.IncompleteDeliveryError, match=r"lacks \*titles\*"):
        delivery.ingest_delivery(write_files(tmp_path / "raw", lines), warehouse)
    assert get_parquet_mtimes(tmp_path / "out") == mtimes_before


def test_failed_load_preserves_existing_ratings(spark, raw_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    delivery.load_ratings(raw_dir, warehouse)
    # Deliberately corrupted for the test: the file is not valid gzip.
    with pytest.raises(Exception, match="ratings.gz"):
        delivery.load_ratings(
            write_files(tmp_path / "raw", [("ratings.gz", 1, "1:")]), warehouse
        )
    assert spark.table(warehouse.sql_name("typed_ratings")).count() == len(GOOD)


@pytest.mark.parametrize("split_bytes", [64 * 2**20, 61])
def test_loads_hidden_files_and_skips_marker_files(spark, tmp_path, split_bytes):
    lines = [
        (prefix + name, *rest) for prefix in ("_", ".", "") for name, *rest in LINES
    ]
    vote_lines = [(1, "1:"), (2, "1,1,")]
    marker_lines = [
        (name, *line) for name in ("_SUCCESS", ".DS_Store") for line in vote_lines
    ]
    input_dir = write_files(tmp_path, lines + marker_lines)
    (tmp_path / "_late.gz").write_bytes(gzip.compress(b"8:\n9,4,"))
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with session_settings(spark, split_settings):
        loaded_df = delivery.load_ratings(input_dir, Warehouse(spark))
    assert_same_rows(
        loaded_df.collect(),
        [*by_hand.get_valid_ratings(lines), ("_late.gz", 8, 9, 4, None)],
    )


def test_reads_hidden_files_from_hadoop_viewfs(spark, tmp_path):
    names = ("_late 100%+é.txt", ".early[1]", "plain")
    lines = [(name, n, f"line {n}") for name in names for n in (1, 2, 3)]
    write_files(tmp_path, lines)
    with (
        session_settings(
            spark, {"fs.viewfs.mounttable.raw.link./in": tmp_path.as_uri()}
        ),
        read_numbered_lines(spark, list_files(spark, "viewfs://raw/in")) as lines_df,
    ):
        assert_same_rows(
            lines_df.select("file_name", "line_no", "line_text").collect(), lines
        )
    assert sorted(os.listdir(tmp_path)) == sorted(names)


def test_rating_sum_is_exact_despite_intermediate_overflow(spark, tmp_path):
    ratings = [awkward.HUGE_RATING] * 10 + [-awkward.HUGE_RATING] * 10 + [5]
    lines = [
        ("a", n, line)
        for n, line in enumerate(["1:", *(f"1,{rating}," for rating in ratings)])
    ]
    job = ResumableIngestJob(spark, str(tmp_path / "out"))
    job.run(write_files(tmp_path / "raw", lines))
    assert job.report().first().rating_sum == 5


def test_load_titles_preserves_accents_commas_and_null_years(spark, raw_dir):
    warehouse = Warehouse(spark)
    assert_same_rows(
        delivery.load_titles(raw_dir, warehouse).collect(),
        [
            (1, 1999.0, 'Café, the \\ "Sequel'),
            (1, 1999.0, 'Café, the \\ "Sequel'),
            (2, None, "NA"),
            (2, -15.0, " padded \x85ÿ "),
            (3, 2001.0, None),
            (-4, 0.0, "Two returns\r"),
            (5, 2010.0, "Inner\rreturn"),
            (6, None, "NULL"),
            (6, None, "Far"),
            (6, 2001.0, None),
        ],
    )
    rejected_df = spark.table(warehouse.sql_name("rejected_titles")).select("line_text")
    assert_same_rows(
        rejected_df.collect(),
        [(line.decode(),) for line in awkward.MALFORMED_TITLE_LINES],
    )


@pytest.mark.parametrize("name", ["rating_line_rejects", "section_index"])
def test_line_queries_match_sql_with_small_chunks(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sections, "LINES_PER_CHUNK", 7)
    actual_df = getattr(queries, name)(spark, awkward_dir)
    assert_matches_sql(actual_df, getattr(plain_sql, name.upper()), awkward_dir)


def test_chunked_write_preserves_line_order(spark, tmp_path):
    lines = LINES + [("_odd:name=1.txt", 1, "a"), ("_odd:name=1.txt", 2, "")]
    lines_df = spark.createDataFrame(
        lines, "file_name string, line_no long, line_text string"
    )
    write_lines(lines_df, str(tmp_path), lines_per_piece=25)
    with read_numbered_lines(spark, list_files(spark, str(tmp_path))) as actual_df:
        assert_same_rows(actual_df.select(*lines_df.columns).collect(), lines)


def test_numbers_lines_without_shuffle_when_parallelism_changes(spark, raw_dir):
    with (
        session_settings(spark, {"spark.sql.files.openCostInBytes": "0"}),
        read_numbered_lines(
            spark, delivery.find_files(spark, raw_dir).ratings
        ) as lines_df,
        session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "37"}),
    ):
        assert_same_rows(
            lines_df.select("file_name", "line_no", "line_text").collect(), LINES
        )
        assert "ShuffleQueryStage" not in get_executed_plan(lines_df)


@pytest.mark.usefixtures("any_splits")
def test_flatten_sections_accounts_for_every_line(spark, raw_dir):
    warehouse = Warehouse(spark)
    lines = list(by_hand.flatten_lines(LINES))
    expected = [
        (name, row_no, line)
        for name, rows in groupby(
            (row for row in lines if row[2]), key=lambda row: row[0]
        )
        for row_no, (_, _, line) in enumerate(rows, 1)
    ]
    flat.flatten_sections(raw_dir, warehouse)
    assert_same_rows(flat.read_flattened_lines(warehouse).collect(), expected)
    headerless_positions = [row[:2] for row in lines if not row[2]]
    assert_same_rows(
        flat.read_flattened_lines(warehouse, REJECTED).collect(),
        [line for line in LINES if line[:2] in headerless_positions],
    )


def test_strict_load_rejects_entire_file_on_malformed_line(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    flat.load_csv_strict(
        write_files(tmp_path / "v1", [("flat_bad_0.csv", 1, "1,1,1,")]), warehouse
    )
    loaded_df = flat.load_csv_strict(
        write_files(tmp_path / "v2", TABLES["flat_lines"]), warehouse
    )
    lines = [(name, line) for name, _, line in TABLES["flat_lines"] if line]
    assert_same_rows(
        loaded_df.collect(),
        [
            (name, *by_hand.parse_flat_line(line))
            for name, line in lines
            if "bad" not in name
        ],
    )
    assert_same_rows(
        warehouse.read(flat.REFUSED_FILES).collect(),
        [(name, line, 1) for name, line in lines if not by_hand.parse_flat_line(line)],
    )
    assert not list((tmp_path / "out" / flat.FLAT_RATINGS).rglob("*flat_bad*"))


def _assert_complete(job):
    assert_same_rows(job.ratings().collect(), GOOD)
    assert_same_rows(job.rejected().select("file_name", "line_no").collect(), BAD)
    totals_df = job.report().select(
        count("*"), F.sum("loaded_rows"), F.sum("bad_lines")
    )
    assert tuple(totals_df.first()) == (
        len({name for name, _, _ in LINES}),
        len(GOOD),
        len(BAD),
    )


def test_restart_overwrites_partial_output_and_keeps_committed_files(
    spark, raw_dir, tmp_path
):
    committed_files = ResumableIngestJob(spark, str(tmp_path)).run(
        raw_dir, stop_after=2
    )
    committed_mtimes = get_parquet_mtimes(tmp_path)
    with inject_failure(CommitLog, "seal"), pytest.raises(Stopped):
        ResumableIngestJob(spark, str(tmp_path)).run(raw_dir)
    job = ResumableIngestJob(spark, str(tmp_path))
    assert sorted(row.file_name for row in job.report().collect()) == committed_files

    assert not set(job.run(raw_dir, files_per_step=2)) & set(committed_files)
    _assert_complete(job)
    final_mtimes = get_parquet_mtimes(tmp_path)
    assert committed_mtimes.items() < final_mtimes.items()
    assert job.run(raw_dir) == [] and get_parquet_mtimes(tmp_path) == final_mtimes


def test_failed_step_is_retried_exactly_once(spark, raw_dir, tmp_path):
    job = ResumableIngestJob(spark, str(tmp_path))
    with (
        inject_failure(resumable, "load_rating_files", calls=(1, 2)),
        pytest.raises(Stopped),
    ):
        job.run(raw_dir)
    with inject_failure(resumable, "load_rating_files", after_running=True):
        job.run(raw_dir)
    _assert_complete(job)

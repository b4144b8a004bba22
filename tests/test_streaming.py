"""Test streams across stops, restarts and crashes between a batch write and its checkpoint commit."""

import gzip
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from loadbay import (
    DelimitedSource,
    FixedWidthSource,
    LoadDefinition,
    TableTarget,
    Warehouse,
    WorkbookSource,
)
from loadbay.payer.streams import count_arrivals, upsert_registry
from loadbay.payer.tables import read_table
from loadbay.plans.load import UNREAD_TABLE
from loadbay.streaming import landing
from tests.support.compare import assert_rows
from tests.support.workbook_builder import build_workbook, rows_to_cells

TARGET = TableTarget("streams", "landed", "w")


class CrashAfterAppendWarehouse(Warehouse):
    def append(self, *args, **side_tables):
        super().append(*args, **side_tables)
        raise RuntimeError("killed")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def new_run(spark, tmp_path):
    return lambda warehouse_cls=Warehouse: warehouse_cls(spark, str(tmp_path / "out"))


def test_files_are_appended_exactly_once_after_crash(folder, new_run):
    def run_stream(warehouse):
        definition = LoadDefinition(DelimitedSource(skip_lines=1), TARGET)
        query = landing.append_new_files(
            warehouse, definition, str(folder), files_per_batch=1
        )
        query.awaitTermination()

    (folder / "1.csv").write_text("banner\nA\n1\n1\n")
    with pytest.raises(StreamingQueryException, match="killed"):
        run_stream(new_run(CrashAfterAppendWarehouse))
    (folder / "2.csv").write_text("banner\nB,A\nx,2\n")
    (folder / "3.csv").write_text("banner only")
    run_stream(new_run())
    run_stream(new_run())
    df = new_run().read(TARGET).selectExpr("right(_file_id, 5)", "a", "b")
    assert_rows(df, [("1.csv", "1", None), ("1.csv", "1", None), ("2.csv", "2", "x")])


def test_small_files_are_packed_into_few_partitions(spark, folder, new_run):
    cores = spark.sparkContext.defaultParallelism
    for file_no in range(70 * cores):
        (folder / f"{file_no}.csv").write_text("A\n1\n")
    landing.append_new_files(
        new_run(), LoadDefinition(DelimitedSource(), TARGET), str(folder)
    )
    df = new_run().read(TARGET)
    assert df.count() == 70 * cores
    assert len(df.inputFiles()) <= cores + 1


def test_running_stream_applies_target_sql(folder, new_run):
    target = TableTarget(
        "streams", "shaped", "w", "SELECT strict_count(a) AS n FROM shaped"
    )
    definition = LoadDefinition(DelimitedSource(), target)
    query = landing.append_new_files(
        new_run(), definition, str(folder), every="1 second"
    )
    try:
        (folder / ".partial").write_text("A\n7\n")
        (folder / ".partial").rename(folder / "1.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(new_run().read(target), [(7,)])


def test_corrupt_workbook_is_reported_and_skipped(folder, new_run):
    (folder / "bad.xlsx").write_bytes(b"no workbook")
    (folder / "good.xlsx").write_bytes(
        build_workbook({"S": rows_to_cells([["N"], [1]])})
    )
    definition = LoadDefinition(WorkbookSource(), TARGET)
    query = landing.append_new_files(
        new_run(), definition, str(folder), files_per_batch=1
    )
    query.awaitTermination()
    assert_rows(new_run().read(TARGET).select("n"), [("1",)])
    unread_df = new_run().side_table(TARGET, UNREAD_TABLE)
    assert_rows(unread_df.selectExpr("right(file_id, 8)"), [("bad.xlsx",)])


def test_truncated_gzip_does_not_stop_stream_with_partition_columns(folder, new_run):
    (folder / "State=CA").mkdir()
    # The corrupt file is synthetic test data.
    for name, content in (
        ("bad.gz", gzip.compress(b"A\n1")[:-4]),
        ("State=CA/a.csv", b"A\n2"),
    ):
        (folder / name).write_bytes(content)
        landing.append_new_files(
            new_run(), LoadDefinition(DelimitedSource(), TARGET), str(folder)
        )
    assert_rows(new_run().read(TARGET).select("a", "state"), [("2", "CA")])
    unread_df = new_run().side_table(TARGET, UNREAD_TABLE)
    assert_rows(
        unread_df.selectExpr("right(file_id, 6)", "problem"),
        [("bad.gz", "broken_gzip")],
    )


def test_empty_workbook_is_reported_once(folder, new_run):
    definition = LoadDefinition(WorkbookSource(), TARGET)
    for name, content in (
        ("empty.xlsx", b""),
        ("good.xlsx", build_workbook({"S": {"A1": "N"}})),
    ):
        (folder / name).write_bytes(content)
        landing.append_new_files(new_run(), definition, str(folder))
    unread_df = new_run().side_table(TARGET, UNREAD_TABLE)
    assert_rows(unread_df.selectExpr("right(file_id, 10)"), [("empty.xlsx",)])


def test_replayed_batch_updates_deduplication_state(spark, folder, new_run):
    def run_stream(warehouse):
        stream_df = landing.read_fixed_width_stream(
            spark, FixedWidthSource((("a", 2),)), str(folder)
        )
        landing.append_distinct(warehouse, TARGET, stream_df).awaitTermination()

    (folder / "1.dat").write_text("x\nx \ny\n")
    with pytest.raises(StreamingQueryException, match="killed"):
        run_stream(new_run(CrashAfterAppendWarehouse))
    (folder / "2.dat").write_text(" y\nz\n")
    run_stream(new_run())
    assert_rows(new_run().read(TARGET), [("x",), ("y",), ("z",)])


def backdate_files(paths):
    """Set file timestamps back one year to simulate a timestamp-preserving copy."""
    for path in paths:
        old_mtime = path.stat().st_mtime - 365 * 86400
        os.utime(path, (old_mtime, old_mtime))


def test_file_with_old_timestamp_is_ingested(spark, folder, new_run):
    stream_df = landing.read_fixed_width_stream(
        spark, FixedWidthSource((("a", 1),)), str(folder)
    )
    (folder / "new.dat").write_text("x\n")
    landing.append_distinct(new_run(), TARGET, stream_df)
    (folder / "old.dat").write_text("y\n")
    backdate_files([folder / "old.dat"])
    landing.append_distinct(new_run(), TARGET, stream_df)
    assert_rows(new_run().read(TARGET), [("x",), ("y",)])


def test_listing_with_old_timestamp_is_counted(spark, folder, new_run, usual_dir):
    listing_df = read_table(spark, usual_dir, "landed_files")
    listing_df.filter("feed = 'claims'").write.parquet(str(folder / "new"))
    count_arrivals(new_run(), str(folder))
    listing_df.filter("feed != 'claims'").write.parquet(str(folder / "old"))
    backdate_files((folder / "old").iterdir())
    counts_df = count_arrivals(new_run(), str(folder))
    assert_rows(counts_df.selectExpr("sum(file_count)"), [(listing_df.count(),)])


def test_state_store_defaults_apply_when_shuffle_partitions_unset(
    spark, folder, new_run, configure
):
    configure({"spark.sql.shuffle.partitions": 200})
    spark.conf.unset("spark.sql.shuffle.partitions")
    (folder / "1.dat").write_text("x\nx\n")
    stream_df = landing.read_fixed_width_stream(
        spark, FixedWidthSource((("a", 1),)), str(folder)
    )
    counts_target = TableTarget("streams", "counted", "w")
    agg_query = landing.write_streaming_aggregate(
        new_run(), counts_target, stream_df.groupBy("a").count()
    )
    dedup_query = landing.append_distinct(new_run(), TARGET, stream_df)
    [agg_state], [dedup_state] = (
        agg_query.lastProgress.stateOperators,
        dedup_query.lastProgress.stateOperators,
    )
    assert agg_state.numShufflePartitions == 4
    assert dedup_state.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert "rocksdbPutCount" in dedup_state.customMetrics
    assert_rows(new_run().read(counts_target), [("x", 2)])


def test_late_arriving_extract_does_not_overwrite_newer_records(spark, folder, new_run):
    listing_df = spark.createDataFrame(
        [(1, date(2024, 6, 30)), (2, date(2024, 3, 31))],
        "file_id long, batch_date date",
    )
    files = {
        1: "7000000001|new",
        2: "7000000001|old\n7000000002|gone",
        3: "7000000002|unlisted",
    }
    for file_id, rows in files.items():
        (folder / f"{file_id}.txt").write_text(f"\n\n\nProvider #|Legal Name\n{rows}")
        df = upsert_registry(new_run(), str(folder), listing_df)
    assert_rows(df.select("legal_name", "file_id"), [("new", 1), ("gone", 2)])

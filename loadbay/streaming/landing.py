"""Streaming ingestion from a landing folder: each new file is read as in a batch load, exactly once.

A stream checkpoints to its table's folder, so a new run resumes where the last one stopped.
A micro-batch may be replayed after a crash, so every sink here is idempotent.

With a trigger interval in ``every``, like ``"1 minute"``, a call returns the running query. Without
one, it processes the available files and returns once the query has terminated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from loadbay.errors import LoadError
from loadbay.functions.fields import split_fixed_width
from loadbay.plans.load import (
    UNREAD_TABLE,
    describe_load,
    print_unread_files,
    run_sql,
    get_unread_side_tables,
)
from loadbay.settings import (
    DatabaseSource,
    FileSource,
    FixedWidthSource,
    LoadDefinition,
    TableTarget,
    WorkbookSource,
)
from loadbay.sinks.merge import LatestWins, merge_rows
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.charsets import decode_line
from loadbay.sources.extract import Extract
from loadbay.sources.files import (
    FILE_ID_EXPR,
    FILES_PER_BATCH,
    WHOLE_FILE_COLUMNS,
    scan_empty_files,
)
from loadbay.sources.folders import with_partition_columns
from loadbay.sources.reader import needs_whole_files, read_deliveries, read_files
from loadbay.storage import materialise, scratch_scope
from loadbay.tuning import (
    SMALL_STATE_SETTINGS,
    WIDE_ROW_SETTINGS,
    file_scan_settings,
    large_state_settings,
    session_defaults,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_folder_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that lists files recursively, regardless of their age.

    By default Spark ignores files that are a week older than the newest it has seen.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def append_new_files(
    warehouse: Warehouse,
    definition: LoadDefinition,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each file that lands in ``folder`` to the definition's table, with its ``_file_id``.

    The table schema evolves as files add columns. The target's SQL, if any, is applied to each
    micro-batch, so it should work row by row. Unreadable files are reported and skipped.
    The check for empty workbooks happens once per run.
    """
    target = definition.target
    print(describe_load(definition, [folder]), flush=True)
    check_empty_files = isinstance(definition.source, WorkbookSource)

    def append_batch(extract: Extract, batch_name: str) -> None:
        nonlocal check_empty_files
        if check_empty_files:
            empty_files_df = _find_unreported_empty_files(warehouse, target, folder)
            extract = replace(extract, unread=extract.unread.union(empty_files_df))
            check_empty_files = False
        df = extract.select("_file_id", *extract.columns, *target.expected_columns)
        if target.sql is not None:
            df = run_sql(df.sparkSession, target.sql, {target.table: df})
        unread_tables = get_unread_side_tables(extract)
        warehouse.append(target, batch_name, df, **unread_tables)
        print_unread_files(warehouse, target, unread_tables)

    writer = _for_each_file_batch(
        warehouse.spark, definition.source, folder, files_per_batch, append_batch
    )
    return start_stream(writer, warehouse, target, every)


def merge_new_files(
    warehouse: Warehouse,
    definition: LoadDefinition,
    folder: str,
    transform: Callable[[Extract], DataFrame],
    rule: LatestWins,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert newly landed files into the definition's table.

    ``transform`` converts each micro-batch's extract into the rows to merge. Conflicts are resolved
    by the rule's ordering, not by arrival order. Unreadable files are reported and skipped.
    """
    if rule.totals:
        raise LoadError("a replayed batch would be added to the totals twice")
    print(describe_load(definition, [folder]), flush=True)

    def merge_batch(extract: Extract, _name: str) -> None:
        unread_tables = get_unread_side_tables(extract)
        merge_rows(
            warehouse, definition.target, transform(extract), rule, **unread_tables
        )
        print_unread_files(warehouse, definition.target, unread_tables)

    writer = _for_each_file_batch(
        warehouse.spark, definition.source, folder, files_per_batch, merge_batch
    )
    return start_stream(writer, warehouse, definition.target, every)


def read_fixed_width_stream(
    spark: SparkSession, source: FixedWidthSource, folder: str
) -> DataFrame:
    """Read fixed-width files as a stream of records. Line order is not guaranteed."""
    if source.skip_lines:
        raise LoadError("a stream of single records can't tell a banner from data")
    lines_df = create_folder_reader(spark).text(folder)
    return lines_df.select(
        split_fixed_width(decode_line(col("value"), source.encoding), source.columns)
    )


def append_distinct(
    warehouse: Warehouse,
    target: TableTarget,
    stream_df: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream and append it to the table, however late duplicates arrive.

    With no watermark, state grows as large as the table, so it is kept in RocksDB, off the heap.
    The first run fixes the number of state partitions: ``spark.sql.shuffle.partitions`` if set,
    otherwise one per core. Set it if the stream will outgrow the cluster that it starts on.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(target, _batch_name(batch_id)):
            # A replayed batch must still be evaluated, or its rows would be missing from state.
            batch_df.write.format("noop").mode("append").save()
        warehouse.append(target, _batch_name(batch_id), batch_df)

    writer = stream_df.dropDuplicates().writeStream.foreachBatch(append_batch)
    return start_stream(
        writer, warehouse, target, every, large_state_settings(warehouse.spark)
    )


def write_streaming_aggregate(
    warehouse: Warehouse,
    target: TableTarget,
    aggregate_df: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite a table with a low-cardinality streaming aggregate; late data is never dropped.

    Its state needs few partitions, so leave ``spark.sql.shuffle.partitions`` unset or set it low.
    """

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(target, batch_df)

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
    return start_stream(writer, warehouse, target, every, SMALL_STATE_SETTINGS)


def start_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    target: TableTarget,
    every: str | None,
    state_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the query that writes to ``target``; without ``every``, await termination."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_dir = warehouse.folder(target) / "progress"
    writer = writer.option("checkpointLocation", checkpoint_dir.path).trigger(**trigger)
    spark = warehouse.spark
    # A query captures its settings at start, but its file scans read the session's on every batch.
    with session_defaults(spark, WIDE_ROW_SETTINGS | file_scan_settings(spark)):
        with session_defaults(spark, state_settings or {}):
            query = writer.start()
        if every is None:
            query.awaitTermination()
    return query


def _for_each_file_batch(
    spark: SparkSession,
    source: FileSource,
    folder: str,
    files_per_batch: int,
    write_batch: Callable[[Extract, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's extract and name.

    For text files the stream only lists the new files, so that their headers can be read first.
    """
    if isinstance(source, DatabaseSource):
        raise LoadError("a database source has no landing folder to follow")
    use_whole_files = needs_whole_files(source)
    reader = create_folder_reader(spark).option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            extract = (read_deliveries if use_whole_files else read_files)(
                batch_df, source
            )
            listing_df = batch_df if extract.layouts is None else extract.layouts
            write_batch(
                with_partition_columns(extract, listing_df, [folder]),
                _batch_name(batch_id),
            )

    columns = WHOLE_FILE_COLUMNS if use_whole_files else [FILE_ID_EXPR]
    return files_df.selectExpr(*columns).writeStream.foreachBatch(process_batch)


def _find_unreported_empty_files(
    warehouse: Warehouse, target: TableTarget, folder: str
) -> DataFrame:
    """Find unreported empty files. File streams skip them, but an empty workbook is a failure."""
    empty_df = scan_empty_files(warehouse.spark, [folder]).selectExpr(
        "file_id", "'empty' AS problem"
    )
    if (reported_df := warehouse.side_table(target, UNREAD_TABLE)) is not None:
        empty_df = empty_df.join(reported_df, "file_id", "left_anti")
    return materialise(empty_df, "empty-files")


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"

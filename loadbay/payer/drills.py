"""Drills that simulate a failure or a table takeover on real data and report the table's state.

Each drill runs in its own database.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from loadbay.operators.joins import filter_by_keys
from loadbay.payer.feeds import ENROLLMENT, REGISTRY, REMITS
from loadbay.payer.reloads import read_batch_dates
from loadbay.payer.tables import read_table
from loadbay.plans.load import run_load
from loadbay.settings import TableTarget
from loadbay.sinks.catalog import create_database
from loadbay.sinks.warehouse import Warehouse, resolve_output_folder
from loadbay.sources.delimited import header_numbers
from loadbay.sources.extract import select_or_null
from loadbay.storage import OwnedFolder, SharedPath, materialise

_TAKEOVER_STATE_SCHEMA = pa.schema(
    {
        "load_no": pa.int32(),
        "batch_date": pa.date32(),
        "is_managed": pa.bool_(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
        "stored_rows": pa.int64(),
        "neighbour_rows": pa.int64(),
    }
)


class SimulatedLoadFailure(Exception):
    """Raised when a drill deliberately aborts a load."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse whose loads fail after writing their files but before publishing them."""

    def publish(self, target: TableTarget, version: OwnedFolder) -> DataFrame:
        raise SimulatedLoadFailure(version.path)


def restart_stopped_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count a table's records before a reload, after the reload fails, and after a retry."""
    output_dir = resolve_output_folder(spark, output_dir)
    lines_df = ENROLLMENT.deliveries(spark, data_dir)
    target = TableTarget("restart_drill", "enrollment", "drills")
    initial_definition = replace(ENROLLMENT.definition(spark), target=target)
    details_target = replace(
        target, sql="SELECT * FROM enrollment WHERE rec_type = 'D'"
    )
    reload_definition = replace(initial_definition, target=details_target)

    def snapshot_counts(phase: str) -> DataFrame:
        by_type = spark.table(target.name).groupBy(
            lit(phase).alias("phase"), "rec_type"
        )
        member_count = expr("count(DISTINCT nullif(member_id, '')) AS member_count")
        return materialise(
            by_type.agg(count("*").alias("row_count"), member_count), phase
        )

    run_load(Warehouse(spark, output_dir), initial_definition, lines_df)
    before_df = snapshot_counts("before")
    with suppress(SimulatedLoadFailure):
        run_load(
            FaultInjectingWarehouse(spark, output_dir),
            reload_definition,
            lines_df,
            staged=False,
        )
    after_failure_df = snapshot_counts("stopped")
    run_load(Warehouse(spark, output_dir), reload_definition, lines_df, staged=False)
    return before_df.union(after_failure_df).union(snapshot_counts("restarted"))


def restore_lost_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the remits, drop the table and database, re-register the files and query the table."""
    output_dir = resolve_output_folder(spark, output_dir)
    # Dropping a database deletes its directory, so only use a database that this call creates.
    target = TableTarget(f"catalog_drill_{uuid.uuid4().hex[:16]}", "remits", "drills")
    definition = replace(REMITS.definition(spark), target=target)
    run_load(
        Warehouse(spark, output_dir), definition, REMITS.deliveries(spark, data_dir)
    )
    spark.sql(f"DROP TABLE {target.name}")
    spark.sql(f"DROP DATABASE {target.database}")

    # A new warehouse has only the files to recover from. Registration must be idempotent.
    new_warehouse = Warehouse(spark, output_dir)
    new_warehouse.register(target)
    new_warehouse.register(target)
    remits_df = select_or_null(new_warehouse.read(target), REMITS.columns)
    return remits_df.groupBy("c4").agg(
        count("*").alias("row_count"), count_distinct("c1").alias("claim_count")
    )


def take_over_managed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a managed table with each registry extract in order, and report every state.

    ``stored_rows`` counts the rows in all remaining files that ever held the table's data, and
    ``neighbour_rows`` those in unrelated files in the same directory. The loader only renames the
    managed table; the drill drops it because the drill created it. Each load can clean up earlier
    loads' files because they all run in one process.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    base_dir = (SharedPath(spark, output_dir) / "drills").absolute()
    database = f"takeover_drill_{uuid.uuid4().hex[:16]}"
    target = TableTarget(database, "providers", base_dir.name, replace_managed=True)
    definition = replace(REGISTRY.definition(spark), target=target)

    managed_dir = OwnedFolder(base_dir, "managed")
    unrelated_dir = OwnedFolder(base_dir, "neighbour")
    providers_df = read_table(spark, data_dir, "db_providers")
    create_database(spark, target, managed_dir.path)
    providers_df.write.saveAsTable(target.name, "parquet")
    providers_df.write.parquet(unrelated_dir.path)

    def count_rows(folder: SharedPath) -> int:
        reader = spark.read.schema("any string").option("recursiveFileLookup", True)
        return reader.parquet(folder.path).count() if folder.exists() else 0

    def get_table_state() -> dict:
        table_df = spark.table(target.name)
        return {
            "is_managed": spark.catalog.getTable(target.name).tableType == "MANAGED",
            "row_count": table_df.count(),
            "column_count": len(table_df.columns),
            "stored_rows": count_rows(managed_dir) + count_rows(base_dir / database),
            "neighbour_rows": count_rows(unrelated_dir),
        }

    lines_df = REGISTRY.deliveries(spark, data_dir)
    headers_df = header_numbers(lines_df, definition.source.skip_lines)
    files_df = materialise(
        read_batch_dates(spark, data_dir).join(headers_df, "file_id"), "extract-files"
    )
    states = [{"load_no": 0, **get_table_state()}]
    for load_no, (batch_date,) in enumerate(
        sorted(files_df.select("batch_date").distinct().collect()), 1
    ):
        batch_df = filter_by_keys(
            lines_df, files_df.filter(col("batch_date") == batch_date), "file_id"
        )
        run_load(Warehouse(spark, output_dir), definition, batch_df)
        for replaced_table in spark.catalog.listTables(
            database, f"{target.table}_replaced_*"
        ):
            spark.sql(f"DROP TABLE {database}.{replaced_table.name}")
        states.append(
            {"load_no": load_no, "batch_date": batch_date, **get_table_state()}
        )
    return spark.createDataFrame(pa.Table.from_pylist(states, _TAKEOVER_STATE_SCHEMA))

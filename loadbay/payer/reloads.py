"""Table refresh jobs: full reloads, change detection and incremental merges."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from loadbay.operators.changes import find_changed_keys
from loadbay.operators.joins import filter_by_keys
from loadbay.payer.feeds import (
    CLAIMS,
    HAS_PROVIDER_NUMBER,
    REGISTRY,
    payer_table,
    read_sql_file,
)
from loadbay.payer.listing import join_listing, with_listing_columns
from loadbay.payer.tables import read_table
from loadbay.plans.load import build_table, run_load, run_sql
from loadbay.sinks.merge import LatestWins, merge_files
from loadbay.sinks.warehouse import Warehouse, resolve_output_folder
from loadbay.sources.delimited import read_delimited
from loadbay.sources.extract import select_or_null
from loadbay.sources.files import list_files
from loadbay.sources.reader import read_files

LATEST_CLAIMS = payer_table("latest_claims")
CLAIM_MERGE_RULE = LatestWins(
    key=["claim_num"],
    order=["arrived_at", "file_id", "line_no"],
    totals=["version_count"],
)


def reload_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the earliest registry extract, then fully overwrite it with the latest."""
    output_dir = resolve_output_folder(spark, output_dir)
    definition = REGISTRY.definition(spark)
    lines = REGISTRY.deliveries(spark, data_dir)
    batches = read_batch_dates(spark, data_dir)
    for batch_date in (
        _get_delivered_batch_dates(batches, lines)
        .agg(F.min("batch_date"), F.max("batch_date"))
        .first()
    ):
        batch_lines = filter_by_keys(
            lines, batches.filter(col("batch_date") == batch_date), "file_id"
        )
        table = run_load(Warehouse(spark, output_dir), definition, batch_lines)
    output_columns = (
        "provider_num",
        "legal_name",
        "addr_line_1",
        "state_code",
        "last_update",
    )
    return select_or_null(table, output_columns).withColumn(
        "column_count", lit(len(table.columns))
    )


def diff_registry_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers added, removed or changed by the latest registry extract."""
    lines = REGISTRY.deliveries(spark, data_dir)
    batches = read_batch_dates(spark, data_dir)
    dates_desc = (
        _get_delivered_batch_dates(batches, lines)
        .distinct()
        .orderBy(desc("batch_date"))
    )
    latest_dates = [row.batch_date for row in dates_desc.take(2)]
    files = batches.filter(col("batch_date").isin(latest_dates))
    compared_lines = filter_by_keys(lines, files, "file_id")
    rows = (
        read_delimited(compared_lines, REGISTRY.definition(spark).source, files)
        .select("_batch_date", *REGISTRY.columns)
        .filter(HAS_PROVIDER_NUMBER)
        .withColumn("is_new", col("_batch_date") == max(latest_dates, default=None))
    )
    return find_changed_keys(rows.drop("_batch_date"), "provider_num", "is_new")


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each provider across the registry extracts.

    A version ends when the provider's name or address changes or the provider is missing from an
    extract. ``valid_to`` is null for the current version.
    """
    warehouse = Warehouse.under(spark, output_dir)
    lines = REGISTRY.deliveries(spark, data_dir)
    extract = read_delimited(
        lines, REGISTRY.definition(spark).source, read_batch_dates(spark, data_dir)
    )
    lineage_columns = ("batch_date", "file_id", "line_no")
    rows = extract.select(*(f"_{name}" for name in lineage_columns), *REGISTRY.columns)
    rows = rows.filter(HAS_PROVIDER_NUMBER).toDF(*lineage_columns, *REGISTRY.columns)
    extracts = warehouse.replace(payer_table("registry_extracts"), rows)
    history_target = payer_table("registry_history", read_sql_file("registry_history"))
    return build_table(warehouse, history_target, {"registry_extracts": extracts})


def merge_claim_files(
    warehouse: Warehouse, files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Upsert landed claim ``files`` into the table that holds each claim's latest version.

    ``listing`` provides each file's arrival time. Previously merged files are skipped without
    being read, so the merge is idempotent.
    """
    spark = warehouse.spark

    def read_claim_versions(new_files: DataFrame) -> DataFrame:
        extract = read_files(new_files, CLAIMS.definition(spark).source)
        claims = with_listing_columns(extract, listing, "arrived_at").select(
            "_file_id", "_line_no", "_arrived_at", *CLAIMS.columns
        )
        return run_sql(spark, read_sql_file("claim_versions"), {"claims": claims})

    return merge_files(
        warehouse, LATEST_CLAIMS, files, read_claim_versions, CLAIM_MERGE_RULE
    )


def latest_claims(
    warehouse: Warehouse,
    folder: str,
    listing: DataFrame,
    cutoff: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Load claim files in ``folder`` that are unlisted or predate ``cutoff``, then merge the rest."""
    files = join_listing(list_files(warehouse.spark, [folder]), listing, "arrived_at")
    is_incremental = coalesce(col("arrived_at") >= cutoff, lit(False))
    merge_claim_files(warehouse, files.filter(~is_incremental), listing)
    return merge_claim_files(warehouse, files, listing).drop("arrived_at", "line_no")


def read_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file_id and batch_date of each listed file that has a batch date."""
    return (
        read_table(spark, data_dir, "landed_files")
        .select("file_id", "batch_date")
        .dropna()
    )


def _get_delivered_batch_dates(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the batch_date of each listed file that has at least one line."""
    return batches.join(lines.select("file_id").distinct(), "file_id").select(
        "batch_date"
    )

"""Data quality audits that report what a load would drop, corrupt or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import changes, line_checks
from loadbay.parallel import map_concurrently
from loadbay.payer.feeds import CLAIMS, ENROLLMENT, ROSTERS, payer_table, read_sql_file
from loadbay.payer.tables import read_table
from loadbay.plans.load import build_table
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.delimited import file_headers

# An enrollment trailer stores its count and total in the positions of two detail fields.
ENROLLMENT_CONTROLS = line_checks.ControlLayout(
    record_type="rec_type",
    amount="premium_cents",
    stated_count="member_id",
    stated_total="last_name",
)


def quarantine_ragged_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid claim lines, quarantine the malformed ones and return the quarantine table."""
    warehouse = Warehouse.under(spark, output_dir)
    valid_df, malformed_df = line_checks.split_ragged_rows(
        CLAIMS.extract(spark, data_dir)
    )
    tables = {"sound_claims": valid_df, "quarantined_claims": malformed_df}
    _, quarantine_df = map_concurrently(
        spark, lambda name: warehouse.replace(payer_table(name), tables[name]), tables
    )
    return quarantine_df


def rejected_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table of claim rows that fail type validation, with file, line and invalid value."""
    claims_df = CLAIMS.extract(spark, data_dir).select(
        "_file_id", "_line_no", *CLAIMS.columns
    )
    target = payer_table("rejected_claims", read_sql_file("rejected_claims"))
    return build_table(
        Warehouse.under(spark, output_dir), target, {"claims": claims_df}
    )


def enrollment_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each enrollment file's line lengths against the layout and count truncated lines."""
    record_width = ENROLLMENT.definition(spark).source.record_width
    return line_checks.audit_line_lengths(
        ENROLLMENT.deliveries(spark, data_dir), record_width
    )


def enrollment_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each enrollment file's detail records with its trailer's count and premium."""
    extract = ENROLLMENT.extract(spark, data_dir)
    totals_df = line_checks.check_control_totals(extract, ENROLLMENT_CONTROLS)
    return totals_df.withColumnRenamed("detail_total", "premium_total")


def claim_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or moved between each sender's consecutive claim files."""
    headers_df = file_headers(
        CLAIMS.deliveries(spark, data_dir), CLAIMS.definition(spark).source
    )
    return changes.detect_header_changes(
        headers_df, read_table(spark, data_dir, "landed_files")
    )


def repeated_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim files, which a full load would double-count."""
    landed_files_df = read_table(spark, data_dir, "landed_files")
    return changes.find_duplicate_files(
        CLAIMS.deliveries(spark, data_dir), landed_files_df
    )


def roster_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each roster file against the charset that its sender declared."""
    return line_checks.audit_charsets(ROSTERS.deliveries(spark, data_dir))

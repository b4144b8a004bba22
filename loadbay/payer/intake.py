"""End-to-end claims ingestion, from raw lines to current claims, tracking excluded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, zeroifnull

from loadbay.operators.broken_records import repair_broken_records
from loadbay.operators.changes import compute_file_checksums, find_duplicate_files
from loadbay.operators.line_checks import ragged_reason
from loadbay.payer.feeds import CLAIMS, payer_table, read_sql_file
from loadbay.payer.tables import read_table
from loadbay.plans.load import run_sql
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.delimited import read_delimited
from loadbay.sources.extract import select_or_null
from loadbay.storage import materialise, materialise_split, scratch_scope

CURRENT_CLAIMS = payer_table("current_claims")
SET_ASIDE_CLAIMS = payer_table("set_aside_claims")
RECORD_STATUSES = ("redelivered", "ragged", "rejected", "superseded", "kept")


def build_claims_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all claim files and return record counts by status for each file.

    Records split across lines are repaired first. A record is then ``redelivered`` if its file
    duplicates an earlier one, ``ragged`` if it doesn't match its header, ``rejected`` if it lacks a
    claim number, date or amount, and ``superseded`` if the same claim has a newer valid record.
    The rest are ``kept`` in the current claims table. Excluded records go to a second table, with
    their status in the ``fate`` column.
    """
    warehouse = Warehouse.under(spark, output_dir)
    lines = CLAIMS.deliveries(spark, data_dir)
    listing = read_table(spark, data_dir, "landed_files")
    files = materialise(_flag_duplicate_files(lines, listing), "claim-files")
    with scratch_scope():
        current, excluded = _classify_records(lines, files)
        current = warehouse.replace(CURRENT_CLAIMS, current)
        excluded = warehouse.replace(SET_ASIDE_CLAIMS, excluded)
    entries = (
        current.selectExpr("file_id", "'kept' AS fate", "billed")
        .unionByName(excluded.select("file_id", "fate"), allowMissingColumns=True)
        .unionByName(files.select("file_id"), allowMissingColumns=True)
    )
    return entries.groupBy("file_id").agg(
        count("fate").alias("record_count"),
        *(
            count_if(col("fate") == status).alias(f"{status}_count")
            for status in RECORD_STATUSES
        ),
        zeroifnull(F.sum("billed")).cast("decimal(22, 2)").alias("kept_billed"),
    )


def _flag_duplicate_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each file_id with its ``arrived_at`` and an ``is_copy`` flag.

    ``arrived_at`` is null for unlisted files, and ``is_copy`` is null for non-duplicates.
    """
    checksums = compute_file_checksums(lines)
    duplicates = find_duplicate_files(lines, listing, checksums).selectExpr(
        "file_id", "TRUE AS is_copy"
    )
    return (
        checksums.select("file_id")
        .join(listing.select("file_id", "arrived_at"), "file_id", "left")
        .join(duplicates, "file_id", "left")
    )


def _classify_records(
    lines: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return typed current claims, and excluded records with their file, line, text and status."""
    spark = lines.sparkSession
    source = CLAIMS.definition(spark).source
    rows = read_delimited(
        repair_broken_records(lines, source.separator), source, files
    ).rows
    rows = rows.withColumn("_ragged", ragged_reason())
    claims = select_or_null(rows, [*rows.columns, *CLAIMS.columns])
    classified = run_sql(spark, read_sql_file("judged_claims"), {"claims": claims})
    valid, invalid = materialise_split(classified, isnull("fate"), "judged")

    version = struct("arrived_at", "file_id", "line_no")
    claim_stats = valid.groupBy("claim_num").agg(
        F.max(version).alias("newest"), count("*").alias("times")
    )
    # Materialise so that adaptive query execution can split partitions skewed by often-resent claims.
    resent_claims = materialise(
        claim_stats.filter("times > 1").drop("times"), "resent-claims"
    )
    superseded = valid.join(resent_claims, "claim_num").filter(version < col("newest"))
    join_keys = ("file_id", "line_no", "claim_num", "arrived_at")
    superseded = materialise(
        superseded.selectExpr(*join_keys, "line_text", "'superseded' AS fate"),
        "superseded",
    )
    # Join on the full record key to avoid skew on claim_num.
    current = valid.join(
        superseded,
        [valid[name].eqNullSafe(superseded[name]) for name in join_keys],
        "left_anti",
    )
    audit_columns = ("file_id", "line_no", "line_text", "fate")
    return current.drop("line_text", "fate"), superseded.select(*audit_columns).union(
        invalid.select(*audit_columns)
    )

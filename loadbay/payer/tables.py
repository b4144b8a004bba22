"""The payer's raw input and control tables, each stored as one Parquet file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "claim_lines": _LINES_SCHEMA,
    "registry_lines": _LINES_SCHEMA,
    "remit_lines": _LINES_SCHEMA,
    "enrollment_lines": _LINES_SCHEMA,
    "roster_files": (
        "file_id bigint, file_name string, charset_name string, skip_lines int, file_bytes binary"
    ),
    "fee_workbooks": "file_id bigint, file_bytes binary",
    "landed_files": (
        "file_id bigint, feed string, sender string, file_path string, batch_date date, "
        "arrived_at timestamp"
    ),
    "db_providers": (
        "provider_id bigint, provider_num string, legal_name string, specialty string, "
        "state_code string, parent_id bigint, is_active boolean, bed_count int, rating double, "
        "credit_limit decimal(12,2), enrolled_on date, modified_at timestamp, legacy_record string"
    ),
    "db_payments": (
        "payment_id bigint, provider_id bigint, claim_num string, amount decimal(12,2), "
        "pay_method string, paid_on date, modified_at timestamp, memo string"
    ),
    "source_columns": "source_id bigint, column_no int, raw_name string",
    "load_definitions": (
        "definition_id bigint, definition_path string, landing string, definition_json string"
    ),
    "load_requests": (
        "request_id bigint, definition_id bigint, requested_at timestamp, input_list array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

"""Apply the loader's parsing and normalisation rules in isolation to preview their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loadbay.functions.fields import split_fixed_width, split_fields
from loadbay.functions.names import normalise_label_expr
from loadbay.functions.text import has_text
from loadbay.operators.naming import name_source_columns
from loadbay.payer.feeds import CLAIMS
from loadbay.payer.tables import read_table
from loadbay.sources.delimited import file_headers

LEGACY_RECORD_LAYOUT = (
    ("region_code", 4),
    ("account_num", 10),
    ("opened", 8),
    ("clerk", 12),
)


def parse_claim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank claim line, including headers, into fields; empty fields become null."""
    line = col("line_text")
    fields = split_fields(line, CLAIMS.definition(spark).source.separator)
    return (
        CLAIMS.deliveries(spark, data_dir)
        .filter(has_text(line))
        .withColumn("fields", fields)
        .withColumn(
            "field_list",
            expr("transform(fields, field -> if(field = '', NULL, field))"),
        )
        .select("file_id", "line_no", "field_list")
    )


def normalise_claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim file's raw header labels with their normalised column names."""
    headers = file_headers(
        CLAIMS.deliveries(spark, data_dir), CLAIMS.definition(spark).source
    )
    columns = headers.selectExpr(
        "*", "posexplode_outer(names) AS (column_no, column_name)"
    )
    return columns.selectExpr(
        "file_id",
        "column_no",
        "nullif(labels[column_no], '') AS raw_name",
        "column_name",
    )


def normalise_source_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and deduplicate the catalogued column names of each source."""
    return name_source_columns(read_table(spark, data_dir, "source_columns"))


def normalise_specialty_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text specialties with the column naming rule so spellings can be compared."""
    label = normalise_label_expr(col("specialty")).alias("specialty_label")
    return read_table(spark, data_dir, "db_providers").select(
        "provider_id", "specialty", label
    )


def parse_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each provider's fixed-width legacy record into its four fields."""
    fields = split_fixed_width(col("legacy_record"), LEGACY_RECORD_LAYOUT)
    return read_table(spark, data_dir, "db_providers").select("provider_id", *fields)

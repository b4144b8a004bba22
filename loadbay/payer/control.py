"""Jobs over the control tables: the stored load definitions and the request log."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadbay.parallel import map_concurrently
from loadbay.payer.feeds import payer_table
from loadbay.payer.tables import read_table
from loadbay.plans import requests
from loadbay.plans.definition_table import with_settings, with_verdicts
from loadbay.plans.draft import InferredSource, draft_source
from loadbay.settings import DelimitedSource

TEXT_LANDING_TABLES = (
    "claim_lines",
    "registry_lines",
    "remit_lines",
    "enrollment_lines",
)

_DRAFT_SCHEMA = pa.schema(
    [
        ("landing", pa.string()),
        ("source_kind", pa.string()),
        ("field_delimiter", pa.string()),
        ("skip_lines", pa.int32()),
        ("has_header", pa.bool_()),
        ("column_widths", pa.string()),
        ("fit", pa.float64()),
        ("definition_json", pa.string()),
    ]
)


def definition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored definition without running it and report any rejection reason."""
    definitions_df = read_table(spark, data_dir, "load_definitions")
    return with_verdicts(definitions_df).select("definition_id", "verdict")


def definition_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed settings of every valid definition, with defaults and addresses resolved."""
    definitions_df = read_table(spark, data_dir, "load_definitions")
    settings_df = with_settings(
        definitions_df.select("definition_id", "definition_json")
    )
    return settings_df.drop(
        "definition_json", "column_count", "server", "database", "port"
    )


def request_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the inputs that each logged load request reads."""
    return requests.resolve_inputs(*_read_request_log(spark, data_dir)).drop(
        "requested_at"
    )


def database_input_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each database input as a query or a table name, as the loader would."""
    return requests.classify_database_inputs(request_inputs(spark, data_dir))


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the inputs, definition, source and target of each logged request."""
    return requests.summarise_calls(*_read_request_log(spark, data_dir))


def missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested files that landed after the request or never landed."""
    inputs_df = requests.resolve_inputs(*_read_request_log(spark, data_dir))
    return requests.find_missing_inputs(
        inputs_df, read_table(spark, data_dir, "landed_files")
    )


def overwritten_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that overwrite a table that another definition has just loaded."""
    return requests.find_overwriting_calls(*_read_request_log(spark, data_dir))


def drafted_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a runnable definition for each text landing table from its lines alone."""
    landing_dfs = [
        read_table(spark, data_dir, landing_table)
        for landing_table in TEXT_LANDING_TABLES
    ]
    drafts = zip(
        TEXT_LANDING_TABLES, map_concurrently(spark, draft_source, landing_dfs)
    )
    rows = [
        _draft_to_row(landing_table, draft)
        for landing_table, draft in drafts
        if draft is not None
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _DRAFT_SCHEMA))


def _draft_to_row(landing_table: str, draft: InferredSource) -> dict:
    source = draft.source
    row = {
        "landing": landing_table,
        "source_kind": source.KIND,
        "skip_lines": source.skip_lines or 0,
        "fit": draft.fit,
        "definition_json": draft.definition_json(payer_table(f"{landing_table}_draft")),
    }
    if isinstance(source, DelimitedSource):
        return row | {
            "field_delimiter": source.delimiter,
            "has_header": source.has_header,
        }
    widths = ",".join(str(width) for _, width in source.columns)
    return row | {"has_header": False, "column_widths": widths}


def _read_request_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the logged requests and the definitions that they reference."""
    return [
        read_table(spark, data_dir, name)
        for name in ("load_requests", "load_definitions")
    ]

"""Analyse a log of load requests to determine what each request reads.

``requests`` has request_id, definition_id, requested_at and input_list, and may contain duplicates.
``definitions`` has definition_id, definition_path and definition_json.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exists, expr, split, when

from loadbay.operators.ordering import with_lag
from loadbay.plans.definition_table import source_summary, target_summary, with_settings
from loadbay.settings import DatabaseSource
from loadbay.sources.database import QUERY_KEYWORDS
from loadbay.storage import materialise


def _join_calls_to_settings(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Deduplicate requests and join them to valid definitions. AQE handles definition_id skew."""
    return requests.distinct().join(settings, "definition_id")


def resolve_inputs(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per request input, defaulting to ``table_or_query`` for database requests."""
    settings = with_settings(definitions).select(
        "definition_id", "source_kind", "table_or_query"
    )
    return (
        _join_calls_to_settings(requests, settings)
        .withColumn("from_definition", expr("array_max(input_list) IS NULL"))
        .withColumn(
            "input_list", expr("if(from_definition, array(table_or_query), input_list)")
        )
        .selectExpr("*", "posexplode(input_list) AS (place, text)")
        .filter("text IS NOT NULL")
        .selectExpr(
            "request_id",
            "place + 1 AS input_no",
            "source_kind",
            "text AS input_text",
            "from_definition",
            "requested_at",
        )
    )


def classify_database_inputs(inputs: DataFrame) -> DataFrame:
    """Classify each distinct database input as a query or a table name, and count its uses."""
    text = col("input_text")
    return (
        inputs.filter(col("source_kind") == DatabaseSource.KIND)
        .groupBy("input_text")
        .count()
        .select(
            text,
            when(_is_query(text), "query").otherwise("table").alias("input_kind"),
            exists(split(text, r"[\r\n]"), _is_query).alias("on_one_line"),
            col("count").alias("use_count"),
        )
    )


def _is_query(text: Column) -> Column:
    word_character = r"[\p{L}\p{N}_]"
    has_first_keyword, has_second_keyword = (
        text.rlike(f"(?<!{word_character})(?i:{keyword})(?!{word_character})")
        for keyword in QUERY_KEYWORDS
    )
    return has_first_keyword & has_second_keyword


def summarise_calls(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the summary that the loader prints before each load, as one row per request."""
    summaries_df = with_settings(definitions).select(
        "definition_id",
        "definition_path",
        source_summary().alias("source_summary"),
        target_summary().alias("target_summary"),
    )
    return _join_calls_to_settings(requests.drop("requested_at"), summaries_df).select(
        "request_id",
        "definition_path",
        concat_ws("\n", "input_list").alias("inputs_text"),
        "source_summary",
        "target_summary",
    )


def find_missing_inputs(inputs: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Return the file inputs that had not arrived at request time, according to ``file_listing``."""
    # Materialise first: AQE splits a skewed partition only if both join sides are freshly shuffled.
    first_arrivals_df = materialise(
        file_listing.groupBy(col("file_path").alias("input_text")).agg(
            F.min("arrived_at").alias("first_arrival")
        ),
        "first-arrivals",
    )
    return (
        inputs.filter(col("source_kind") != DatabaseSource.KIND)
        .join(first_arrivals_df, "input_text", "left")
        .filter("first_arrival IS NULL OR first_arrival > requested_at")
        .selectExpr(
            "request_id",
            "input_no",
            "input_text",
            "if(first_arrival IS NULL, 'never_landed', 'landed_later') AS problem",
            "first_arrival",
        )
    )


def find_overwriting_calls(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return requests where the previous request for the same table used a different definition.

    Every load replaces its table, so definitions that share a target overwrite each other's data.
    Requests are ordered by requested_at, then request_id. Requests with no input load nothing and
    are excluded.
    """
    targets_df = with_settings(definitions).selectExpr(
        "definition_id",
        "table_or_query",
        "lower(target_db || '.' || target_table) AS target_table",
    )
    has_input = "array_max(input_list) IS NOT NULL OR table_or_query IS NOT NULL"
    loads_df = (
        _join_calls_to_settings(requests, targets_df)
        .filter(has_input)
        .drop("input_list", "table_or_query")
    )
    id_columns = ["request_id", "definition_id"]
    return (
        with_lag(loads_df, "target_table", ["requested_at", "request_id"], id_columns)
        .filter("definition_id != previous_definition_id")
        .select(
            *id_columns, "target_table", "previous_request_id", "previous_definition_id"
        )
    )

"""Incremental loads from the landing folders, where each file is named after its file_id.

Each job processes the files that have landed since its last run, stops, and returns its table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.types import StructType

from loadbay.payer.feeds import (
    CLAIMS,
    ENROLLMENT,
    FEES,
    HAS_PROVIDER_NUMBER,
    REGISTRY,
    Feed,
    payer_table,
)
from loadbay.payer.listing import parse_file_id, with_listing_columns
from loadbay.payer.tables import SCHEMAS
from loadbay.settings import TableTarget
from loadbay.sinks.merge import LatestWins
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.extract import Extract, select_or_null
from loadbay.streaming import landing

REGISTRY_MERGE_RULE = LatestWins(
    key=["provider_num"], order=["batch_date", "file_id", "line_no"]
)

# A file is late if it arrives more than this many days after its batch date.
GRACE_PERIOD_DAYS = 2


def append_claims(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new claim files exactly once, parsing each with its own header."""
    output_columns = (
        "claim_num",
        "provider_num",
        "member_id",
        "service_date",
        "billed_usd",
        "claim_status",
    )
    return _append_feed(warehouse, CLAIMS, folder, output_columns)


def append_fees(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new fee workbooks, reporting corrupt ones without failing the stream."""
    output_columns = ("provider_num", "proc_code", "effective_date", "rate_usd")
    return _append_feed(warehouse, FEES, folder, output_columns)


def append_new_enrollments(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append enrollment detail records, deduplicated against all records seen so far."""
    spark = warehouse.spark
    target = payer_table("distinct_enrollments")
    details = (
        landing.read_fixed_width_stream(
            spark, ENROLLMENT.definition(spark).source, folder
        )
        .filter("rec_type = 'D'")
        .select("member_id", "plan_num", "premium_cents", "cov_start", "cov_end")
    )
    landing.append_distinct(warehouse, target, details)
    return _read_table_or_empty(warehouse, target, details.schema)


def upsert_registry(warehouse: Warehouse, folder: str, listing: DataFrame) -> DataFrame:
    """Upsert each provider's row from the latest extract, by the batch_date in ``listing``.

    A late-arriving older extract inserts new providers but never overwrites newer rows.
    """
    definition = replace(
        REGISTRY.definition(warehouse.spark), target=payer_table("live_providers")
    )
    provider_columns = (
        "provider_num",
        "legal_name",
        "addr_line_1",
        "state_code",
        "last_update",
    )

    def select_providers(extract: Extract) -> DataFrame:
        enriched = with_listing_columns(extract, listing, "batch_date")
        rows = enriched.select(
            *provider_columns, "_batch_date", "_file_id", "_line_no"
        ).filter(HAS_PROVIDER_NUMBER)
        return rows.toDF(*provider_columns, *REGISTRY_MERGE_RULE.order)

    landing.merge_new_files(
        warehouse, definition, folder, select_providers, REGISTRY_MERGE_RULE
    )
    schema = (
        "".join(f"{name} string, " for name in provider_columns)
        + "batch_date date, file_id bigint"
    )
    return _read_table_or_empty(warehouse, definition.target, schema).drop("line_no")


def count_arrivals(warehouse: Warehouse, listing_folder: str) -> DataFrame:
    """Incrementally count total and late files per feed and batch date from the file listing."""
    reader = landing.create_folder_reader(warehouse.spark).schema(
        SCHEMAS["landed_files"]
    )
    listing = reader.parquet(listing_folder)
    arrival_epoch_day = "cast(floor(unix_seconds(arrived_at) / 86400) AS int)"
    counts = (
        listing.withColumn(
            "delay", expr(f"{arrival_epoch_day} - unix_date(batch_date)")
        )
        .groupBy("feed", "batch_date")
        .agg(
            count("*").alias("file_count"),
            count_if(col("delay") > GRACE_PERIOD_DAYS).alias("late_count"),
            F.max("delay").alias("max_delay_days"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    target = payer_table("arrival_counts")
    landing.write_streaming_aggregate(warehouse, target, counts)
    return _read_table_or_empty(warehouse, target, counts.schema)


def _append_feed(
    warehouse: Warehouse, feed: Feed, folder: str, output_columns: Sequence[str]
) -> DataFrame:
    target = payer_table(f"landed_{feed.name}")
    definition = replace(feed.definition(warehouse.spark), target=target)
    landing.append_new_files(warehouse, definition, folder)
    table = _read_table_or_empty(warehouse, target, "_file_id string")
    rows = select_or_null(table, ("_file_id", *output_columns))
    return rows.select(parse_file_id("_file_id").alias("file_id"), *output_columns)


def _read_table_or_empty(
    warehouse: Warehouse, target: TableTarget, schema: StructType | str
) -> DataFrame:
    """Return the target table, or an empty DataFrame with ``schema`` if no data has landed."""
    table = warehouse.register(target)
    return warehouse.spark.createDataFrame([], schema) if table is None else table

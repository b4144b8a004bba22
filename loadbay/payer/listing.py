"""Join files in a landing folder to the file listing, using the file_id in each file name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from loadbay.operators.joins import join_lookup
from loadbay.sources.extract import Extract
from loadbay.storage import materialise


def parse_file_id(uri_column: str) -> Column:
    """Parse the numeric ID at the start of the file name in ``uri_column``."""
    return regexp_extract(uri_column, r"/(-?[0-9]+)[^/]*\z", 1).try_cast("bigint")


def join_listing(files: DataFrame, listing: DataFrame, column: str) -> DataFrame:
    """Return each file's URI as file_id, its ``listed_id``, and ``column`` (null if unlisted)."""
    file_ids = files.select("file_id", parse_file_id("file_id").alias("listed_id"))
    return file_ids.join(
        listing.selectExpr("file_id AS listed_id", column), "listed_id", "left"
    )


def with_listing_columns(extract: Extract, listing: DataFrame, column: str) -> Extract:
    """Enrich delimited rows with the numeric ``_file_id`` and ``_<column>`` from the listing."""
    file_metadata = join_listing(extract.layouts, listing, column).selectExpr(
        "file_id AS _file_id", "listed_id AS _listed_id", f"{column} AS _{column}"
    )
    rows = join_lookup(
        extract.rows, materialise(file_metadata, "listed-files"), "_file_id"
    )
    return replace(
        extract, rows=rows.drop("_file_id").withColumnRenamed("_listed_id", "_file_id")
    )

"""DuckDB reference queries that give tests the expected results of the jobs in ``text``."""

from loadbay.payer.feeds_duckdb import (
    CLAIM_HEADERS,
    normalise_label,
    fields,
    has_text,
    split_fixed_width,
    deduplicate_names,
)

CLAIM_FIELDS = f"""
SELECT file_id, line_no, {fields("line_text", ",")} AS field_list
FROM claim_lines WHERE {has_text("line_text")}"""

CLAIM_HEADER_NAMES = f"""
SELECT file_id, (generate_subscripts(names, 1) - 1)::INT AS column_no,
       unnest(raw_names) AS raw_name, unnest(names) AS column_name
FROM ({CLAIM_HEADERS})"""

SOURCE_COLUMN_NAMES = f"""
WITH gathered AS (
  SELECT source_id,
         list(column_no ORDER BY column_no) AS numbers,
         list(raw_name ORDER BY column_no) AS raw_names,
         list(coalesce(nullif({normalise_label("raw_name")}, ''), 'c' || column_no) ORDER BY column_no)
           AS wanted
  FROM (SELECT DISTINCT * FROM source_columns) GROUP BY source_id)
SELECT source_id, unnest(numbers) AS column_no, unnest(raw_names) AS raw_name,
       unnest({deduplicate_names("wanted")}) AS column_name
FROM gathered"""

SPECIALTY_LABELS = f"""
SELECT provider_id, specialty, {normalise_label("specialty")} AS specialty_label FROM db_providers"""

LEGACY_RECORD_FIELDS = f"""
SELECT provider_id, {split_fixed_width("legacy_record", region_code=4, account_num=10, opened=8, clerk=12)}
FROM db_providers"""

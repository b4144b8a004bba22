"""DuckDB reference queries that give tests the expected results of the jobs in ``reloads``."""

from loadbay.payer.feeds_duckdb import (
    VALID_REGISTRY_ROWS,
    REGISTRY_COLUMNS,
    REGISTRY_HEADERS,
    REGISTRY_ROWS,
)

_BATCH_RECENCY_RANKS = """
SELECT file_id, dense_rank() OVER (ORDER BY batch_date DESC) AS age
FROM landed_files
WHERE batch_date IS NOT NULL AND file_id IN (SELECT file_id FROM registry_lines)"""

RELOADED_REGISTRY = f"""
WITH latest AS (SELECT file_id FROM ({_BATCH_RECENCY_RANKS}) WHERE age = 1),
found AS (SELECT DISTINCT unnest(names) FROM ({REGISTRY_HEADERS}) JOIN latest USING (file_id))
SELECT provider_num, legal_name, addr_line_1, state_code, last_update,
       (SELECT count(*) FROM found)::INT AS column_count
FROM ({REGISTRY_ROWS}) JOIN latest USING (file_id)"""

REGISTRY_CHANGES = f"""
WITH records AS (
  SELECT DISTINCT age, provider_num, [{REGISTRY_COLUMNS}] AS record
  FROM ({VALID_REGISTRY_ROWS}) JOIN ({_BATCH_RECENCY_RANKS}) USING (file_id) WHERE age <= 2),
sides AS (
  SELECT provider_num, count(*) FILTER (age = 2) AS old_count,
         count(*) FILTER (age = 1) AS new_count
  FROM records GROUP BY provider_num HAVING count(*) != 2 * count(DISTINCT record))
SELECT provider_num,
       CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END
         AS change_kind,
       old_count, new_count
FROM sides"""

REGISTRY_HISTORY = f"""
WITH records AS (
  SELECT provider_num, legal_name, addr_line_1, city, state_code, postal_code, batch_date,
         dense_rank() OVER (ORDER BY batch_date) AS batch_no
  FROM ({VALID_REGISTRY_ROWS}) JOIN landed_files USING (file_id) WHERE batch_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY provider_num, batch_date ORDER BY file_id DESC, line_no DESC) = 1),
runs AS (
  SELECT * EXCLUDE (batch_date, batch_no), min(batch_date) AS valid_from, max(batch_date) AS last_in
  FROM (SELECT *, batch_no - row_number() OVER (
          PARTITION BY provider_num, legal_name, addr_line_1, city, state_code, postal_code
          ORDER BY batch_no) AS run FROM records)
  GROUP BY ALL)
SELECT provider_num,
       row_number() OVER (PARTITION BY provider_num ORDER BY valid_from)::INT AS version_no,
       * EXCLUDE (provider_num, run, last_in),
       (SELECT min(batch_date) FROM records WHERE batch_date > last_in) AS valid_to
FROM runs"""

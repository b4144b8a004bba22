"""DuckDB reference queries that give the expected results of the ``drills`` jobs in tests."""

from loadbay.payer.feeds_duckdb import (
    ENROLLMENT_ROWS,
    REGISTRY_HEADERS,
    REGISTRY_ROWS,
    REMIT_ROWS,
)

RECORDS_PER_PHASE = f"""
SELECT unnest(if(rec_type = 'D', ['before', 'stopped', 'restarted'], ['before', 'stopped']))
         AS phase,
       *
FROM (SELECT rec_type, count(*) AS row_count,
             count(DISTINCT member_id) FILTER (member_id != '') AS member_count
      FROM ({ENROLLMENT_ROWS}) GROUP BY rec_type)"""

REMITS_PER_REASON = f"""
SELECT c4, count(*) AS row_count, count(DISTINCT c1) AS claim_count
FROM ({REMIT_ROWS}) GROUP BY c4"""

TAKEOVER_STATES = f"""
WITH widths AS (
  SELECT batch_date, count(DISTINCT name) AS column_count
  FROM (SELECT file_id, unnest(names) AS name FROM ({REGISTRY_HEADERS}))
  JOIN landed_files USING (file_id) WHERE batch_date IS NOT NULL GROUP BY batch_date),
sizes AS (
  SELECT batch_date, count(*) AS row_count
  FROM ({REGISTRY_ROWS}) JOIN landed_files USING (file_id) GROUP BY batch_date),
states AS (
  SELECT NULL::DATE AS batch_date, count(*) AS row_count,
         (SELECT count(*) FROM (DESCRIBE db_providers)) AS column_count
  FROM db_providers
  UNION ALL
  SELECT batch_date, coalesce(row_count, 0), column_count
  FROM widths LEFT JOIN sizes USING (batch_date))
SELECT (row_number() OVER (ORDER BY batch_date NULLS FIRST) - 1)::INT AS load_no, batch_date,
       batch_date IS NULL AS is_managed, row_count, column_count::INT AS column_count,
       row_count AS stored_rows, (SELECT count(*) FROM db_providers) AS neighbour_rows
FROM states"""

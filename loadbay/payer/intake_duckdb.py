"""DuckDB reference query that gives tests the expected result of the job in ``intake``."""

from loadbay.payer.audits_duckdb import REPEATED_CLAIM_FILES
from loadbay.payer.feeds_duckdb import amount, claim_rows_sql, parse_strict_date
from loadbay.payer.loads_duckdb import REPAIRED_CLAIM_LINES

CLAIMS_LEDGER = f"""
WITH mended AS MATERIALIZED ({REPAIRED_CLAIM_LINES}),
judged AS (
  SELECT file_id, line_no, claim_num, {amount("billed_usd")} AS billed,
         CASE WHEN file_id IN (SELECT file_id FROM ({REPEATED_CLAIM_FILES})) THEN 'redelivered'
              WHEN line_text = header_text OR len(fields) != len(names) THEN 'ragged'
              WHEN claim_num IS NULL OR {parse_strict_date("service_date")} IS NULL OR billed IS NULL
                THEN 'rejected' END AS fault
  FROM ({claim_rows_sql("mended")})),
fated AS (
  SELECT file_id, billed,
         coalesce(fault, if(row_number() OVER newest_first = 1, 'kept', 'superseded')) AS fate
  FROM judged LEFT JOIN landed_files USING (file_id)
  WINDOW newest_first AS (
    PARTITION BY fault, claim_num ORDER BY arrived_at DESC NULLS LAST, file_id DESC, line_no DESC))
SELECT file_id, count(fate) AS record_count,
       count(*) FILTER (fate = 'redelivered') AS redelivered_count,
       count(*) FILTER (fate = 'ragged') AS ragged_count,
       count(*) FILTER (fate = 'rejected') AS rejected_count,
       count(*) FILTER (fate = 'superseded') AS superseded_count,
       count(*) FILTER (fate = 'kept') AS kept_count,
       coalesce(sum(billed) FILTER (fate = 'kept'), 0)::DECIMAL(22, 2) AS kept_billed
FROM (SELECT DISTINCT file_id FROM claim_lines) LEFT JOIN fated USING (file_id)
GROUP BY file_id"""

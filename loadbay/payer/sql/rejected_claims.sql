-- The rows that typed_claims.sql leaves out, each with the first column that fails.
WITH judged AS (
  SELECT *,
         CASE WHEN claim_num IS NULL THEN 'claim_num'
              WHEN strict_date(service_date) IS NULL THEN 'service_date'
              WHEN strict_amount(billed_usd) IS NULL THEN 'billed_usd' END AS bad_column
  FROM claims
)
SELECT _file_id AS file_id,
       _line_no AS line_no,
       bad_column,
       CASE bad_column WHEN 'service_date' THEN service_date
                       WHEN 'billed_usd' THEN billed_usd END AS bad_value
FROM judged
WHERE bad_column IS NOT NULL

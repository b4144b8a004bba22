-- The rows that typed_claims.sql keeps, each as one version of its claim, with where it came from.
WITH typed AS (
  SELECT claim_num,
         provider_num,
         strict_date(service_date) AS service_date,
         strict_amount(billed_usd) AS billed,
         upper(claim_status) AS claim_status,
         _file_id AS file_id,
         _line_no AS line_no,
         _arrived_at AS arrived_at,
         1L AS version_count
  FROM claims
)
SELECT *
FROM typed
WHERE claim_num IS NOT NULL AND service_date IS NOT NULL AND billed IS NOT NULL

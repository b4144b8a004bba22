-- Every claim record, typed as in typed_claims.sql, with the first fault that keeps it out, if any.
WITH typed AS (
  SELECT claim_num,
         provider_num,
         member_id,
         strict_date(service_date) AS service_date,
         proc_code,
         strict_count(units) AS units,
         strict_amount(billed_usd) AS billed,
         upper(claim_status) AS claim_status,
         _file_id AS file_id,
         _line_no AS line_no,
         _arrived_at AS arrived_at,
         _line_text AS line_text,
         _is_copy,
         _ragged
  FROM claims
)
SELECT * EXCEPT (_is_copy, _ragged),
       CASE WHEN _is_copy THEN 'redelivered'
            WHEN _ragged IS NOT NULL THEN 'ragged'
            WHEN claim_num IS NULL OR service_date IS NULL OR billed IS NULL THEN 'rejected'
       END AS fate
FROM typed

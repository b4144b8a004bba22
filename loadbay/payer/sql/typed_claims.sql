-- The loaded claims that have a number, a real date and an amount, with those values typed.
WITH typed AS (
  SELECT claim_num,
         provider_num,
         member_id,
         strict_date(service_date) AS service_date,
         proc_code,
         strict_count(units) AS units,
         strict_amount(billed_usd) AS billed,
         upper(claim_status) AS claim_status
  FROM typed_claims
)
SELECT *
FROM typed
WHERE claim_num IS NOT NULL AND service_date IS NOT NULL AND billed IS NOT NULL

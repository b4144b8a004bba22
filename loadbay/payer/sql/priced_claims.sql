-- Every claim with the rate in force on its day of service.
-- Distinct claim days and rate changes are laid on one timeline, which the calendar bounds; the
-- claims then pick up their day's rate by an equi-join that multiplies nothing.
WITH timeline AS (
  SELECT DISTINCT provider_num, proc_code, service_date, NULL AS fee
  FROM typed_claims
  WHERE provider_num IS NOT NULL AND proc_code IS NOT NULL
  UNION ALL
  SELECT provider_num, proc_code, effective_on, struct(effective_on, rate)
  FROM fee_rates
),
swept AS (
  SELECT provider_num,
         proc_code,
         service_date,
         fee IS NULL AS is_claim,
         max(fee) OVER (PARTITION BY provider_num, proc_code ORDER BY service_date) AS in_force
  FROM timeline
),
priced_days AS (
  SELECT provider_num, proc_code, service_date, in_force.*
  FROM swept
  WHERE is_claim AND in_force IS NOT NULL
)
SELECT claim_num,
       provider_num,
       proc_code,
       service_date,
       billed,
       effective_on,
       rate,
       cast(rate * units AS DECIMAL(22, 2)) AS allowed
FROM typed_claims
LEFT JOIN priced_days USING (provider_num, proc_code, service_date)

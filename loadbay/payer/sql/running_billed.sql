-- Every claim with its provider's rank, running total and 30-day total up to its day.
-- The windows run over one row per provider and day, however many claims the provider has.
WITH days AS (
  SELECT provider_num, service_date, count(*) AS claims, sum(billed) AS day_billed
  FROM typed_claims
  WHERE provider_num IS NOT NULL
  GROUP BY provider_num, service_date
),
totals AS (
  SELECT provider_num,
         service_date,
         1 - claims + sum(claims) OVER so_far AS claim_rank,
         cast(sum(day_billed) OVER so_far AS DECIMAL(22, 2)) AS running_billed,
         cast(sum(day_billed) OVER last_30_days AS DECIMAL(22, 2)) AS billed_30_days
  FROM days
  WINDOW so_far AS (PARTITION BY provider_num ORDER BY service_date),
         last_30_days AS (PARTITION BY provider_num ORDER BY service_date RANGE 29 PRECEDING)
)
SELECT claim_num, provider_num, service_date, billed, claim_rank, running_billed, billed_30_days
FROM typed_claims
JOIN totals USING (provider_num, service_date)

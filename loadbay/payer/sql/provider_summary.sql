-- One row per current provider from all sources. Each source is reduced to one row per provider
-- before the joins, so none multiplies another's figures.
WITH billing AS (
  SELECT provider_num,
         count(*) AS claim_count,
         sum(billed) AS billed_total,
         count(span_start) AS covered_count
  FROM typed_claims
  LEFT JOIN covered_days USING (member_id, service_date)
  GROUP BY provider_num
),
pricing AS (
  SELECT provider_num, count(DISTINCT proc_code) AS priced_code_count
  FROM fee_rates
  GROUP BY provider_num
),
paid AS (
  SELECT provider_num, sum(amount) AS paid_total
  FROM (SELECT provider_id, sum(amount) AS amount FROM payments GROUP BY provider_id)
  JOIN providers USING (provider_id)
  GROUP BY provider_num
)
SELECT provider_num,
       state_code,
       coalesce(claim_count, 0) AS claim_count,
       cast(coalesce(billed_total, 0) AS DECIMAL(22, 2)) AS billed_total,
       coalesce(covered_count, 0) AS covered_count,
       coalesce(priced_code_count, 0) AS priced_code_count,
       cast(coalesce(paid_total, 0) AS DECIMAL(22, 2)) AS paid_total
FROM current_providers
LEFT JOIN billing USING (provider_num)
LEFT JOIN pricing USING (provider_num)
LEFT JOIN paid USING (provider_num)

-- Claims by month and status, with subtotals and a grand total.
-- They are summed per provider first, so that ROLLUP triples the sums and not the claims.
WITH per_provider AS (
  SELECT trunc(service_date, 'MONTH') AS service_month,
         claim_status,
         provider_num,
         count(*) AS claim_count,
         sum(billed) AS billed
  FROM typed_claims
  GROUP BY ALL
)
SELECT cast(grouping(service_month) + grouping(claim_status) AS INT) AS group_level,
       service_month,
       claim_status,
       sum(claim_count) AS claim_count,
       count(DISTINCT provider_num) AS provider_count,
       cast(sum(billed) AS DECIMAL(22, 2)) AS billed_total
FROM per_provider
GROUP BY ROLLUP (service_month, claim_status)

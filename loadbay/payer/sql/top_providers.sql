-- The ten highest-billing providers of each state. Spark keeps ten per state in every task
-- before it shuffles for the ranking, so a large state never meets in one task.
WITH billing AS (
  SELECT provider_num, count(*) AS claim_count, sum(billed) AS billed_total
  FROM typed_claims
  GROUP BY provider_num
),
ranked AS (
  SELECT state_code,
         row_number() OVER (
           PARTITION BY state_code ORDER BY billed_total DESC, provider_num
         ) AS place,
         provider_num,
         legal_name,
         claim_count,
         billed_total
  FROM billing
  JOIN current_providers USING (provider_num)
  WHERE state_code IS NOT NULL
)
SELECT *
FROM ranked
WHERE place <= 10

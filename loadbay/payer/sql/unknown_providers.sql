-- The provider numbers in claims that the database doesn't know; one row each enters the join.
WITH billing AS (
  SELECT provider_num,
         count(*) AS claim_count,
         sum(billed) AS billed_total,
         min(service_date) AS first_service,
         max(service_date) AS last_service
  FROM typed_claims
  WHERE provider_num IS NOT NULL
  GROUP BY provider_num
)
SELECT *
FROM billing
LEFT ANTI JOIN (SELECT DISTINCT provider_num FROM providers) USING (provider_num)

-- The bank's remits against the database's payments, per claim. One aggregate over both sides
-- takes the place of a full outer join. In the remits, c1 is the claim and c3 the amount.
WITH amounts AS (
  SELECT c1 AS claim_num, strict_amount(c3) AS remitted, NULL AS paid
  FROM remits
  UNION ALL
  SELECT claim_num, NULL, amount
  FROM payments
)
SELECT claim_num,
       count(remitted) AS remit_count,
       count(paid) AS payment_count,
       sum(remitted) AS remit_total,
       sum(paid) AS payment_total,
       CASE WHEN count(paid) = 0 THEN 'remit_only'
            WHEN count(remitted) = 0 THEN 'payment_only'
            WHEN sum(remitted) = sum(paid) THEN 'agreed'
            ELSE 'differs' END AS outcome
FROM amounts
WHERE claim_num IS NOT NULL AND coalesce(remitted, paid) IS NOT NULL
GROUP BY claim_num

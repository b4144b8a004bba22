"""DuckDB reference queries that give tests the expected results of the jobs in ``reports``.

The SQL can't read workbooks, so two queries require the caller to provide a ``fee_rates`` view.
"""

from loadbay.payer.feeds_duckdb import (
    COVERAGE_SPANS,
    CURRENT_PROVIDERS,
    VALID_REGISTRY_ROWS,
    REMIT_ROWS,
    TYPED_CLAIMS,
    amount,
)

_CLAIM_AGGREGATES = """count(*) AS claim_count, count(DISTINCT provider_num) AS provider_count,
       sum(billed)::DECIMAL(22, 2) AS billed_total"""

CLAIMS_ROLLUP = f"""
WITH claims AS (
  SELECT *, date_trunc('month', service_date)::DATE AS service_month FROM ({TYPED_CLAIMS}))
SELECT 0 AS group_level, service_month, claim_status, {_CLAIM_AGGREGATES}
FROM claims GROUP BY service_month, claim_status
UNION ALL SELECT 1, service_month, NULL, {_CLAIM_AGGREGATES} FROM claims GROUP BY service_month
UNION ALL SELECT 2, NULL, NULL, {_CLAIM_AGGREGATES} FROM claims HAVING count(*) > 0"""

CLAIMS_WITH_PROVIDERS = f"""
SELECT claim_num, provider_num, service_date, billed, legal_name, state_code,
       record_count IS NOT NULL AS is_registered
FROM ({TYPED_CLAIMS}) LEFT JOIN ({CURRENT_PROVIDERS}) USING (provider_num)"""

UNKNOWN_PROVIDERS = f"""
SELECT provider_num, count(*) AS claim_count, sum(billed)::DECIMAL(22, 2) AS billed_total,
       min(service_date) AS first_service, max(service_date) AS last_service
FROM ({TYPED_CLAIMS}) ANTI JOIN db_providers USING (provider_num)
WHERE provider_num IS NOT NULL GROUP BY provider_num"""

_CLAIMS_WITH_COVERAGE = f"""
WITH spans AS ({COVERAGE_SPANS})
SELECT c.*, span_start,
       CASE WHEN span_start IS NOT NULL THEN 'covered'
            WHEN c.member_id IN (SELECT member_id FROM spans) THEN 'outside'
            ELSE 'no_spans' END AS coverage
FROM ({TYPED_CLAIMS}) c
LEFT JOIN spans s ON s.member_id = c.member_id AND service_date BETWEEN span_start AND span_end"""

CLAIM_COVERAGE = f"""
SELECT claim_num, member_id, service_date, coverage, span_start FROM ({_CLAIMS_WITH_COVERAGE})"""

PRICED_CLAIMS = f"""
SELECT claim_num, c.provider_num, c.proc_code, service_date, billed, effective_on, rate,
       (rate::DECIMAL(22, 2) * units)::DECIMAL(22, 2) AS allowed
FROM ({TYPED_CLAIMS}) c
ASOF LEFT JOIN fee_rates f
  ON c.provider_num = f.provider_num AND c.proc_code = f.proc_code
  AND service_date >= effective_on"""

RUNNING_BILLED = f"""
SELECT claim_num, provider_num, service_date, billed, rank() OVER by_day AS claim_rank,
       (sum(billed) OVER by_day)::DECIMAL(22, 2) AS running_billed,
       (sum(billed) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(22, 2)
         AS billed_30_days
FROM ({TYPED_CLAIMS}) WHERE provider_num IS NOT NULL
WINDOW by_day AS (PARTITION BY provider_num ORDER BY service_date)"""

PROVIDER_PRESENCE = f"""
WITH files AS (SELECT provider_num FROM ({VALID_REGISTRY_ROWS})),
known AS (SELECT provider_num FROM db_providers WHERE provider_num IS NOT NULL)
SELECT provider_num, 'both' AS found_in FROM (FROM files INTERSECT FROM known)
UNION ALL SELECT provider_num, 'registry_only' FROM (FROM files EXCEPT FROM known)
UNION ALL SELECT provider_num, 'database_only' FROM (FROM known EXCEPT FROM files)"""

TOP_PROVIDERS = f"""
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY sum(billed) DESC, provider_num))::INT
         AS place,
       provider_num, legal_name, count(*) AS claim_count,
       sum(billed)::DECIMAL(22, 2) AS billed_total
FROM ({TYPED_CLAIMS}) JOIN ({CURRENT_PROVIDERS}) USING (provider_num)
WHERE state_code IS NOT NULL GROUP BY state_code, provider_num, legal_name QUALIFY place <= 10"""

PROVIDER_SPECIALTIES = f"""
SELECT provider_num, specialty_code, min(slot) AS best_slot, count(*) AS mention_count
FROM (SELECT provider_num, unnest([specialty_1, specialty_2, specialty_3]) AS specialty_code,
             unnest([1, 2, 3]) AS slot
      FROM ({VALID_REGISTRY_ROWS}))
WHERE specialty_code IS NOT NULL GROUP BY provider_num, specialty_code"""

RECONCILED_PAYMENTS = f"""
WITH remits AS (
  SELECT c1 AS claim_num, count(*) AS remit_count, sum(remitted)::DECIMAL(22, 2) AS remit_total
  FROM (SELECT c1, {amount("c3")} AS remitted FROM ({REMIT_ROWS}))
  WHERE c1 IS NOT NULL AND remitted IS NOT NULL GROUP BY c1),
payments AS (
  SELECT claim_num, count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS payment_total
  FROM db_payments WHERE claim_num IS NOT NULL AND amount IS NOT NULL GROUP BY claim_num)
SELECT claim_num, coalesce(remit_count, 0) AS remit_count,
       coalesce(payment_count, 0) AS payment_count, remit_total, payment_total,
       CASE WHEN payment_total IS NULL THEN 'remit_only'
            WHEN remit_total IS NULL THEN 'payment_only'
            WHEN remit_total = payment_total THEN 'agreed' ELSE 'differs' END AS outcome
FROM remits FULL JOIN payments USING (claim_num)"""

PROVIDER_SUMMARY = f"""
WITH claims AS ({_CLAIMS_WITH_COVERAGE})
SELECT provider_num, state_code,
  (SELECT count(*) FROM claims c WHERE c.provider_num = p.provider_num) AS claim_count,
  (SELECT coalesce(sum(billed), 0) FROM claims c WHERE c.provider_num = p.provider_num)
    ::DECIMAL(22, 2) AS billed_total,
  (SELECT count(span_start) FROM claims c WHERE c.provider_num = p.provider_num) AS covered_count,
  (SELECT count(DISTINCT proc_code) FROM fee_rates f WHERE f.provider_num = p.provider_num)
    AS priced_code_count,
  (SELECT coalesce(sum(amount), 0) FROM db_payments JOIN db_providers d USING (provider_id)
   WHERE d.provider_num = p.provider_num)::DECIMAL(22, 2) AS paid_total
FROM ({CURRENT_PROVIDERS}) p"""

TOP_OWNERS = """
WITH RECURSIVE below AS (
  SELECT provider_id, provider_id AS top_id, 0 AS depth,
         if(parent_id IS NULL, 'rooted', 'dangling') AS chain_state
  FROM db_providers
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT provider_id FROM db_providers)
  UNION ALL
  SELECT child.provider_id, top_id, depth + 1, chain_state
  FROM below JOIN db_providers child ON child.parent_id = below.provider_id)
SELECT provider_id, top_id, depth, coalesce(chain_state, 'cycle') AS chain_state
FROM db_providers LEFT JOIN below USING (provider_id)"""

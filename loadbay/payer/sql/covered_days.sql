-- For each day on which a member with any coverage has claims: the span that holds it, or null.
-- Days and spans are laid on one timeline instead of being paired, and the calendar bounds it.
WITH timeline AS (
  SELECT DISTINCT member_id, service_date AS day, NULL AS span_start, NULL AS span_end
  FROM typed_claims
  WHERE member_id IS NOT NULL
  UNION ALL
  SELECT member_id, span_start, span_start, span_end
  FROM coverage_spans
),
swept AS (
  SELECT member_id,
         day,
         span_start IS NULL AS is_claim,
         max(span_start) OVER so_far AS latest_start,
         max(span_end) OVER so_far AS latest_end,
         count(span_start) OVER (PARTITION BY member_id) AS span_count
  FROM timeline
  WINDOW so_far AS (PARTITION BY member_id ORDER BY day)
)
SELECT member_id, day AS service_date, if(day <= latest_end, latest_start, NULL) AS span_start
FROM swept
WHERE is_claim AND span_count > 0

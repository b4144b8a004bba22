-- Each member's detail records, merged wherever they overlap or touch. An empty end is open.
-- Records are first reduced to one per starting day, so the calendar bounds a member's window.
WITH records AS (
  SELECT member_id,
         strict_compact_date(cov_start) AS first_day,
         if(cov_end = '', DATE '9999-12-31', strict_compact_date(cov_end)) AS last_day
  FROM coverage_spans
  WHERE rec_type = 'D' AND member_id != ''
),
starts AS (
  SELECT member_id, first_day, max(last_day) AS last_day, count(*) AS record_count
  FROM records
  WHERE first_day <= last_day
  GROUP BY member_id, first_day
),
reaches AS (
  SELECT *,
         max(last_day) OVER (
           PARTITION BY member_id ORDER BY first_day
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS covered_until
  FROM starts
),
islands AS (
  SELECT *,
         max(if(datediff(first_day, covered_until) <= 1, NULL, first_day)) OVER (
           PARTITION BY member_id ORDER BY first_day
         ) AS span_start
  FROM reaches
)
SELECT member_id, span_start, max(last_day) AS span_end, sum(record_count) AS record_count
FROM islands
GROUP BY member_id, span_start

-- Each provider's record over time: one row per run of consecutive extracts with equal values.
-- The windows see one row per provider and extract, or per extract, however often rows repeat.
WITH records AS (
  SELECT provider_num,
         batch_date,
         max_by(
           struct(legal_name, addr_line_1, city, state_code, postal_code), struct(file_id, line_no)
         ) AS record
  FROM registry_extracts
  GROUP BY provider_num, batch_date
),
batches AS (
  SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
  FROM (SELECT DISTINCT batch_date FROM registry_extracts)
),
marked AS (
  SELECT *,
         lag(next_date) OVER in_time <=> batch_date
           AND lag(record) OVER in_time <=> record AS goes_on
  FROM records
  JOIN batches USING (batch_date)
  WINDOW in_time AS (PARTITION BY provider_num ORDER BY batch_date)
),
numbered AS (
  SELECT *, count_if(NOT goes_on) OVER (PARTITION BY provider_num ORDER BY batch_date) AS version_no
  FROM marked
),
versions AS (
  SELECT provider_num,
         version_no,
         record,
         min(batch_date) AS valid_from,
         max_by(next_date, batch_date) AS valid_to
  FROM numbered
  GROUP BY provider_num, version_no, record
)
SELECT provider_num, cast(version_no AS INT) AS version_no, record.*, valid_from, valid_to
FROM versions

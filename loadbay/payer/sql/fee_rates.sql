-- The highest rate per provider, procedure and day, from the text that the cells display.
WITH rates AS (
  SELECT provider_num,
         proc_code,
         strict_cell_date(effective_date) AS effective_on,
         strict_amount(translate(rate_usd, ', ', '')) AS rate
  FROM fee_rates
  WHERE provider_num != '' AND proc_code != ''
)
SELECT provider_num, proc_code, effective_on, max(rate) AS rate, count(*) AS record_count
FROM rates
WHERE effective_on IS NOT NULL AND rate IS NOT NULL
GROUP BY provider_num, proc_code, effective_on

-- Each provider's newest registry record; ties go to the smallest values, nulls last.
-- An aggregate rather than a ranking window, so every task reduces its own rows first.
WITH records AS (
  SELECT provider_num,
         legal_name,
         addr_line_1,
         city,
         upper(state_code) AS state_code,
         strict_date(last_update) AS last_update
  FROM current_providers
  WHERE provider_num RLIKE r'^[0-9]{10}\z'
),
providers AS (
  SELECT provider_num,
         min_by(
           struct(legal_name, addr_line_1, city, state_code, last_update),
           struct(last_update IS NULL, -unix_date(last_update),
                  legal_name IS NULL, legal_name,
                  addr_line_1 IS NULL, addr_line_1,
                  city IS NULL, city,
                  state_code IS NULL, state_code)
         ) AS newest,
         count(*) AS record_count
  FROM records
  GROUP BY provider_num
)
SELECT provider_num, newest.*, record_count
FROM providers

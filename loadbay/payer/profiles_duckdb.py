"""DuckDB reference queries that give tests the expected results of the jobs in ``profiles``."""

from loadbay.payer.feeds_duckdb import (
    CLAIM_COLUMNS,
    CLAIM_ROWS,
    REGISTRY_HEADERS,
    REGISTRY_ROWS,
    parse_strict_date,
)

_CLAIM_COLUMN_NAMES = str(CLAIM_COLUMNS.split(", "))

# Exact value counts, used as the baseline for the sketch-based estimates.
CLAIM_VALUE_COUNTS = f"""
SELECT column_name, cell, count(*) AS uses
FROM (SELECT unnest({_CLAIM_COLUMN_NAMES}) AS column_name, unnest([{CLAIM_COLUMNS}]) AS cell
      FROM ({CLAIM_ROWS}))
WHERE cell IS NOT NULL GROUP BY column_name, cell"""

REGISTRY_PROFILE = f"""
WITH loaded AS ({REGISTRY_ROWS}),
counts AS (
  SELECT column_name, cell, count(*) AS uses
  FROM (SELECT unnest(names) AS column_name, unnest(fields) AS cell FROM loaded)
  WHERE cell IS NOT NULL GROUP BY column_name, cell)
SELECT column_name,
       ((SELECT count(*) FROM loaded) - coalesce(sum(uses), 0))::BIGINT AS null_count,
       coalesce(sum(uses), 0)::BIGINT AS filled_count, count(cell) AS distinct_count,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY uses DESC, cell) AS top_value, max(uses) AS top_count
FROM (SELECT DISTINCT unnest(names) AS column_name FROM ({REGISTRY_HEADERS}))
LEFT JOIN counts USING (column_name) GROUP BY column_name"""

INFERRED_CLAIM_TYPES = f"""
WITH classed AS (
  SELECT *, CASE WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})') THEN 1
                 WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})[.][0-9]+') THEN 2
                 WHEN {parse_strict_date("cell")} IS NOT NULL THEN 3 ELSE 4 END AS kind
  FROM ({CLAIM_VALUE_COUNTS})),
counted AS (
  SELECT column_name, sum(if(kind = 1, uses, 0))::BIGINT AS integer_count,
         sum(if(kind = 2, uses, 0))::BIGINT AS decimal_count,
         sum(if(kind = 3, uses, 0))::BIGINT AS date_count,
         sum(if(kind = 4, uses, 0))::BIGINT AS text_count, sum(uses) * 0.95 AS needed
  FROM (SELECT unnest({_CLAIM_COLUMN_NAMES}) AS column_name)
  LEFT JOIN classed USING (column_name) GROUP BY column_name)
SELECT * EXCLUDE (needed),
       CASE WHEN integer_count >= needed THEN 'bigint'
            WHEN integer_count + decimal_count >= needed THEN 'decimal'
            WHEN date_count >= needed THEN 'date' ELSE 'string' END AS best_type
FROM counted"""

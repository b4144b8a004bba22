"""DuckDB reference queries that give tests the expected results of the jobs in ``loads``."""

from loadbay.payer.feeds_duckdb import (
    WHITESPACE_PATTERN,
    CLAIM_COLUMNS,
    CLAIM_HEADERS,
    CLAIM_ROWS,
    QUOTED_TEXT_PATTERN,
    claim_rows_sql,
)

STAGED_PAYMENTS = "SELECT * FROM db_payments"

_COMPLETE_FIELD = (
    rf'{WHITESPACE_PATTERN}*(?:"{QUOTED_TEXT_PATTERN}"[^,]*|[^",\x00-\x20][^,]*)?,'
)

_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:{_COMPLETE_FIELD})*{WHITESPACE_PATTERN}*"{QUOTED_TEXT_PATTERN}\\?'
)

# Recursively traverse the lines that contain a quote, flagging those that close an open field.
REPAIRED_CLAIM_LINES = rf"""
WITH RECURSIVE quotes AS (
  SELECT *, lag(line_no) OVER (PARTITION BY file_id ORDER BY line_no) AS previous_no,
         regexp_matches(line_text, '^{QUOTED_TEXT_PATTERN}"{WHITESPACE_PATTERN}*(,|$)') AS closes,
         regexp_full_match(line_text, '{_UNCLOSED_QUOTE_PATTERN}') AS opens,
         regexp_full_match('"' || line_text, '{_UNCLOSED_QUOTE_PATTERN}') AS reopens
  FROM claim_lines WHERE regexp_matches(line_text, '^{QUOTED_TEXT_PATTERN}"')),
walk(file_id, line_no, head_no, is_tail, is_open) AS (
  SELECT file_id, line_no, line_no, FALSE, opens FROM quotes
  WHERE NOT closes OR previous_no IS NULL
  UNION ALL
  SELECT q.file_id, q.line_no, if(w.is_open, w.head_no, q.line_no), w.is_open,
         if(w.is_open, q.reopens, q.opens)
  FROM walk w JOIN quotes q ON q.file_id = w.file_id AND q.previous_no = w.line_no AND q.closes)
SELECT l.file_id, coalesce(t.head_no, l.line_no) AS line_no,
       string_agg(l.line_text, ' ' ORDER BY l.line_no) AS line_text
FROM claim_lines l
LEFT JOIN (SELECT file_id, head_no, max(line_no) AS line_no FROM walk WHERE is_tail GROUP BY ALL) t
  ON t.file_id = l.file_id AND l.line_no > t.head_no AND l.line_no <= t.line_no
GROUP BY 1, 2"""

REPAIRED_CLAIMS = f"""
WITH mended AS MATERIALIZED ({REPAIRED_CLAIM_LINES})
SELECT {CLAIM_COLUMNS} FROM ({claim_rows_sql("mended")})"""

CLAIM_COLUMN_COVERAGE = f"""
WITH loaded AS ({CLAIM_ROWS}),
files AS (
  SELECT column_name, count(*) AS file_count
  FROM (SELECT unnest(names) AS column_name FROM ({CLAIM_HEADERS})) GROUP BY column_name),
cells AS (
  SELECT column_name, count(cell) AS filled, count(*) AS supplied
  FROM (SELECT unnest(names) AS column_name, unnest(fields) AS cell FROM loaded)
  GROUP BY column_name)
SELECT column_name, file_count, coalesce(filled, 0) AS filled_count,
       coalesce(supplied - filled, 0) AS empty_count,
       (SELECT count(*) FROM loaded) - coalesce(supplied, 0) AS absent_count
FROM files LEFT JOIN cells USING (column_name)"""

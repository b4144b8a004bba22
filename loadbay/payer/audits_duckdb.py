"""DuckDB reference queries that give the expected results of the ``audits`` jobs in tests."""

from loadbay.payer.feeds_duckdb import (
    CLAIM_HEADERS,
    CLAIM_ROWS,
    ENROLLMENT_ROWS,
    TYPED_CLAIMS,
    has_text,
    parse_strict_date,
)

RAGGED_CLAIMS = f"""
SELECT file_id, line_no,
       CASE WHEN line_text = header_text THEN 'header_copy'
            WHEN len(fields) < len(names) THEN 'short' ELSE 'long' END AS reason,
       len(names)::INT AS expected_fields, len(fields)::INT AS found_fields, line_text
FROM ({CLAIM_ROWS}) WHERE line_text = header_text OR len(fields) != len(names)"""

REJECTED_CLAIMS = f"""
SELECT file_id, line_no,
       CASE WHEN claim_num IS NULL THEN 'claim_num'
            WHEN {parse_strict_date("service_date")} IS NULL THEN 'service_date'
            ELSE 'billed_usd' END AS bad_column,
       CASE bad_column WHEN 'service_date' THEN service_date
                       WHEN 'billed_usd' THEN billed_usd END AS bad_value
FROM ({CLAIM_ROWS}) ANTI JOIN ({TYPED_CLAIMS}) USING (file_id, line_no)"""

ENROLLMENT_LINE_FIT = f"""
SELECT file_id, count(*) AS line_count, count(*) FILTER (NOT filled) AS blank_count,
       count(*) FILTER (filled AND chars < 82) AS short_count,
       count(*) FILTER (filled AND chars = 82) AS exact_count,
       count(*) FILTER (filled AND chars > 82) AS long_count,
       count(*) FILTER ({has_text("substr(line_text, 83)")}) AS lost_text_count,
       max(chars)::INT AS max_length
FROM (SELECT *, length(line_text) AS chars, {has_text("line_text")} AS filled FROM enrollment_lines)
GROUP BY file_id"""


def _parse_bigint(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


ENROLLMENT_CONTROL_TOTALS = f"""
WITH records AS ({ENROLLMENT_ROWS}),
counted AS (
  SELECT file_id, count(*) FILTER (rec_type = 'D') AS detail_count,
         coalesce(sum({_parse_bigint("premium_cents")}) FILTER (rec_type = 'D'), 0)::BIGINT
           AS premium_total,
         count(*) FILTER (rec_type = 'T') AS trailer_count
  FROM records GROUP BY file_id),
stated AS (
  SELECT file_id, {_parse_bigint("member_id")} AS stated_count, {_parse_bigint("last_name")} AS stated_total
  FROM records WHERE rec_type = 'T'
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) = 1)
SELECT *, CASE WHEN trailer_count = 0 THEN 'no_trailer' WHEN trailer_count > 1 THEN 'many_trailers'
               WHEN stated_count IS NULL OR stated_count != detail_count THEN 'count_differs'
               WHEN stated_total IS NULL OR stated_total != premium_total THEN 'total_differs'
               ELSE 'ok' END AS verdict
FROM counted LEFT JOIN stated USING (file_id)"""

CLAIM_HEADER_DRIFT = f"""
WITH steps AS (
  SELECT file_id, sender, names, lag(file_id) OVER turn AS previous_file_id,
         lag(names) OVER turn AS old_names
  FROM ({CLAIM_HEADERS}) JOIN landed_files USING (file_id) WHERE sender IS NOT NULL
  WINDOW turn AS (PARTITION BY sender ORDER BY arrived_at, file_id)),
places AS (
  SELECT *, list_position(old_names, column_name) - 1 AS old_no,
         list_position(names, column_name) - 1 AS new_no
  FROM (SELECT *, unnest(list_distinct(old_names || names)) AS column_name
        FROM steps WHERE previous_file_id IS NOT NULL))
SELECT file_id, column_name, sender, previous_file_id,
       CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'removed' ELSE 'moved' END
         AS change_kind,
       old_no, new_no
FROM places WHERE old_no IS DISTINCT FROM new_no"""

REPEATED_CLAIM_FILES = """
SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY arrived_at NULLS LAST, file_id)
         AS original_file_id,
       len(content) AS line_count
FROM (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM claim_lines GROUP BY file_id)
LEFT JOIN landed_files USING (file_id)
QUALIFY file_id != original_file_id"""

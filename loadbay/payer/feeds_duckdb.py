"""DuckDB reference queries for the payer's text feeds. Tests compare the Spark jobs with them."""

WHITESPACE_PATTERN = r"[\x00-\x09\x0B-\x20]"
QUOTED_TEXT_PATTERN = r'(?:[^"\\\n]|\\[^\n])*'


def trim_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def has_text(expr: str) -> str:
    return rf"regexp_matches({expr}, '[^\x00-\x20]')"


def fields(line: str, delimiter: str) -> str:
    escaped_delimiter = delimiter.replace("|", r"\|")
    token_pattern = rf'({WHITESPACE_PATTERN}*"{QUOTED_TEXT_PATTERN}"[^\n]*?|{WHITESPACE_PATTERN}*"[^\n]*|[^\n]*?)(?:{escaped_delimiter}|\n)'
    quoted_pattern = rf'^{WHITESPACE_PATTERN}*"(?:({QUOTED_TEXT_PATTERN})"{WHITESPACE_PATTERN}*|({QUOTED_TEXT_PATTERN}\\?))$'
    tokens = f"regexp_extract_all({line} || chr(10), '{token_pattern}', 1)"
    return rf"""list_transform({tokens}, lambda t: nullif(
        CASE WHEN regexp_matches(t, '{quoted_pattern}')
             THEN regexp_replace(regexp_replace(t, '{quoted_pattern}', '\1\2'), '\\(["\\])', '\1', 'g')
             ELSE {trim_whitespace("t")} END, ''))"""


def normalise_label(label: str) -> str:
    # DuckDB lowercases per character; dotted I and final sigma need Unicode's full casing rules.
    dotted_i = f"replace({trim_whitespace(label)}, chr(304), 'i' || chr(775))"
    lowercased = rf"lower(regexp_replace({dotted_i}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    symbols_replaced = f"replace(replace({lowercased}, '#', '_num'), '%', 'pct')"
    underscored = rf"""regexp_replace({symbols_replaced}, '[\x09-\x0D \\/"&*'',;.(){{}}-]', '_', 'g')"""
    return f"trim(regexp_replace({underscored}, '_{{1,16}}', '_', 'g'), '_')"


def deduplicate_names(names: str) -> str:
    candidates = "next || list_transform(range(2, len(given) + 2), lambda k: next[1] || '_' || k)"
    first_unused = f"list_filter({candidates}, lambda choice: NOT list_contains(given, choice))[:1]"
    return f"""list_reduce(list_transform({names}, lambda name: [name]),
        lambda given, next: given || if(list_contains(given, next[1]), {first_unused}, next))"""


def parse_strict_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def amount(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?')
        THEN try_cast({expr} AS DECIMAL(12, 2)) END"""


def _parse_compact_date(expr: str) -> str:
    return parse_strict_date(
        f"({expr}[1:4] || '-' || {expr}[5:6] || '-' || {expr}[7:])"
    )


def _records_sql(table: str, delimiter: str, skip_lines: int = 0) -> str:
    return f"""
    SELECT file_id, line_no, line_text, {fields("line_text", delimiter)} AS fields,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM (SELECT * FROM {table}
          QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > {skip_lines})
    WHERE {has_text("line_text")}"""


def _headers_sql(records_query: str) -> str:
    return f"""
    WITH labels AS (
      SELECT file_id, line_text, unnest(fields) AS raw, generate_subscripts(fields, 1) - 1 AS nr
      FROM ({records_query}) WHERE place = 1),
    numbered AS (
      SELECT *, if(count(*) OVER (PARTITION BY file_id, lower(tag)) > 1, tag || nr, tag) AS safe
      FROM (SELECT *, coalesce(raw, '_c' || nr) AS tag FROM labels)),
    gathered AS (
      SELECT file_id, line_text AS header_text, list(raw ORDER BY nr) AS raw_names,
             list(coalesce(nullif({normalise_label("safe")}, ''), 'c' || nr) ORDER BY nr) AS wanted
      FROM numbered GROUP BY file_id, line_text)
    SELECT file_id, header_text, raw_names, {deduplicate_names("wanted")} AS names FROM gathered"""


def _rows_sql(records_query: str, columns: str) -> str:
    select_list = ", ".join(
        f"fields[list_position(names, '{c}')] AS {c}" for c in columns.split(", ")
    )
    return f"""
    SELECT *, {select_list}
    FROM ({records_query}) JOIN ({_headers_sql(records_query)}) USING (file_id) WHERE place > 1"""


def split_fixed_width(record: str, **widths: int) -> str:
    starts = [1 + sum(list(widths.values())[:index]) for index in range(len(widths))]
    return ", ".join(
        f"{trim_whitespace(f'substr({record}, {start}, {width})')} AS {name}"
        for start, (name, width) in zip(starts, widths.items())
    )


CLAIM_COLUMNS = (
    "claim_num, provider_num, member_id, service_date, proc_code, units, billed_usd, co_ins_pct, "
    "claim_status, notes_remarks"
)
REGISTRY_COLUMNS = (
    "provider_num, entity_type, legal_name, addr_line_1, city, state_code, postal_code, "
    "specialty_1, specialty_2, specialty_3, last_update"
)


def claim_rows_sql(lines_relation: str) -> str:
    """Build a query that parses a relation of raw claim lines into rows."""
    return _rows_sql(_records_sql(lines_relation, ","), CLAIM_COLUMNS)


CLAIM_HEADERS = _headers_sql(_records_sql("claim_lines", ","))
CLAIM_ROWS = claim_rows_sql("claim_lines")
REGISTRY_HEADERS = _headers_sql(_records_sql("registry_lines", "|", 3))
REGISTRY_ROWS = _rows_sql(_records_sql("registry_lines", "|", 3), REGISTRY_COLUMNS)

VALID_REGISTRY_ROWS = f"""
SELECT * FROM ({REGISTRY_ROWS}) WHERE regexp_full_match(provider_num, '[0-9]{{10}}')"""

REMIT_ROWS = f"""
SELECT kept[1] AS c0, kept[2] AS c1, kept[3] AS c2, kept[4] AS c3, kept[5] AS c4
FROM (SELECT list_slice(fields, 1, first(len(fields)) OVER (PARTITION BY file_id ORDER BY place))
             AS kept
      FROM ({_records_sql("remit_lines", "||")}))"""

_ENROLLMENT_FIELDS = split_fixed_width(
    "line_text",
    rec_type=1,
    member_id=12,
    last_name=18,
    first_name=12,
    birth_date=8,
    plan_num=6,
    premium_cents=9,
    cov_start=8,
    cov_end=8,
)
ENROLLMENT_ROWS = f"SELECT file_id, line_no, {_ENROLLMENT_FIELDS} FROM enrollment_lines"

TYPED_CLAIMS = f"""
SELECT * FROM (
  SELECT file_id, line_no, claim_num, provider_num, member_id,
         {parse_strict_date("service_date")} AS service_date, proc_code,
         if(regexp_full_match(units, '[0-9]{{1,9}}'), try_cast(units AS INT), NULL) AS units,
         {amount("billed_usd")} AS billed, upper(claim_status) AS claim_status
  FROM ({CLAIM_ROWS}))
WHERE claim_num IS NOT NULL AND service_date IS NOT NULL AND billed IS NOT NULL"""

CURRENT_PROVIDERS = f"""
SELECT *, count(*) OVER (PARTITION BY provider_num) AS record_count
FROM (SELECT provider_num, legal_name, addr_line_1, city, upper(state_code) AS state_code,
             {parse_strict_date("last_update")} AS last_update
      FROM ({VALID_REGISTRY_ROWS}))
QUALIFY row_number() OVER (
  PARTITION BY provider_num
  ORDER BY last_update DESC NULLS LAST, legal_name NULLS LAST, addr_line_1 NULLS LAST,
           city NULLS LAST, state_code NULLS LAST) = 1"""

COVERAGE_SPANS = f"""
WITH periods AS (
  SELECT * FROM (
    SELECT member_id, {_parse_compact_date("cov_start")} AS first_day,
           if(cov_end = '', DATE '9999-12-31', {_parse_compact_date("cov_end")}) AS last_day
    FROM ({ENROLLMENT_ROWS}) WHERE rec_type = 'D' AND member_id != '')
  WHERE first_day <= last_day),
starts AS (
  SELECT DISTINCT member_id, first_day FROM periods p
  WHERE NOT EXISTS (SELECT 1 FROM periods q WHERE q.member_id = p.member_id
                    AND q.first_day < p.first_day AND q.last_day + 1 >= p.first_day))
SELECT p.member_id, s.first_day AS span_start, max(p.last_day) AS span_end, count(*) AS record_count
FROM periods p ASOF JOIN starts s ON p.member_id = s.member_id AND p.first_day >= s.first_day
GROUP BY p.member_id, s.first_day"""

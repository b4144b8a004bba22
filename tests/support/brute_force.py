"""Brute-force reference implementations of the loader's rules that share no code with it."""

from __future__ import annotations

import gzip
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

BLANK_CHARS = "".join(map(chr, range(33)))

# Column names, and rows as dicts keyed by column name.
Table = tuple[list[str], list[dict]]


def split_line(line: str, delimiter: str) -> list[str | None]:
    """Split a delimited line into fields by scanning it character by character."""
    fields, pos = [], 0
    while True:
        while (
            pos < len(line)
            and line[pos] in BLANK_CHARS
            and not line.startswith(delimiter, pos)
        ):
            pos += 1
        start, quoted_text = pos, None
        if line[pos : pos + 1] == '"':
            quoted_text, pos = "", pos + 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                quoted_text = quoted_text + line[pos]
                pos = pos + 1
            pos += 1
        delimiter_pos = line.find(delimiter, pos)
        end = len(line) if delimiter_pos < 0 else delimiter_pos
        use_raw_text = quoted_text is None or line[pos:end].strip(BLANK_CHARS)
        fields.append(
            (line[start:end].strip(BLANK_CHARS) if use_raw_text else quoted_text)
            or None
        )
        if delimiter_pos < 0:
            return fields
        pos = delimiter_pos + len(delimiter)


def normalise_header(labels: list[str | None]) -> list[str]:
    names, labels = [], [label or f"_c{i}" for i, label in enumerate(labels)]
    for i, label in enumerate(labels):
        if sum(label.lower() == other.lower() for other in labels) > 1:
            label += str(i)
        text = label.strip(BLANK_CHARS).lower().replace("#", "_num").replace("%", "pct")
        text = "".join(
            "_" if char in " \t\n\v\f\r\\/\"&*',;.(){}-" else char for char in text
        )
        base = (
            re.sub("_+", lambda match: "_" * -(-len(match[0]) // 16), text).strip("_")
            or f"c{i}"
        )
        candidates = [base] + [f"{base}_{n}" for n in range(2, i + 2)]
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


def group_lines_by_file(lines: list[tuple]) -> dict[int, list[str]]:
    lines_by_file = defaultdict(list)
    for file_id, _, text in sorted(lines):
        lines_by_file[file_id].append(text)
    return lines_by_file


def read_lines(
    lines: list[str], delimiter: str, has_header=True, skip_lines=0
) -> Table:
    """Parse the lines of one delimited file into column names and rows."""
    records = [
        split_line(line, delimiter)
        for line in lines[skip_lines:]
        if line.strip(BLANK_CHARS)
    ]
    if not records:
        return [], []
    names = normalise_header(records.pop(0) if has_header else [None] * len(records[0]))
    return names, [dict(zip(names, record)) for record in records]


def decode_file(
    name: str, charset: str | None, content: bytes
) -> tuple[str, list[str] | None]:
    """Decode a file and return its status and lines."""
    charset = "utf-8" if charset is None else charset.lower()
    if charset not in ("utf-8", "iso-8859-1", "windows-1252", "utf-16"):
        return "unknown_charset", None
    try:
        content = gzip.decompress(content) if name.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return "broken_gzip", None
    if charset == "utf-16":
        charset += "le" if content[:2] == b"\xff\xfe" else "be"
    text = content.decode(charset, "replace")
    status = "ok" if text == content.decode(charset, "ignore") else "undecodable"
    lines = re.split("\r\n|\r|\n", text.removeprefix("﻿"))
    return status if content else "empty", lines if lines[-1] else lines[:-1]


def place(address: str) -> tuple[int, int]:
    letters, row = re.fullmatch(r"([A-Z]+)(\d+)", address).groups()
    return int(row), sum(
        (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
    )


class InMemoryWorkbook:
    """A parsed workbook. ``sheets`` maps sheet names to {address: text}; None if unreadable."""

    def __init__(self, content: bytes):
        self.sheets, self.tables = None, {}
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self.sheets = {}
        relationships = self._pairs(
            "xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target"
        )
        custom_formats = self._pairs(
            "xl/styles.xml", "numFmt", "numFmtId", "formatCode"
        )
        styles = self._all("xl/styles.xml", "cellXfs")[0].childNodes
        format_ids = [style.getAttribute("numFmtId") for style in styles]
        self._formats = [
            custom_formats.get(format_id, f"id {format_id}") for format_id in format_ids
        ]
        self._strings = [
            _join_element_text(item, "t")
            for item in self._all("xl/sharedStrings.xml", "si")
        ]
        self._is_1904 = 'date1904="1"' in self._archive.read("xl/workbook.xml").decode()
        for name, rel_id in self._pairs(
            "xl/workbook.xml", "sheet", "name", "r:id"
        ).items():
            part = relationships[rel_id].removeprefix("/xl/")
            cells = {
                c.getAttribute("r"): self._text(c) for c in self._all(f"xl/{part}", "c")
            }
            self.sheets[name] = {
                address: text for address, text in cells.items() if text
            }
            sheet_rels_part = f"xl/{part.replace('/', '/_rels/')}.rels"
            for target in self._pairs(
                sheet_rels_part, "Relationship", "Id", "Target"
            ).values():
                for table, ref in self._pairs(
                    "xl" + target[2:], "table", "name", "ref"
                ).items():
                    self.tables[table] = name, ref

    def rows(self, sheet: str | None, cell_range: str) -> list[list[str]]:
        """Return the non-empty rows in a cell range, without trailing empty cells."""
        sheets = self.sheets or {}
        (top, left), (bottom, right) = map(place, cell_range.split(":"))
        rows = defaultdict(dict)
        for address, text in sheets.get(sheet or next(iter(sheets), None), {}).items():
            row, column = place(address)
            if top <= row <= bottom and left <= column <= right:
                rows[row][column - left] = text
        return [
            [r.get(i, "") for i in range(max(r) + 1)] for _, r in sorted(rows.items())
        ]

    def table(
        self, sheet: str | None = None, cell_range: str = "A1:XFD1048576"
    ) -> Table:
        header, *rows = self.rows(sheet, cell_range) or [[]]
        names = normalise_header(header)
        return names, [dict(zip(names, row + [""] * len(names))) for row in rows]

    def _all(self, part: str, tag: str) -> list:
        if part not in self._archive.namelist():
            return []
        return minidom.parseString(self._archive.read(part)).getElementsByTagName(tag)

    def _pairs(
        self, part: str, tag: str, key_attr: str, value_attr: str
    ) -> dict[str, str]:
        return {
            node.getAttribute(key_attr): node.getAttribute(value_attr)
            for node in self._all(part, tag)
        }

    def _text(self, cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = _join_element_text(cell, "v")
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type or not raw_value:
            boolean = "TRUE" if raw_value == "1" else "FALSE"
            return {
                "b": boolean,
                "str": raw_value,
                "inlineStr": _join_element_text(cell, "t"),
            }.get(cell_type, "")
        number = Decimal(raw_value)
        format_code = self._formats[int(cell.getAttribute("s") or 0)]
        if format_code in ("id 14", "id 22") or "mm" in format_code:
            epoch = datetime(1904, 1, 1) if self._is_1904 else datetime(1899, 12, 30)
            return f"{epoch + timedelta(seconds=int(_round_half_up(number * 86400))):%m-%d-%Y %H:%M:%S}"
        return {
            "id 2": f"{_round_half_up(number, '0.01')}",
            "id 4": f"{_round_half_up(number, '0.01'):,}",
            "id 9": f"{_round_half_up(number * 100)}%",
            "00000": f"{_round_half_up(number):05}",
        }.get(format_code, f"{number.normalize():f}")


def _round_half_up(number: Decimal, unit: str = "1") -> Decimal:
    return number.quantize(Decimal(unit), ROUND_HALF_UP)


def _join_element_text(node, tag: str) -> str:
    return "".join(
        t.data for element in node.getElementsByTagName(tag) for t in element.childNodes
    )


def fee_rates(workbooks: list[tuple]) -> list[tuple]:
    rates_by_key = defaultdict(list)
    for _, content in workbooks:
        for row in InMemoryWorkbook(content).table()[1]:
            rate = re.sub("[, ]", "", row.get("rate_usd", ""))
            try:
                effective_date = datetime.strptime(
                    row.get("effective_date", ""), "%m-%d-%Y %H:%M:%S"
                ).date()
            except ValueError:
                continue
            key = row.get("provider_num"), row.get("proc_code"), effective_date
            if all(key) and re.fullmatch(r"-?\d{1,10}(\.\d\d?)?", rate):
                rates_by_key[key].append(Decimal(rate))
    return [(*key, max(rates), len(rates)) for key, rates in rates_by_key.items()]


def validate_definition(text: str | None) -> str:
    try:
        document = json.loads(text, parse_constant=int)
        source = document.get("source")
        target = document.get("target")
    except (TypeError, ValueError, AttributeError):
        return "not_json"
    source_schemas = {
        "CsvSource": {
            "delimiter": str,
            "hasHeader": bool,
            "encoding?": str,
            "skipLines?": int,
        },
        "FixedWidthSource": {"columns": [{"name": str, "width": int}]},
        "ExcelSource": {
            "hasHeader": bool,
            "excelRange": {"sheet?": str, "startCell": str, "endCell?": str},
        },
        "SqlServerSource": dict.fromkeys(["tableOrQuery", "server", "database"], str)
        | dict.fromkeys(["port", "numPartitions", "fetchSize"], int),
    }
    if not _matches_schema([source, target], [{"jsonClass": str}]):
        return "bad_kind"
    source_type = source["jsonClass"]
    if source_type not in source_schemas or target["jsonClass"] != "HiveTarget":
        return "bad_kind"
    target_schema = dict.fromkeys(["hiveDbName", "tableName", "hiveDir", "sql?"], str)
    if not (
        _matches_schema(source, source_schemas[source_type])
        and _matches_schema(target, target_schema)
    ):
        return "bad_field"
    if source_type == "CsvSource":
        is_valid = source["delimiter"] and (source.get("skipLines") or 0) >= 0
    elif source_type == "FixedWidthSource":
        is_valid = source["columns"] and all(
            column["width"] > 0 for column in source["columns"]
        )
    elif source_type == "ExcelSource":
        is_valid = source["excelRange"]["startCell"]
    else:
        is_valid = source["numPartitions"] > 0
    return "ok" if is_valid else "bad_value"


def _matches_schema(value, schema) -> bool:
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(element, schema[0]) for element in value
        )
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(value.get(name.rstrip("?")), field_schema)
            or (name.endswith("?") and value.get(name[:-1]) is None)
            for name, field_schema in schema.items()
        )
    return type(value) is schema and (schema is not int or -(2**31) <= value < 2**31)

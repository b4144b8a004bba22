"""Streaming cell reader for one .xlsx file (a zip archive of XML parts). Runs on the executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache, lru_cache
from xml.etree import ElementTree

from loadbay.functions.cell_formats import DATE_OUTPUT_FORMAT, build_number_formatter

# Exceptions raised when reading a corrupt or invalid workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in ECMA-376 number formats, keyed by id. The id ranges are locale-dependent date formats.
BUILT_IN_FORMATS = {
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    5: "$#,##0_);($#,##0)",
    6: "$#,##0_);[Red]($#,##0)",
    7: "$#,##0.00_);($#,##0.00)",
    8: "$#,##0.00_);[Red]($#,##0.00)",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0_);(#,##0)",
    38: "#,##0_);[Red](#,##0)",
    39: "#,##0.00_);(#,##0.00)",
    40: "#,##0.00_);[Red](#,##0.00)",
    41: '_(* #,##0_);_(* (#,##0);_(* "-"_);_(@_)',
    42: '_($* #,##0_);_($* (#,##0);_($* "-"_);_(@_)',
    43: '_(* #,##0.00_);_(* (#,##0.00);_(* "-"??_);_(@_)',
    44: '_($* #,##0.00_);_($* (#,##0.00);_($* "-"??_);_(@_)',
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    48: "##0.0E+0",
    49: "@",
} | dict.fromkeys([*range(27, 37), *range(50, 59)], "yyyy/m/d")

# A non-empty cell: column number, text and, for numeric cells, the raw value and format code.
Cell = tuple[int, str, float | None, str | None]

_CHUNK_BYTES = 1 << 16


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: 1 for ``A``, 27 for ``AA``."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - 64
    return number


class Workbook:
    """An open workbook. ``sheets`` lists (name, part) pairs in workbook order."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = (self._linked("", "officeDocument") or ["xl/workbook.xml"])[0]
        root = self._parse(workbook_part)
        parts_by_rel_id = {
            rel_id: part for rel_id, _, part in self._links(workbook_part)
        }
        self.sheets = [
            (sheet.attrib["name"], parts_by_rel_id[rel_id])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        if not self.sheets:
            raise ValueError("the workbook has no sheets")
        self._strings = [
            _read_string_item(item)
            for part in self._linked(workbook_part, "sharedStrings")
            for item in self._children(part, "{*}sst")
        ]
        date_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._codes = self._format_codes(workbook_part)
        self._formatters = {
            code: lru_cache(4096)(build_number_formatter(code, date_1904))
            for code in {"General", *self._codes.values()}
        }

    def named_tables(self) -> Iterator[tuple[str, str, str]]:
        """Yield (table name, sheet name, range) for each named table."""
        for sheet_name, sheet_part in self.sheets:
            for part in self._linked(sheet_part, "table"):
                table = self._parse(part).attrib
                yield table.get("displayName") or table["name"], sheet_name, table[
                    "ref"
                ]

    def rows(self, sheet_part: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield (row number, non-empty cells) for each row stored in a sheet."""
        row_no = 0
        cached_column_number = cache(column_number)
        for row in self._children(sheet_part, "*/{*}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            namespace = row.tag.removesuffix("row")
            cells = []
            column_no = 0
            for cell in row.findall(namespace + "c"):
                column_no = (
                    cached_column_number(cell.get("r", "").rstrip("0123456789"))
                    or column_no + 1
                )
                cell_type = cell.get("t", "n")
                raw_value = cell.findtext(namespace + "v")
                if cell_type == "n" and raw_value:
                    number = float(raw_value)
                    code = self._codes.get(cell.get("s", "0"), "General")
                    cells.append(
                        (column_no, self._formatters[code](number), number, code)
                    )
                elif text := self._text(
                    cell_type, raw_value, cell.find(namespace + "is")
                ):
                    cells.append((column_no, text, None, None))
            yield row_no, cells

    def _text(
        self,
        cell_type: str,
        raw_value: str | None,
        inline_string: ElementTree.Element | None,
    ) -> str:
        if inline_string is not None:
            return _read_string_item(inline_string)
        if not raw_value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value) + timedelta(seconds=0.5)
            ).strftime(DATE_OUTPUT_FORMAT)
        return _unescape(raw_value)

    def _format_codes(self, workbook_part: str) -> dict[str, str]:
        """Map each style index (a string, as in a cell's ``s`` attribute) to its format code."""
        codes = {}
        for styles in map(self._parse, self._linked(workbook_part, "styles")):
            formats = BUILT_IN_FORMATS | {
                int(custom_format.attrib["numFmtId"]): custom_format.attrib[
                    "formatCode"
                ]
                for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            }
            for style_index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
                codes[str(style_index)] = formats.get(
                    int(style.get("numFmtId", 0)), "General"
                )
        return codes

    def _links(self, part: str) -> Iterator[tuple[str, str, str]]:
        """Yield (id, type, target part) for each relationship of a part."""
        directory, name = posixpath.split(part)
        rels_part = posixpath.join(directory, "_rels", f"{name}.rels")
        for rel in self._parse(rels_part) if rels_part in self._zip.NameToInfo else ():
            target = posixpath.normpath(posixpath.join(directory, rel.attrib["Target"]))
            yield rel.attrib["Id"], rel.get("Type", "").rpartition("/")[
                2
            ], target.lstrip("/")

    def _linked(self, part: str, target_type: str) -> list[str]:
        zip_entries = self._zip.NameToInfo
        return [
            target
            for _, rel_type, target in self._links(part)
            if rel_type == target_type and target in zip_entries
        ]

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """Stream children of the element at ``path``, discarding them after use to save memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part) as xml_stream:
            while chunk := xml_stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    # The last child may continue in the next chunk.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")


def _read_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich string item, excluding phonetic hints."""
    fragments = (
        node.text or ""
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    )
    return _unescape("".join(fragments))


def _unescape(text: str) -> str:
    """Decode UTF-16 escapes such as ``_x000D_``, used for characters that XML can't represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

"""Build small .xlsx files for tests."""

from __future__ import annotations

import io
import re
import zipfile
from itertools import groupby
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class Styled(NamedTuple):
    """A number with a built-in format ID or a custom format code."""

    number: float
    format: int | str


class RawCell(NamedTuple):
    """A cell defined by its type and inner XML."""

    type: str
    xml: str


def build_workbook(
    sheets: dict[str, dict[str, object]],
    tables: dict[str, tuple[str, str]] | None = None,
    date_1904: bool = False,
    parts: dict[str, str] | None = None,
) -> bytes:
    """Build an .xlsx workbook and return its bytes.

    ``sheets`` maps sheet names to {address: value}; ``tables`` maps them to (table name, range).
    Worksheet parts are numbered in reverse because part numbers do not determine sheet order.
    """
    shared_strings, formats, files = [], [0], {}

    def serialize_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" t="{value.type}">{value.xml}</c>'
        if isinstance(value, Styled):
            formats.append(value.format)
            return f'<c r="{address}" s="{len(formats) - 1}"><v>{value.number}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return (
            f'<c r="{address}"/>'
            if value is None
            else f'<c r="{address}"><v>{value}</v></c>'
        )

    def get_row_number(address: str) -> int:
        return int(re.sub("[A-Z]", "", address))

    part_numbers = {name: len(sheets) - i for i, name in enumerate(sheets)}
    for name, cells in sheets.items():
        rows_xml = "".join(
            f'<row r="{row_number}">{"".join(serialize_cell(a, cells[a]) for a in addresses)}</row>'
            for row_number, addresses in groupby(
                sorted(cells, key=lambda a: (get_row_number(a), len(a), a)),
                get_row_number,
            )
        )
        files[f"xl/worksheets/sheet{part_numbers[name]}.xml"] = sheet_xml(rows_xml)
    for sheet, (name, cells) in (tables or {}).items():
        files[f"xl/worksheets/_rels/sheet{part_numbers[sheet]}.xml.rels"] = _links(
            {f"../tables/{name}.xml": "table"}
        )
        files[f"xl/tables/{name}.xml"] = (
            f'<table {_MAIN_XMLNS} name="{name}" ref="{cells}"/>'
        )
    sheet_list_xml = "".join(
        f'<sheet name={quoteattr(n)} r:id="id{i}"/>' for i, n in enumerate(sheets)
    )
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{200 + i}" formatCode={quoteattr(code)}/>'
        for i, code in enumerate(formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{200 + i if isinstance(code, str) else code}"/>'
        for i, code in enumerate(formats)
    )
    files |= {
        "_rels/.rels": _links({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(date_1904)}"/><sheets>{sheet_list_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            {
                f"worksheets/sheet{number}.xml": "worksheet"
                for number in part_numbers.values()
            }
            | {"styles.xml": "styles", "/xl/sharedStrings.xml": "sharedStrings"}
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>{custom_formats_xml}</numFmts>"
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in (files | (parts or {})).items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def sheet_xml(rows_xml: str) -> str:
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def rows_to_cells(rows: list[list], left: str = "A", top: int = 1) -> dict[str, object]:
    """Convert rows to an {address: value} mapping starting at column ``left`` and row ``top``."""
    return {
        f"{chr(ord(left) + column_offset)}{top + row_offset}": value
        for row_offset, values in enumerate(rows)
        for column_offset, value in enumerate(values)
    }


def _links(targets: dict[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="id{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (target, rel_type) in enumerate(targets.items())
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'

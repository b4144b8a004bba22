"""Compare whole-file payer jobs with plain Python on typical, edge-case and empty data."""

import pytest

from loadbay.payer import audits, feeds, workbooks
from tests.support import brute_force
from tests.support.compare import assert_rows, read_stored_rows


@pytest.fixture(scope="module")
def books(data_dir):
    stored_rows = read_stored_rows(data_dir, "fee_workbooks")
    return {
        file_id: brute_force.InMemoryWorkbook(content)
        for file_id, content in stored_rows
    }


@pytest.fixture(scope="module")
def rosters(data_dir):
    return [
        (
            file_id,
            max(skip_lines or 0, 0),
            *brute_force.decode_file(name, charset, content),
        )
        for file_id, name, charset, skip_lines, content in read_stored_rows(
            data_dir, "roster_files"
        )
    ]


def select_columns(rows, columns):
    return [tuple(map(row.get, columns)) for row in rows]


def test_charset_audit(spark, data_dir, rosters):
    expected = [
        (
            (file_id, status, None, None)
            if lines is None
            else (file_id, status, len(lines), sum("�" in line for line in lines))
        )
        for file_id, _, status, lines in rosters
    ]
    assert_rows(audits.roster_charsets(spark, data_dir), expected)


def test_first_sheets(spark, data_dir, warehouse, books):
    rows = [row for workbook in books.values() for row in workbook.table()[1]]
    loaded_df = feeds.FEES.load(warehouse, feeds.FEES.deliveries(spark, data_dir))
    assert_rows(loaded_df, select_columns(rows, feeds.FEES.columns))


def test_open_ended_range_without_header(spark, data_dir, books):
    expected = [
        (file_id, *(row + [""] * 7)[:7])
        for file_id, workbook in books.items()
        for row in workbook.rows("Site List", "B4:XFD1048576")
    ]
    assert_rows(workbooks.read_site_rows(spark, data_dir), expected)


def test_named_tables(spark, data_dir, books):
    expected = [
        (file_id, row.get("contact_name"), row.get("role_desk"), row.get("ext_num"))
        for file_id, workbook in books.items()
        if "ContactList" in workbook.tables
        for row in workbook.table(*workbook.tables["ContactList"])[1]
    ]
    assert_rows(workbooks.read_contact_lists(spark, data_dir), expected)


def test_cell_texts(spark, data_dir, books):
    expected = [
        (file_id, sheet, *brute_force.place(address), text)
        for file_id, workbook in books.items()
        for sheet, cells in (workbook.sheets or {}).items()
        for address, text in cells.items()
        if sheet != "Summary"
    ]
    assert_rows(workbooks.read_cell_texts(spark, data_dir), expected)


def test_formatted_numbers_approximate_stored_values(spark, data_dir):
    numbers_df = workbooks.read_formatted_numbers(spark, data_dir).filter(
        "format_code NOT LIKE '%m%'"
    )
    for row in numbers_df.collect():
        text = row.cell_text.replace(",", "").removesuffix(" usd")
        if "/" in text:
            whole, _, fraction = text.rpartition(" ")
            numerator, denominator = map(int, fraction.split("/"))
            assert int(whole or 0) + numerator / denominator == pytest.approx(
                row.stored_number, abs=1 / 18
            )
        elif text.endswith("%"):
            assert float(text[:-1]) == pytest.approx(100 * row.stored_number, abs=0.5)
        else:
            displayed_value = float(text.replace("(", "-").rstrip(")"))
            assert displayed_value == pytest.approx(
                row.stored_number, rel=0.005, abs=0.06
            )


def test_workbook_inventory(spark, data_dir, books):
    def get_used_range(addresses):
        rows = sorted(brute_force.place(address)[0] for address in addresses)
        columns = sorted(
            (a.rstrip("0123456789") for a in addresses), key=lambda c: (len(c), c)
        )
        return f"{columns[0]}{rows[0]}:{columns[-1]}{rows[-1]}" if addresses else None

    expected = [
        (file_id, 0, None, None, None)
        for file_id, workbook in books.items()
        if workbook.sheets is None
    ] + [
        (file_id, sheet_no, sheet, len(cells), get_used_range(cells))
        for file_id, workbook in books.items()
        for sheet_no, (sheet, cells) in enumerate((workbook.sheets or {}).items(), 1)
    ]
    assert_rows(workbooks.list_workbook_sheets(spark, data_dir), expected)

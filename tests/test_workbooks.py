"""Tests for reading cells, ranges and named tables from workbooks."""

from random import Random

import pytest

from loadbay import LoadError, WorkbookSource, read_source
from loadbay.sources.workbooks import parse_cell_range
from loadbay.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook
from tests.support.compare import assert_rows
from tests.support.workbook_builder import (
    RawCell,
    Styled,
    build_workbook,
    rows_to_cells,
    sheet_xml,
)


def read(spark, source, *workbooks):
    files_df = spark.createDataFrame(
        list(enumerate(workbooks)), "file_id long, file_bytes binary"
    )
    return read_source(spark, source, files_df)


def read_first_sheet_cells(content):
    workbook = Workbook(content)
    rows = workbook.rows(workbook.sheets[0][1])
    return {
        (row_no, col_no): text for row_no, cells in rows for col_no, text, _, _ in cells
    }


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (" two\nlines ", " two\nlines "),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        (False, "FALSE"),
        (Styled(1234.5, 4), "1,234.50"),
        (Styled(45292, 14), "01-01-2024 00:00:00"),
        (RawCell("n", "<f>1+1</f><v>2</v>"), "2"),
        (RawCell("d", "<v>2024-03-01T10:00:00.6</v>"), "03-01-2024 10:00:01"),
        (
            RawCell(
                "inlineStr",
                "<is><r><t>a</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>",
            ),
            "ab",
        ),
        (RawCell("e", "<v>#N/A</v>"), None),
        (None, None),
    ],
)
def test_cell_text(value, text):
    assert (
        read_first_sheet_cells(build_workbook({"S": {"B2": value}})).get((2, 2)) == text
    )


def test_row_and_cell_addresses_are_optional():
    rows_xml = '<row><c><v>1</v></c><c r="D1"><v>2</v></c><c><v>3</v></c></row>'
    rows_xml += "<row><c><v>4</v></c></row>"
    content = build_workbook(
        {"S": {}}, parts={"xl/worksheets/sheet1.xml": sheet_xml(rows_xml)}
    )
    assert read_first_sheet_cells(content) == {
        (1, 1): "1",
        (1, 4): "2",
        (1, 5): "3",
        (2, 1): "4",
    }


def test_reads_all_cells_from_multi_chunk_sheet():
    cells = {f"A{row_no}": f"text {row_no}" for row_no in range(1, 20_001)}
    expected = {(int(address[1:]), 1): text for address, text in cells.items()}
    assert read_first_sheet_cells(build_workbook({"S": cells})) == expected


def test_random_corruption_raises_only_known_errors():
    # The corrupted bytes are synthetic test data.
    rng = Random(3)
    valid_content = build_workbook(
        {"S": rows_to_cells([["a", 1], [Styled(2, 14), True]])}
    )
    for _ in range(3000):
        corrupted = bytearray(valid_content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        try:
            read_first_sheet_cells(bytes(corrupted))
        except CORRUPT_WORKBOOK_ERRORS:
            continue


def test_formats_and_parses_cell_ranges():
    assert WorkbookSource("It's", "B3", "F35").address == "'It's'!B3:F35"
    assert parse_cell_range("'It's!'!$b$3:AA35") == (
        "It's!",
        range(3, 36),
        range(2, 28),
    )
    assert parse_cell_range("C2") == (None, range(2, 1048577), range(3, 16385))
    with pytest.raises(LoadError):
        parse_cell_range("B0")


def test_workbooks_are_unioned_by_column_name(spark):
    ragged_rows = [["A", "B"], [1], [None, None], [None, None, "beyond"]]
    first_workbook = build_workbook({"Z": rows_to_cells(ragged_rows, top=2)})
    second_workbook = build_workbook(
        {
            "Y": rows_to_cells([["C", "a"], ["x", "y"]]),
            "Z": rows_to_cells([["other"], [1]]),
        }
    )
    extract = read(spark, WorkbookSource(), first_workbook, second_workbook)
    assert_rows(
        extract.select("a", "b", "c"),
        [("1", "", None), ("", "", None), ("y", None, "x")],
    )


def test_named_table_uses_first_row_as_header_even_if_empty(spark):
    cells = rows_to_cells(
        [["title"], ["x", None, None], ["x", 1, 2, "x"], ["x"], [None, "below"]]
    )
    content = build_workbook({"One": {}, "Two": cells}, {"Two": ("List", "B2:C4")})
    result_df = read(spark, WorkbookSource(start_cell="List[#All]"), content).table()
    assert result_df.columns == ["c0", "c1"]
    assert_rows(result_df, [("1", "2")])


def test_truncated_workbook_yields_no_partial_rows(spark):
    # The truncated sheet is synthetic test data.
    truncated_xml = sheet_xml("<row><c><v>1</v></c></row>" * 30_000)[:-30]
    extract = read(
        spark,
        WorkbookSource(has_header=False),
        build_workbook({"S": {}}, parts={"xl/worksheets/sheet1.xml": truncated_xml}),
        build_workbook({"S": {"A1": "sound"}}),
    )
    assert_rows(extract.table(), [("sound",)])
    assert_rows(extract.unread.select("file_id"), [(0,)])


def test_directory_read_reports_empty_files_corrupt_files_and_missing_sheets(
    spark, tmp_path
):
    files = {
        "good é.xlsx": build_workbook({"Data": rows_to_cells([["N"], [1]])}),
        "other.xlsx": build_workbook({"data": rows_to_cells([["N"], [2]])}),
        "empty.xlsx": b"",
        "text.xlsx": b"N\n3",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    extract = read_source(spark, WorkbookSource("Data"), [str(tmp_path)])
    assert_rows(extract.table(), [("1",)])
    assert_rows(
        extract.unread.selectExpr(
            "substring_index(file_id, '/', -1)", "left(problem, 10)"
        ),
        [
            ("other.xlsx", "no sheet n"),
            ("empty.xlsx", "unreadable"),
            ("text.xlsx", "unreadable"),
        ],
    )


def test_dates_and_durations_report_builtin_format_codes():
    workbook = Workbook(
        build_workbook({"S": rows_to_cells([[Styled(1.5, 46), Styled(45292, 15)]])})
    )
    [(_, cells)] = workbook.rows(workbook.sheets[0][1])
    assert cells == [
        (1, "36:00:00", 1.5, "[h]:mm:ss"),
        (2, "01-01-2024 00:00:00", 45292, "d-mmm-yy"),
    ]

"""Inspect the sheets, cells and auxiliary lists in the fee workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.sheets import build_sheet_inventory
from loadbay.payer.feeds import FEES
from loadbay.settings import WorkbookSource
from loadbay.sources.workbooks import read_cells, read_workbooks

SITE_LIST_SOURCE = WorkbookSource(sheet="Site List", start_cell="B4", has_header=False)
CONTACT_LIST_SOURCE = WorkbookSource(start_cell="ContactList[#All]")


def list_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets and used ranges; an unreadable workbook appears as sheet 0."""
    return build_sheet_inventory(read_cells(FEES.deliveries(spark, data_dir)))


def read_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text that a load stores for each non-empty cell, excluding "Summary" sheets."""
    return (
        read_cells(FEES.deliveries(spark, data_dir))
        .filter("sheet_name != 'Summary' AND cell_text != ''")
        .select("file_id", "sheet_name", "row_no", "column_no", "cell_text")
    )


def read_formatted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored value, format code and display text of every numeric cell."""
    cell_key = ("file_id", "sheet_name", "row_no", "column_no")
    return (
        read_cells(FEES.deliveries(spark, data_dir))
        .filter("stored_number IS NOT NULL")
        .select(*cell_key, "stored_number", "format_code", "cell_text")
    )


def read_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read columns B to H of each site list from row 4 to the last row, including notes."""
    extract = read_workbooks(FEES.deliveries(spark, data_dir), SITE_LIST_SOURCE)
    columns = [f"c{index}" for index in range(7)]
    return (
        extract.select("_file_id", *columns)
        .toDF("file_id", *columns)
        .fillna("", columns)
    )


def read_contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named table "ContactList" from each workbook that has one, on any sheet."""
    extract = read_workbooks(FEES.deliveries(spark, data_dir), CONTACT_LIST_SOURCE)
    contacts = extract.select("_file_id", "contact_name", "role_desk", "ext_num")
    return contacts.withColumnRenamed("_file_id", "file_id")

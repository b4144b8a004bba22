"""End-to-end load tests, from a JSON definition to the target table."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import input_file_name

from loadbay import (
    LoadDefinition,
    LoadError,
    TableTarget,
    WorkbookSource,
    run_load,
)
from loadbay.cli import main
from loadbay.plans.load import UNREAD_TABLE, run_sql
from tests.support.compare import assert_rows
from tests.support.workbook_builder import build_workbook, rows_to_cells

SOURCE = {
    "jsonClass": "CsvSource",
    "delimiter": ",",
    "hasHeader": True,
    "encoding": "UTF-8",
}
TARGET = {
    "jsonClass": "HiveTarget",
    "hiveDbName": "Sales",
    "tableName": "Orders",
    "hiveDir": "w",
}


def make_definition_json(source=SOURCE, **overrides):
    return json.dumps({"source": source, "target": TARGET | overrides})


@pytest.fixture
def define(tmp_path):
    def write_definition(**overrides):
        (tmp_path / "load.json").write_text(make_definition_json(**overrides))
        return str(tmp_path / "load.json")

    return write_definition


@pytest.fixture
def orders(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text("Order #,Total (USD)\n1,2.50\n2,free\n")
    return str(tmp_path / "in")


def test_load_prints_summary_and_registers_table(
    spark, warehouse, define, orders, capsys
):
    result_df = run_load(warehouse, define(), [orders])
    assert result_df.dtypes == [("order_num", "string"), ("total_usd", "string")]
    assert_rows(spark.table("sales.orders"), [("1", "2.50"), ("2", "free")])
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in (orders, "load.json", "Delimiter=,", "Table=Orders")
    )


@pytest.mark.parametrize("staged", [True, False])
def test_load_applies_sql_transformation(
    spark, warehouse, define, orders, tmp_path, staged
):
    spark.range(1).createOrReplaceTempView("orders")
    sql = "WITH t AS (SELECT strict_amount(total_usd) n, note FROM ORDERS) SELECT * FROM t;\n"
    result_df = run_load(
        warehouse, define(sql=sql, expectedColumns=["note"]), orders, staged=staged
    )
    assert_rows(result_df, [(2.5, None), (None, None)])
    assert not list(tmp_path.rglob("stage-*"))
    assert_rows(spark.table("orders"), [(0,)])
    spark.catalog.dropTempView("orders")


@pytest.mark.parametrize(
    "sql", ["SELECT missing FROM orders", "DROP TABLE sales.orders"]
)
def test_invalid_sql_preserves_existing_table(spark, warehouse, define, orders, sql):
    run_load(warehouse, define(), [orders])
    with pytest.raises(AnalysisException):
        run_load(warehouse, define(sql=sql), [orders])
    assert spark.table("sales.orders").count() == 2


def test_skewed_input_file_sizes_produce_balanced_output(
    spark, warehouse, define, tmp_path
):
    (tmp_path / "in").mkdir()
    for file_no, row_count in enumerate([100_000, *[1000] * 200]):
        (tmp_path / "in" / f"{file_no}.csv").write_text(
            "Note\n" + f"{'x' * 80}\n" * row_count
        )
    original_conf = spark.conf.getAll
    result_df = run_load(warehouse, define(), [str(tmp_path / "in")])
    rows_per_file = [
        count for _, count in result_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 300_000
    assert (
        max(rows_per_file)
        < 1.5 * sum(rows_per_file) / spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == original_conf


def test_file_source_requires_inputs(warehouse, define):
    with pytest.raises(LoadError):
        run_load(warehouse, define())


def test_unreadable_files_are_reported_and_recorded_in_side_table(
    spark, warehouse, capsys
):
    workbooks = [(0, build_workbook({"S": rows_to_cells([["N"], [1]])}))] + [
        (n, b"") for n in range(1, 26)
    ]
    workbooks_df = spark.createDataFrame(workbooks, "file_id long, file_bytes binary")
    definition = LoadDefinition(WorkbookSource(), TableTarget("sales", "books", "w"))
    assert_rows(run_load(warehouse, definition, workbooks_df), [("1",)])
    assert warehouse.side_table(definition.target, UNREAD_TABLE).count() == 25
    stdout = capsys.readouterr().out
    assert stdout.count("Not read") == 21
    side_table_dir = warehouse.side_table_folder(definition.target, UNREAD_TABLE)
    assert f"25 in all, listed in {side_table_dir}" in stdout


@pytest.mark.parametrize("ending", ["; -- all", ";; /* it's; */ -- x\n", " -- a;"])
def test_sql_allows_trailing_semicolons_and_comments(spark, ending):
    result_df = run_sql(
        spark, "SELECT id, '; --' FROM t" + ending, {"t": spark.range(1)}
    )
    assert_rows(result_df, [(0, "; --")])


def test_cli_runs_load_and_reports_invalid_definition(
    spark, define, orders, tmp_path, capsys
):
    assert main([define(hiveDir=str(tmp_path / "tables")), orders]) == 0
    assert "sales.orders: 2 rows, 2 columns" in capsys.readouterr().out
    assert list((tmp_path / "tables" / "sales" / "orders").rglob("*.parquet"))
    assert main([define(tableName=None), orders]) == 1
    assert "target.tableName is missing" in capsys.readouterr().err


def test_cli_appends_only_new_files(spark, define, orders, tmp_path):
    arguments = [define(), orders, "--new-files", "--output", str(tmp_path / "tables")]
    main(arguments)
    (tmp_path / "in" / "2.csv").write_text("Order #\n3\n")
    main(arguments)
    assert_rows(
        spark.table("sales.orders").select("order_num"), [("1",), ("2",), ("3",)]
    )


def test_cli_registers_dropped_table_from_existing_files(
    spark, define, orders, tmp_path, capsys
):
    options = ["--output", str(tmp_path / "tables"), define()]
    assert main(["--register", *options]) == 1
    assert "no files" in capsys.readouterr().err
    main([*options, orders])
    spark.sql("DROP TABLE sales.orders")
    assert main(["--register", *options]) == 0
    assert spark.table("sales.orders").count() == 2


def test_cli_reports_missing_input_in_one_line(spark, define, tmp_path, capsys):
    assert main([define(), str(tmp_path / "nowhere")]) == 1
    assert (
        capsys.readouterr().err.splitlines()[-1].startswith("loadbay: [PATH_NOT_FOUND]")
    )

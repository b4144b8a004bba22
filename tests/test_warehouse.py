"""Tests for replacing, appending to and registering external tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from loadbay import LoadError, TableTarget, Warehouse, build_table
from loadbay.storage import OwnedFolder, materialise, scratch_scope
from tests.support.compare import assert_rows

TARGET = TableTarget("Shop", "Items", "it's a folder")


def list_parquet_files(folder):
    return {path.name for path in Path(folder).rglob("*.parquet")}


def list_input_files(df):
    return {uri.rpartition("/")[2] for uri in df.inputFiles()}


@pytest.fixture
def later_run(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def test_replace_removes_old_rows_columns_and_files(spark, warehouse, tmp_path):
    warehouse.replace(TARGET, spark.range(5).withColumn("old", lit(1)))
    warehouse.replace(TARGET, spark.range(3))
    result_df = warehouse.replace(TARGET, warehouse.read(TARGET).filter("id > 0"))
    assert_rows(spark.table("shop.items"), [(1,), (2,)])
    assert spark.catalog.getTable("shop.items").tableType == "EXTERNAL"
    assert list_parquet_files(tmp_path) == list_input_files(result_df)


def test_new_warehouse_deletes_only_files_owned_by_current_process(
    spark, warehouse, later_run, tmp_path
):
    warehouse.replace(TARGET, spark.range(5))
    warehouse.write_version(TARGET, spark.range(2))
    unowned_path = (warehouse.folder(TARGET) / "v000000-abc" / "rows").path
    spark.range(1).write.parquet(unowned_path)
    result_df = later_run.replace(TARGET, spark.range(1))
    assert list_parquet_files(tmp_path) == list_input_files(
        result_df
    ) | list_input_files(spark.read.parquet(unowned_path))


def test_files_from_previous_run_are_listed_but_not_deleted(
    spark, warehouse, later_run, monkeypatch
):
    previous_files = list_input_files(warehouse.replace(TARGET, spark.range(5)))
    monkeypatch.setattr(OwnedFolder, "_made", {})
    assert_rows(later_run.replace(TARGET, spark.range(1)), [(0,)])
    [leftover_path] = later_run.leftovers(TARGET)
    assert list_parquet_files(leftover_path.removeprefix("file:")) == previous_files


def test_failed_write_preserves_existing_table(spark, warehouse, later_run, tmp_path):
    warehouse.replace(TARGET, spark.range(2))
    failing_df = spark.range(99).selectExpr("if(id < 98, id, raise_error('x')) id")
    with pytest.raises(PySparkException):
        warehouse.replace(TARGET, failing_df)
    assert_rows(warehouse.read(TARGET), [(0,), (1,)])
    assert_rows(later_run.register(TARGET), [(0,), (1,)])
    assert list_input_files(
        warehouse.replace(TARGET, spark.range(1))
    ) == list_parquet_files(tmp_path)


def test_unpublished_version_is_not_registered(spark, warehouse, later_run):
    warehouse.write_version(TARGET, spark.range(2))
    assert later_run.register(TARGET) is None


def test_register_does_not_rewrite_data_files(spark, warehouse, later_run, tmp_path):
    target = TableTarget("forgotten", "t", "w")
    original_files = list_input_files(warehouse.replace(target, spark.range(2)))
    spark.sql("DROP DATABASE forgotten CASCADE")
    for _ in range(2):
        assert (
            list_input_files(later_run.register(target))
            == original_files
            == list_parquet_files(tmp_path)
        )
    assert_rows(spark.table("forgotten.t"), [(0,), (1,)])


def test_tables_may_share_a_directory(spark, warehouse):
    targets = [
        TableTarget(db, table, "w")
        for db, table in (("a", "t"), ("b", "t"), ("a", "u"))
    ]
    for row_count, target in enumerate(targets):
        warehouse.replace(target, spark.range(row_count))
    assert [warehouse.read(target).count() for target in targets] == [0, 1, 2]


def test_target_paths_cannot_escape_warehouse_root(warehouse, tmp_path):
    folder = warehouse.folder(TableTarget("a", "t", "/../../elsewhere"))
    assert folder.path == f"file:{tmp_path}/out/elsewhere/a/t"
    with pytest.raises(LoadError):
        warehouse.folder(TableTarget("a", "../t", "w"))


def test_managed_table_is_not_dropped(spark, warehouse):
    spark.range(1).write.saveAsTable("default.managed")
    with pytest.raises(LoadError, match="no external table"):
        warehouse.replace(TableTarget("default", "managed", "w"), spark.range(5))
    assert spark.table("default.managed").count() == 1


def test_replace_managed_backs_up_existing_table(spark, warehouse):
    spark.range(1).write.saveAsTable("default.inherited")
    target = TableTarget("default", "inherited", "w", replace_managed=True)
    warehouse.replace(target, spark.range(2))
    assert spark.catalog.getTable("default.inherited").tableType == "EXTERNAL"
    assert_rows(spark.table("default.inherited"), [(0,), (1,)])
    [backup_table] = spark.catalog.listTables("default", "inherited_replaced_*")
    assert_rows(spark.table(f"default.{backup_table.name}"), [(0,)])


def test_restaging_overwrites_and_staged_data_is_readable_after_build(spark, warehouse):
    warehouse.stage(TARGET, spark.range(5))
    staged_df = warehouse.stage(TARGET, spark.range(2))
    assert_rows(build_table(warehouse, TARGET, {"Items": staged_df}), [(0,), (1,)])
    assert_rows(staged_df, [(0,), (1,)])


def test_append_is_idempotent_and_supports_schema_evolution(
    spark, warehouse, later_run
):
    first_df = spark.sql("SELECT 'x' AS a")
    second_df = spark.sql("SELECT 'y' AS b, 'z' AS a")
    warehouse.append(TARGET, "batch-0", first_df)
    later_run.append(TARGET, "batch-0", first_df)
    later_run.append(TARGET, "batch-1", second_df)
    assert_rows(later_run.read(TARGET).select("a", "b"), [("x", None), ("z", "y")])


def test_failed_batch_is_not_committed_and_is_listed_as_leftover(spark, warehouse):
    warehouse.append(TARGET, "batch-0", spark.range(1))
    failing_df = spark.range(99).selectExpr("if(id < 98, id, raise_error('x')) id")
    with pytest.raises(PySparkException):
        warehouse.append(TARGET, "batch-1", failing_df)
    assert_rows(warehouse.register(TARGET), [(0,)])
    [leftover_path] = warehouse.leftovers(TARGET)
    assert "/pending-" in leftover_path


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialise(spark.range(1), "kept")
    with scratch_scope():
        [scratch_file, *_] = materialise(spark.range(1), "passing").inputFiles()
        assert Path(scratch_file.removeprefix("file:")).exists()
    assert not Path(scratch_file.removeprefix("file:")).exists()
    assert outer_df.count() == 1

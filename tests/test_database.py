"""Tests for database sources, using an in-memory Derby database embedded in the test JVM."""

import uuid
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from loadbay import DatabaseSource, LoadError, read_source
from loadbay.payer.tables import read_table
from loadbay.sources.database import is_query, build_sql_server_url
from tests.support.compare import assert_rows, get_query_plan

# Skewed data: about a third of the rows share one key and a tenth have a null key.
VISITS = [
    (n, None if n % 10 == 0 else 7 if n % 3 == 0 else n**2 - 5000, f"v{n}")
    for n in range(3000)
]


@pytest.fixture(scope="module")
def connection(spark, tmp_path_factory, usual_dir):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    visits_df = spark.createDataFrame(VISITS, "ID long, SITE_ID int, NOTE string")
    payments_df = read_table(spark, usual_dir, "db_payments")
    tables = {
        "visits": visits_df,
        "no_visits": visits_df.limit(0),
        "notes": visits_df.select("NOTE"),
        "far_visits": visits_df.selectExpr(f"if(ID = 1, {2**62}, ID) AS ID"),
        "db_payments": payments_df.toDF(*map(str.upper, payments_df.columns)),
    }
    for name, df in tables.items():
        df.write.jdbc(url, name)
    return {"url": url}


def get_partition_sizes(df):
    return df.rdd.glom().map(len).collect()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("select a\nFROM t", True),
        ("FROM t SELECT a", True),
        ("[select].[from]", True),
        ("selected_from", False),
        ("SELECT 1", False),
        ("", False),
    ],
)
def test_distinguishes_queries_from_table_names(text, expected):
    assert is_query(text) is expected


def test_builds_jdbc_url_from_definition():
    url = build_sql_server_url(DatabaseSource("t", "db.example.invalid", "a;b}", 14330))
    assert url.startswith(
        "jdbc:sqlserver://db.example.invalid:14330;databaseName={a;b}}};"
    )


@pytest.mark.parametrize("count", [1, 2, 8, 50])
def test_partitioned_read_returns_each_row_once(spark, connection, count):
    source = DatabaseSource("visits", num_partitions=count, partition_column="site_id")
    df = read_source(spark, source, connection=connection).rows
    assert df.columns == ["id", "site_id", "note"]
    assert len(get_partition_sizes(df)) <= count
    assert_rows(df, VISITS)


def test_tiebreak_column_splits_hot_key_across_partitions(spark, connection):
    source = DatabaseSource(
        "visits", num_partitions=8, partition_column="site_id", tiebreak_column="id"
    )
    df = read_source(spark, source, connection=connection).rows
    assert max(get_partition_sizes(df)) < 1.15 * len(VISITS) / 8
    assert_rows(df, VISITS)


def test_outlier_key_does_not_skew_partitions(spark, connection):
    source = DatabaseSource("far_visits", num_partitions=8)
    df = read_source(spark, source, connection=connection).rows
    assert max(get_partition_sizes(df)) < 1.15 * len(VISITS) / 8
    assert_rows(df, [(2**62 if n == 1 else n,) for n, _, _ in VISITS])


@pytest.mark.parametrize(
    ("text", "slices"),
    [("visits", 4), ("notes", 1), ("no_visits", 1), ("SELECT * FROM visits", 1)],
)
def test_infers_partition_column_only_for_tables(spark, connection, text, slices):
    df = read_source(
        spark, DatabaseSource(text, num_partitions=4), connection=connection
    ).rows
    assert len(get_partition_sizes(df)) == slices


def test_partitioning_requires_integer_column(spark, connection):
    with pytest.raises(LoadError, match="can't slice on note"):
        read_source(
            spark,
            DatabaseSource("visits", partition_column="note"),
            connection=connection,
        )


def test_unions_queries_and_tables_by_column_name(spark, connection):
    inputs = ['SELECT id AS "Visit #"\nFROM visits WHERE id < 2;', "no_visits", "notes"]
    df = read_source(spark, DatabaseSource("unused"), inputs, connection).rows
    expected = [(0, None), (1, None)] + [(None, note) for _, _, note in VISITS]
    assert df.columns == ["visit_num", "id", "site_id", "note"]
    assert_rows(df.select("visit_num", "note"), expected)


def test_pushes_down_filters_and_prunes_columns(spark, connection):
    df = read_source(
        spark, DatabaseSource("visits", num_partitions=3), (), connection
    ).rows
    plan = get_query_plan(df.filter("id > 2997").select("id"), "formatted")
    assert "*GreaterThan(ID,2997)" in plan and "NOTE" not in plan


@pytest.fixture
def statements(monkeypatch):
    """Record the table name or subquery passed to each JDBC read."""
    relations = []
    original_jdbc = DataFrameReader.jdbc

    def record_jdbc_call(reader, url, table, **options):
        relations.append(table)
        return original_jdbc(reader, url, table, **options)

    monkeypatch.setattr(DataFrameReader, "jdbc", record_jdbc_call)
    return relations


def test_explicit_bounds_skip_count_queries_without_dropping_rows(
    spark, connection, statements
):
    source = DatabaseSource(
        "SELECT * FROM visits",
        num_partitions=4,
        partition_column="site_id",
        bounds=(0, 999_999),
    )
    df = read_source(spark, source, connection=connection).rows
    assert set(statements) == {"(SELECT * FROM visits\n) picked"}
    assert len(get_partition_sizes(df)) == 4
    assert_rows(df, VISITS)

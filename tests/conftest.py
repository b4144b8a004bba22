"""Shared fixtures: one Spark session, and typical, edge-case and empty payer tables."""

from __future__ import annotations

import os
from contextlib import ExitStack

import duckdb
import pytest
from pyspark.sql import SparkSession

from loadbay import Warehouse
from loadbay.payer.tables import SCHEMAS
from tests.support.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark options, and restore them after the test."""
    with ExitStack() as cleanup:

        def set_options(options: dict):
            for key, value in options.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield set_options


@pytest.fixture(scope="session")
def usual_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["usual", "odd", "empty"])
def data_dir(request, tmp_path_factory, usual_dir):
    """Return a directory of payer tables with typical rows, edge-case rows or no rows."""
    if request.param == "usual":
        return usual_dir
    tables = generate_edge_case_tables(seed=1) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection

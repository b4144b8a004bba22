"""Read tables, views and queries from a relational database using Spark's JDBC source."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StructField

from loadbay.errors import LoadError
from loadbay.functions.names import normalise_label, normalise_columns
from loadbay.parallel import map_concurrently
from loadbay.settings import DatabaseSource
from loadbay.sources.extract import Extract
from loadbay.sources.slices import RangePartitioner, equal_width_predicates

# Spark JDBC options, such as url, user and password.
Connection = Mapping[str, str]

# An input is a query if it contains both keywords as whole words, in any order and on any line.
QUERY_KEYWORDS = ("SELECT", "FROM")


def is_query(table_or_query: str) -> bool:
    """Return whether the input is a query rather than a table or view name."""
    return all(
        re.search(rf"\b(?ai:{keyword})\b", table_or_query) for keyword in QUERY_KEYWORDS
    )


def build_sql_server_url(source: DatabaseSource) -> str:
    """Build the source's JDBC URL, with encryption enabled and no credentials."""
    escaped_database = "{" + source.database.replace("}", "}}") + "}"
    return (
        f"jdbc:sqlserver://{source.server}:{source.port};databaseName={escaped_database};"
        "encrypt=true;loginTimeout=30"
    )


def timestamp_literal(spark: SparkSession, instant: datetime) -> str:
    """Format a timestamp literal in the JVM's local time zone, which JDBC uses for timestamps."""
    jdbc_timestamp = getattr(spark._jvm, "java.sql.Timestamp")(
        int(instant.timestamp()) * 1000
    )
    jdbc_timestamp.setNanos(instant.microsecond * 1000)
    return f"{{ts '{jdbc_timestamp.toString()}'}}"


def read_database(
    spark: SparkSession,
    source: DatabaseSource,
    inputs: Sequence[str] = (),
    connection: Connection | None = None,
    condition: str | None = None,
) -> Extract:
    """Read ``inputs`` (default: ``source.table_or_query``) as typed rows and union them by name.

    A ``url`` in ``connection`` overrides the source's server, port and database. The result is
    lazy, so filters and projections are pushed down to the database. ``condition`` is a predicate
    in the database's SQL dialect. It is applied before partitioning, so only matching rows are
    counted and the partitions are balanced over the rows actually fetched.
    """
    input_dfs = map_concurrently(
        spark,
        lambda table_or_query: normalise_columns(
            _read_input(spark, source, table_or_query, connection, condition)
        ),
        inputs or [source.table_or_query],
    )
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )
    return Extract(df, df.columns)


def get_column_bounds(
    spark: SparkSession,
    source: DatabaseSource,
    table: str,
    column: str,
    connection: Connection,
) -> tuple[int, int]:
    """Return a column's minimum and maximum values. This is cheap if the column is indexed."""
    query = f"SELECT MIN({column}) AS low_key, MAX({column}) AS high_key FROM {table}"
    lower_bound, upper_bound = _read_jdbc(
        spark, source, connection, _as_subquery(query)
    ).first()
    return lower_bound or 0, upper_bound or 0


def _read_input(
    spark: SparkSession,
    source: DatabaseSource,
    table_or_query: str,
    connection: Connection | None,
    condition: str | None,
) -> DataFrame:
    relation = (
        _as_subquery(table_or_query) if is_query(table_or_query) else table_or_query
    )
    if condition is not None:
        relation = _as_subquery(f"SELECT * FROM {relation} WHERE {condition}")
    unpartitioned_df = _read_jdbc(spark, source, connection, relation)
    partition_columns = _choose_partition_columns(
        unpartitioned_df, source, is_query(table_or_query)
    )
    if source.num_partitions < 2 or not partition_columns:
        return unpartitioned_df

    def run_query(query: str) -> list[tuple]:
        return _read_jdbc(spark, source, connection, _as_subquery(query)).collect()

    url = _build_jdbc_options(source, connection)["url"]
    dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    partition_key = dialect.quoteIdentifier(partition_columns[0])
    tiebreak_key = dialect.quoteIdentifier(partition_columns[-1])
    if source.bounds is None:
        predicates = RangePartitioner(
            run_query, relation, partition_key, tiebreak_key
        ).conditions(source.num_partitions)
    else:
        predicates = equal_width_predicates(
            partition_key, *source.bounds, source.num_partitions
        )
    return _read_jdbc(spark, source, connection, relation, predicates)


def _read_jdbc(
    spark: SparkSession,
    source: DatabaseSource,
    connection: Connection | None,
    relation: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    options = _build_jdbc_options(source, connection)
    return spark.read.jdbc(
        options.pop("url"), relation, predicates=predicates, properties=options
    )


def _build_jdbc_options(
    source: DatabaseSource, connection: Connection | None
) -> dict[str, str]:
    defaults = {
        "url": build_sql_server_url(source),
        "fetchsize": str(source.fetch_size),
    }
    return {**defaults, **(connection or {})}


def _as_subquery(query: str) -> str:
    return f"({query.rstrip().rstrip(';')}\n) picked"


def _choose_partition_columns(
    df: DataFrame, source: DatabaseSource, from_query: bool
) -> list[str]:
    """Return the configured partition columns, defaulting to a table's first two integer columns.

    Queries are partitioned only when explicitly configured, because each partition reruns the
    query and only its author knows whether it is deterministic.
    """
    integer_columns = [field.name for field in df.schema if _is_integer(field)]
    if source.partition_column is None:
        return [] if from_query else integer_columns[:2]
    by_normalised_name = {
        normalise_label(name): name for name in reversed(integer_columns)
    }
    requested_columns = [
        name for name in (source.partition_column, source.tiebreak_column) if name
    ]
    for name in requested_columns:
        if normalise_label(name) not in by_normalised_name:
            raise LoadError(
                f"can't slice on {name}: the input has no such integer column"
            )
    return [by_normalised_name[normalise_label(name)] for name in requested_columns]


def _is_integer(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )

"""Report tables: each report loads its sources into their own tables, then queries them.

The queries are in ``sql/``, each with a note on how it handles data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.hierarchy import find_root_ancestors
from loadbay.parallel import map_concurrently
from loadbay.payer.feeds import (
    COVERAGE_SPANS,
    CURRENT_PROVIDERS,
    FEE_RATES,
    PAYMENTS,
    PROVIDERS,
    REGISTRY,
    REMITS,
    TYPED_CLAIMS,
    DatabaseExport,
    Feed,
    payer_table,
    read_sql_file,
)
from loadbay.payer.tables import read_table
from loadbay.plans.load import build_table, run_sql
from loadbay.sinks.warehouse import Warehouse


class Report:
    """Report builder that loads its source tables concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        *sources: Feed | DatabaseExport,
    ):
        self._warehouse = Warehouse.under(spark, output_dir)
        tables = map_concurrently(
            spark, lambda source: source.load_stored(self._warehouse, data_dir), sources
        )
        self._tables = {source.name: table for source, table in zip(sources, tables)}

    def with_view(self, name: str) -> Report:
        """Expose the result of the query ``name`` as a view for the report's SQL."""
        self._tables[name] = run_sql(
            self._warehouse.spark, read_sql_file(name), self._tables
        )
        return self

    def build(self, name: str) -> DataFrame:
        """Write the result of the query ``name`` as a table and read it back."""
        return build_table(
            self._warehouse, payer_table(name, read_sql_file(name)), self._tables
        )


def claims_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate claims by month and status, with subtotals and a grand total."""
    return Report(spark, data_dir, output_dir, TYPED_CLAIMS).build("claims_rollup")


def claims_with_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each claim with its provider's current registry record."""
    report = Report(spark, data_dir, output_dir, TYPED_CLAIMS, CURRENT_PROVIDERS)
    return report.build("claims_with_providers")


def unknown_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the provider numbers that appear in claims but not in the database."""
    return Report(spark, data_dir, output_dir, TYPED_CLAIMS, PROVIDERS).build(
        "unknown_providers"
    )


def claim_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each claim falls within one of its member's coverage spans."""
    report = Report(spark, data_dir, output_dir, TYPED_CLAIMS, COVERAGE_SPANS)
    return report.with_view("covered_days").build("claim_coverage")


def priced_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each claim to the workbook rate in effect on its service date."""
    return Report(spark, data_dir, output_dir, TYPED_CLAIMS, FEE_RATES).build(
        "priced_claims"
    )


def running_billed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each claim with its provider's cumulative and rolling 30-day billed totals."""
    return Report(spark, data_dir, output_dir, TYPED_CLAIMS).build("running_billed")


def provider_presence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each provider is in the registry files, the database or both."""
    return Report(spark, data_dir, output_dir, REGISTRY, PROVIDERS).build(
        "provider_presence"
    )


def top_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten providers in each state by billed amount."""
    report = Report(spark, data_dir, output_dir, TYPED_CLAIMS, CURRENT_PROVIDERS)
    return report.build("top_providers")


def provider_specialties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the registry's numbered specialty columns into long format."""
    return Report(spark, data_dir, output_dir, REGISTRY).build("provider_specialties")


def reconciled_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile bank remittances against database payments for each claim."""
    return Report(spark, data_dir, output_dir, REMITS, PAYMENTS).build(
        "reconciled_payments"
    )


def provider_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each provider from delimited and fixed-width files, workbooks and the database."""
    sources = (
        TYPED_CLAIMS,
        FEE_RATES,
        CURRENT_PROVIDERS,
        COVERAGE_SPANS,
        PROVIDERS,
        PAYMENTS,
    )
    report = Report(spark, data_dir, output_dir, *sources)
    return report.with_view("covered_days").build("provider_summary")


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's root owner and whether its ownership chain is valid."""
    providers = read_table(spark, data_dir, "db_providers")
    owners = find_root_ancestors(providers.selectExpr("provider_id AS id", "parent_id"))
    return owners.withColumnRenamed("id", "provider_id")

"""The payer's feeds, with their landing tables, load definitions and guaranteed columns."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadbay.payer.tables import read_table
from loadbay.plans.definitions import read_definition
from loadbay.plans.load import run_load
from loadbay.settings import LoadDefinition, TableTarget
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.extract import Extract, select_or_null
from loadbay.sources.reader import Inputs, read_deliveries

_MODULE_DIR = Path(__file__).resolve().parent

HAS_PROVIDER_NUMBER = r"provider_num RLIKE r'^[0-9]{10}\z'"


def get_definition_url(name: str) -> str:
    """Return the URL of a definition in ``definitions/``."""
    return (_MODULE_DIR / "definitions" / f"{name}.json").as_uri()


def read_sql_file(name: str) -> str:
    """Read a SQL statement from ``sql/``."""
    return (_MODULE_DIR / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def payer_table(name: str, sql: str | None = None) -> TableTarget:
    """Return a table target in the same database and directory as the definitions' targets."""
    return TableTarget("payer", name, "warehouse", sql)


@dataclass(frozen=True)
class Feed:
    """A load defined in ``definitions/<name>.json``, with its raw data in the ``landing`` table.

    The target table has the union of all files' columns; ``columns`` lists those that downstream
    consumers rely on.
    """

    name: str
    landing: str
    columns: tuple[str, ...] = ()

    def definition(self, spark: SparkSession) -> LoadDefinition:
        return read_definition(spark, get_definition_url(self.name))

    def deliveries(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.landing)

    def extract(self, spark: SparkSession, data_dir: str) -> Extract:
        """Parse the landing table into rows without writing a target table."""
        return read_deliveries(
            self.deliveries(spark, data_dir), self.definition(spark).source
        )

    def load(
        self, warehouse: Warehouse, inputs: Inputs, staged: bool = True
    ) -> DataFrame:
        """Load ``inputs`` into the feed's table and return its guaranteed columns."""
        table_df = run_load(
            warehouse, get_definition_url(self.name), inputs, staged=staged
        )
        return select_or_null(table_df, self.columns) if self.columns else table_df

    def load_stored(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Load from the landing table, skipping staging because it is already Parquet."""
        return self.load(
            warehouse, self.deliveries(warehouse.spark, data_dir), staged=False
        )


@dataclass(frozen=True)
class DatabaseExport:
    """An export of an operational database table, stored in the ``landing`` table."""

    name: str
    landing: str

    def load_stored(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Copy the export into its own warehouse table."""
        export_df = read_table(warehouse.spark, data_dir, self.landing)
        return warehouse.replace(payer_table(self.name), export_df)


CLAIMS = Feed(
    "claims",
    "claim_lines",
    (
        "claim_num",
        "provider_num",
        "member_id",
        "service_date",
        "proc_code",
        "units",
        "billed_usd",
        "co_ins_pct",
        "claim_status",
        "notes_remarks",
    ),
)
REGISTRY = Feed(
    "registry",
    "registry_lines",
    (
        "provider_num",
        "entity_type",
        "legal_name",
        "addr_line_1",
        "city",
        "state_code",
        "postal_code",
        "specialty_1",
        "specialty_2",
        "specialty_3",
        "last_update",
    ),
)
REMITS = Feed("remits", "remit_lines", ("c0", "c1", "c2", "c3", "c4"))
ENROLLMENT = Feed("enrollment", "enrollment_lines")
ROSTERS = Feed(
    "rosters",
    "roster_files",
    ("provider_num", "full_name", "clinic_site", "city", "fte_pct"),
)
FEES = Feed(
    "fees",
    "fee_workbooks",
    (
        "provider_num",
        "proc_code",
        "effective_date",
        "rate_usd",
        "discount_pct",
        "in_network",
        "remark",
    ),
)
SITES = Feed(
    "sites",
    "fee_workbooks",
    ("site_num", "site_name", "postal_code", "beds", "opened_date"),
)

# Claim files in partition directories like Sender=S/Batch-Month=M, whose keys become columns.
FILED_CLAIMS = Feed(
    "filed_claims",
    "claim_lines",
    (
        "sender",
        "batch_month",
        "claim_num",
        "provider_num",
        "service_date",
        "billed_usd",
        "claim_status",
    ),
)

# Feeds whose target SQL casts the raw strings and filters, deduplicates or aggregates the rows.
TYPED_CLAIMS = Feed("typed_claims", "claim_lines")
CURRENT_PROVIDERS = Feed("current_providers", "registry_lines")
COVERAGE_SPANS = Feed("coverage_spans", "enrollment_lines")
FEE_RATES = Feed("fee_rates", "fee_workbooks")

PROVIDERS = DatabaseExport("providers", "db_providers")
PAYMENTS = DatabaseExport("payments", "db_payments")

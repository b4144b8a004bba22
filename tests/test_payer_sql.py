"""Compare payer jobs with DuckDB on typical, edge-case and empty data."""

from collections import defaultdict
from math import ceil, floor

import pytest
from loadbay.payer import (
    feeds_duckdb,
    profiles,
    profiles_duckdb,
    text,
)
from tests.support import brute_force
from tests.support.compare import read_stored_rows


@pytest.fixture(scope="module")
def duck_with_rates(duck, data_dir):
    duck.execute(
        "CREATE OR REPLACE TABLE fee_rates (provider_num TEXT, proc_code TEXT, effective_on DATE, "
        "rate DECIMAL(12, 2), record_count BIGINT)"
    )
    for rate in brute_force.fee_rates(read_stored_rows(data_dir, "fee_workbooks")):
        duck.execute("INSERT INTO fee_rates VALUES (?, ?, ?, ?, ?)", rate)
    return duck


@pytest.fixture(scope="module")
def value_counts(duck):
    counts = {name: {} for name in feeds_duckdb.CLAIM_COLUMNS.split(", ")}
    for column, value, count in duck.sql(profiles_duckdb.CLAIM_VALUE_COUNTS).fetchall():
        counts[column][value] = count
    return counts


def test_distinct_estimates_are_within_five_percent(spark, data_dir, value_counts):
    rows = profiles.estimate_claim_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(value_counts)
    for column, populated_count, estimate in rows:
        exact_counts = value_counts[column]
        assert populated_count == sum(exact_counts.values())
        assert abs(estimate - len(exact_counts)) <= 0.05 * len(exact_counts)


def test_frequent_values_are_within_error_bounds(spark, data_dir, value_counts):
    rows = profiles.find_frequent_claim_values(spark, data_dir).collect()
    for column, value, populated_count, estimate in rows:
        exact_counts = value_counts[column]
        assert populated_count == sum(exact_counts.values())
        assert (
            exact_counts[value]
            >= 0.005 * populated_count
            >= abs(estimate - exact_counts[value])
        )
    for column, exact_counts in value_counts.items():
        min_count = 0.01 * sum(exact_counts.values())
        required_values = {
            (column, value)
            for value, count in exact_counts.items()
            if count >= min_count
        }
        assert required_values <= {row[:2] for row in rows}


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    amounts = defaultdict(list)
    claims_sql = (
        f"SELECT proc_code, billed FROM ({feeds_duckdb.TYPED_CLAIMS}) ORDER BY billed"
    )
    for code, billed in duck.sql(claims_sql).fetchall():
        amounts[code].append(billed)
    rows = profiles.estimate_billed_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts)
    for code, count, *estimates in rows:
        assert count == len(amounts[code])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = floor((quantile - 0.005) * count)
            max_rank = ceil((quantile + 0.005) * count)
            assert estimate in amounts[code][max(min_rank - 1, 0) : max_rank]

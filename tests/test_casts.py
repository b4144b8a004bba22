"""Tests for the strict cast functions available in a target's SQL."""

from datetime import date
from decimal import Decimal

import pytest

from loadbay.plans.load import run_sql
from tests.support.compare import assert_rows

CASES = {
    "strict_date": (
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "2023-02-29",
            "0000-01-01",
            "2024-2-09",
            "2024-02-09 ",
            "2024-02-09\n",
            "20240209",
        ],
    ),
    "strict_compact_date": (
        {"99991231": date(9999, 12, 31)},
        ["00000101", "20241301", "2024011", "2024-1-1"],
    ),
    "strict_cell_date": (
        {
            "02-29-2024 23:59:59": date(2024, 2, 29),
            "03-10-2024 02:30:00": date(2024, 3, 10),
        },
        [
            "02-29-2024",
            "02-29-2024 24:00:00",
            "29-02-2024 00:00:00",
            "01-01-2024 00:00:60",
        ],
    ),
    "strict_amount": (
        {"-0012.5": Decimal("-12.50"), "9999999999.99": Decimal("9999999999.99")},
        ["1.", ".5", "1.234", "+1", "1e3", "12345678901", "1,000", "٣"],
    ),
    "strict_count": ({"007": 7}, ["-1", "1234567890", "1.0"]),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("cast", CASES)
def test_strict_cast_accepts_only_exact_format(spark, configure, cast, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases, invalid_inputs = CASES[cast]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    result_df = run_sql(
        spark, f"SELECT text, {cast}(text) FROM texts", {"texts": input_df}
    )
    assert_rows(result_df, expected.items())
